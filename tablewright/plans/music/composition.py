"""Generate a new piece per theme by interpolating between two sampled segments.

No pretrained model is used. A segment's vector is its piano roll: one entry per voice, sixteenth note
and pitch. The two rolls are interpolated spherically, and each step is generated by sampling, for every
voice and sixteenth note, the whole chord or rest from one of the two segments. The temperature
controls the randomness of that sampling. The first and last steps are the original segments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_uniform
from tablewright.functions.vectors import angle, slerp_weight
from tablewright.plans.music import segments
from tablewright.plans.music.tables import (
    INTERPOLATION_STEPS,
    MELODY,
    SIXTEENTH_SECONDS,
    SONG_KEY,
    SONGS_PER_SAMPLE,
    TRIO_THEME,
)
from tablewright.workspace import checkpoint


def sample_endpoints(
    piano_rolls: DataFrame, sampled_files: DataFrame, seed: int
) -> DataFrame:
    """Return the notes of two segments per theme, sampled from the first three-file attempt that has at least two."""
    seq_id = F.xxhash64("path").alias("seq_id")
    deduped_notes = checkpoint(
        segments.deduplicate_notes(piano_rolls.select("*", seq_id))
    )
    songs = sampled_files.select(
        "theme", seq_id, F.expr(f"(draw_no - 1) div {SONGS_PER_SAMPLE} AS attempt")
    ).distinct()
    candidates = (
        segments.unique_segments(deduped_notes)
        .join(songs, list(SONG_KEY))
        .repartition("theme")
    )
    candidates = candidates.withColumn(
        "choices", F.count("*").over(Window.partitionBy("theme", "attempt"))
    )
    eligible = candidates.filter("choices > 1").withColumn(
        "first", F.min("attempt").over(Window.partitionBy("theme"))
    )
    pairs = segments.sample_segment_pairs(
        eligible.filter("attempt = first").select(*segments.SEGMENT_KEY), seed
    )
    return segments.join_segment_notes(segments.end_points(pairs), deduped_notes)


def blend(
    endpoint_notes: DataFrame, seed: int, num_steps: int = INTERPOLATION_STEPS
) -> DataFrame:
    """Generate the notes for each 32-second interpolation step from ``end_point`` 0 to 1 of each theme."""
    # Trios keep their three voices; tracks of any other theme map to the melody.
    voice = F.when(F.col("theme") == TRIO_THEME, F.col("track")).otherwise(MELODY)
    note = F.struct(
        "pitch", "velocity", (F.col("end_sec") - F.col("start_sec")).alias("seconds")
    )
    chords = [
        F.collect_list(F.when(F.col("end_point") == i, note)).alias(name)
        for i, name in enumerate("ab")
    ]
    chord_key = ["theme", "track", "start_sec"]
    piano_rolls = (
        endpoint_notes.withColumn("track", voice)
        .repartition("theme")
        .groupBy(*chord_key)
        .agg(*chords)
    )

    dot_product_terms = ("array_intersect(a.pitch, b.pitch)", "a", "b")
    endpoint_angle = angle(
        *[
            F.expr(f"sum(size({term})) OVER (PARTITION BY theme)")
            for term in dot_product_terms
        ]
    )
    fraction = F.col("step_no") / (num_steps - 1)
    weight_a, weight_b = (
        F.pow(slerp_weight(t, "angle"), 1 / F.col("temperature"))
        for t in (1 - fraction, fraction)
    )
    use_a = (
        seeded_uniform(seed, "blend", *chord_key, "step_no") * (weight_a + weight_b)
        < weight_a
    )
    sampled_notes = (
        piano_rolls.select(
            "*", endpoint_angle.alias("angle"), segments.temperature(seed)
        )
        .withColumn("step_no", F.explode(F.lit(list(range(num_steps)))))
        .select(
            *chord_key,
            "step_no",
            "temperature",
            F.inline(F.when(use_a, F.col("a")).otherwise(F.col("b"))),
        )
    )
    pitch_window = Window.partitionBy("theme", "track", "pitch", "step_no").orderBy(
        "start_sec"
    )
    duration = F.greatest("seconds", F.lit(SIXTEENTH_SECONDS))
    timed_notes = sampled_notes.withColumn(
        "end_sec",
        F.least(F.col("start_sec") + duration, F.lead("start_sec").over(pitch_window)),
    )
    return segments.shift_to_slots(timed_notes, "step_no").select(
        "theme",
        "step_no",
        "track",
        "pitch",
        "velocity",
        "start_sec",
        "end_sec",
        "temperature",
    )
