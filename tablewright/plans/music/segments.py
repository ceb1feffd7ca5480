"""Split songs into 16-bar segments: trios (melody, bass, drums) for dance, single tracks for other themes.

The ``part`` column identifies a segment's source: a track number, or -1 for a song's trio. Notes are
aggregated to one row per bar before windowing, and no step requires a whole song in a single task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import seeded_hash
from tablewright.functions.numeric import is_finite
from tablewright.functions.text import join_with_spaces
from tablewright.operators.joins import semi_join
from tablewright.operators.ordering import with_preceding_count
from tablewright.operators.sampling import (
    sample_with_replacement,
    sample_without_replacement,
)
from tablewright.operators.sequences import build_contiguous_windows
from tablewright.plans.music.tables import (
    BAR_SECONDS,
    SEGMENT_BARS,
    SEGMENT_SECONDS,
    SONG_KEY,
    SONGS_PER_SAMPLE,
    TRIO_THEME,
    TRIO_TRACKS,
)
from tablewright.workspace import checkpoint

TRIO_PART = -1
SEGMENT_KEY = (*SONG_KEY, "part", "start_bar")
TEMPERATURE_STEPS = 16
_BARS_PER_BLOCK = 1024


def select_eligible_notes(notes: DataFrame) -> DataFrame:
    """Filter to notes eligible for segmentation and add ``part`` and ``bar``. Duplicates are not removed."""
    is_trio = F.col("theme") == TRIO_THEME
    has_valid_start = (F.col("start_sec") >= 0) & (F.col("start_sec") < math.inf)
    return notes.filter(
        has_valid_start & (~is_trio | F.col("track").isin(*TRIO_TRACKS))
    ).withColumns(
        {
            "part": F.when(is_trio, TRIO_PART).otherwise(F.col("track")),
            "bar": F.floor(F.col("start_sec") / BAR_SECONDS),
        }
    )


def deduplicate_notes(notes: DataFrame) -> DataFrame:
    """Deduplicate eligible notes by song, track, start time and pitch, keeping the max finite end time and velocity."""
    finite_end = F.when(is_finite("end_sec"), F.col("end_sec"))
    return (
        select_eligible_notes(notes)
        .groupBy(*SONG_KEY, "part", "bar", "track", "start_sec", "pitch")
        .agg(F.max(finite_end).alias("end_sec"), F.max("velocity").alias("velocity"))
    )


def extract_melody_segments(notes: DataFrame) -> DataFrame:
    """Extract every window of 16 consecutive non-empty bars per non-dance track, with pitches in time order."""
    bars = (
        select_eligible_notes(notes.filter(F.col("theme") != TRIO_THEME))
        .groupBy(*SONG_KEY, "track", "bar")
        .agg(_aggregate_bar_notes(F.lit(True)).alias("phrase"))
    )
    return build_contiguous_windows(
        bars, [*SONG_KEY, "track"], "bar", SEGMENT_BARS
    ).select(
        *SONG_KEY,
        "track",
        F.col("bar").alias("start_bar"),
        _total("steps.phrase.notes").alias("note_count"),
        F.concat_ws(" ", "steps.phrase.pitches").alias("pitches"),
    )


def trio_segments(notes: DataFrame) -> DataFrame:
    """Extract every 16-bar dance segment that has melody, bass and drums in each bar, with pitches ordered by track."""
    voice_tracks = dict(zip(("melody", "bass", "drum"), TRIO_TRACKS))
    bars = (
        select_eligible_notes(notes.filter(F.col("theme") == TRIO_THEME))
        .groupBy("seq_id", "bar")
        .agg(
            *[
                _aggregate_bar_notes(F.col("track") == track).alias(voice)
                for voice, track in voice_tracks.items()
            ]
        )
        .filter(" AND ".join(f"{voice}.notes > 0" for voice in voice_tracks))
    )
    return build_contiguous_windows(bars, ["seq_id"], "bar", SEGMENT_BARS).select(
        "seq_id",
        F.col("bar").alias("start_bar"),
        *[
            _total(f"steps.{voice}.notes").alias(f"{voice}_notes")
            for voice in voice_tracks
        ],
        F.concat_ws(" ", *[f"steps.{voice}.pitches" for voice in voice_tracks]).alias(
            "pitches"
        ),
    )


def unique_segments(deduped_notes: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct segment per song, with its occurrence count in ``copies``.

    Expects the output of ``deduplicate_notes``. Segments are compared by fingerprint to avoid collecting
    notes into arrays or replicating them 16 times. Each bar gets a 128-bit hash of its notes' exact
    offsets and pitches, and each segment gets the SHA-256 of its bar hashes.
    """
    is_trio = F.col("theme") == TRIO_THEME
    voice = F.when(is_trio, F.col("track")).otherwise(0)
    note_key = (voice, F.col("start_sec") % BAR_SECONDS, "pitch")
    hash_halves = [F.bit_xor(seeded_hash(seed, "note", *note_key)) for seed in (0, 1)]
    bars = (
        deduped_notes.groupBy(*SONG_KEY, "part", "bar")
        .agg(
            F.count("*").alias("notes"),
            F.concat_ws(" ", *hash_halves).alias("fingerprint"),
            F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), voice))).alias(
                "voices"
            ),
        )
        .filter(~is_trio | (F.col("voices") == len(TRIO_TRACKS)))
        .drop("voices")
    )
    return (
        build_contiguous_windows(bars, [*SONG_KEY, "part"], "bar", SEGMENT_BARS)
        .select(
            *SONG_KEY,
            F.struct(F.col("bar").alias("start_bar"), "part").alias("place"),
            _total("steps.notes").alias("note_count"),
            F.sha2(F.concat_ws(" ", "steps.fingerprint"), 256).alias("content"),
        )
        .groupBy(*SONG_KEY, "content", "note_count")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .select(
            *SONG_KEY,
            "first.part",
            "first.start_bar",
            _segment_kind(),
            "note_count",
            "copies",
        )
    )


def with_note_lists(segments: DataFrame, deduped_notes: DataFrame) -> DataFrame:
    """Add a ``notes`` array to each segment, sorted by start time. Times remain relative to the song.

    Each segment is joined to its first bar and a window collects the remaining bars, so the
    16x expansion from overlapping segments happens only after the last shuffle.
    """
    bar_key = [*SONG_KEY, "part", "bar"]
    segment_struct = F.struct(
        "start_bar", *[name for name in segments.columns if name not in SEGMENT_KEY]
    )
    note_struct = F.struct("start_sec", "track", "pitch", "velocity", "end_sec")
    bars = deduped_notes.groupBy(*bar_key).agg(
        F.sort_array(F.collect_list(note_struct)).alias("notes")
    )
    segment_starts = segments.select(
        *SONG_KEY,
        "part",
        F.col("start_bar").alias("bar"),
        segment_struct.alias("opens"),
    )
    return (
        build_contiguous_windows(
            bars.join(segment_starts, bar_key, "left"),
            [*SONG_KEY, "part"],
            "bar",
            SEGMENT_BARS,
        )
        .filter("steps[0].opens IS NOT NULL")
        .select(
            *SONG_KEY,
            "part",
            F.expr("steps[0].opens AS opens"),
            F.flatten("steps.notes").alias("notes"),
        )
        .select(*SONG_KEY, "part", "opens.*", "notes")
    )


def join_segment_notes(segments: DataFrame, deduped_notes: DataFrame) -> DataFrame:
    """Return one row per segment and note, with ``start_sec`` and ``end_sec`` relative to the segment start.

    This is a binned range join: the join key includes an aligned 16-bar bin, and a segment spans at most two bins.
    """
    segment_bins_expr = f"explode(sequence(start_bar div {SEGMENT_BARS}, (start_bar + {SEGMENT_BARS - 1}) div {SEGMENT_BARS}))"
    segment_start_sec = F.col("start_bar") * float(BAR_SECONDS)
    return (
        deduped_notes.withColumn("_stretch", F.expr(f"bar div {SEGMENT_BARS}"))
        .join(
            segments.withColumn("_stretch", F.expr(segment_bins_expr)),
            [*SONG_KEY, "part", "_stretch"],
        )
        .filter(f"bar - start_bar BETWEEN 0 AND {SEGMENT_BARS - 1}")
        .select(
            *segments.columns,
            "track",
            "pitch",
            "velocity",
            (F.col("start_sec") - segment_start_sec).alias("start_sec"),
            (F.col("end_sec") - segment_start_sec).alias("end_sec"),
        )
    )


def shift_to_slots(notes: DataFrame, slot_col: str) -> DataFrame:
    """Offset note times into their segment's 32-second slot, clipping end times to the slot boundary."""
    offset = F.col(slot_col) * SEGMENT_SECONDS
    clipped_end = F.when(F.col("end_sec") > SEGMENT_SECONDS, SEGMENT_SECONDS).otherwise(
        F.col("end_sec")
    )
    return notes.withColumns(
        {"start_sec": F.col("start_sec") + offset, "end_sec": clipped_end + offset}
    )


def concatenate_segments(notes: DataFrame) -> DataFrame:
    """Concatenate each song's distinct segments in order of first occurrence."""
    deduped_notes = checkpoint(deduplicate_notes(notes))
    segments = checkpoint(unique_segments(deduped_notes).select(*SEGMENT_KEY))
    block = F.expr(f"start_bar div {_BARS_PER_BLOCK}")
    indexed_segments = with_preceding_count(
        segments, SONG_KEY, block, ["start_bar", "part"], "slot"
    )
    shifted_notes = shift_to_slots(
        join_segment_notes(indexed_segments, deduped_notes), "slot"
    )
    return shifted_notes.select(
        *SONG_KEY, "slot", "track", "pitch", "start_sec", "end_sec"
    )


def sample_songs(notes: DataFrame, seed: int) -> DataFrame:
    """Sample three songs per theme uniformly with replacement, regardless of song length."""
    return sample_with_replacement(notes, ["theme"], "seq_id", SONGS_PER_SAMPLE, seed)


def filter_notes_by_songs(notes: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the notes that belong to the given songs."""
    return semi_join(notes, songs.select(*SONG_KEY))


def sample_segment_pairs(candidate_segments: DataFrame, seed: int) -> DataFrame:
    """Sample two distinct segments per theme as ``first`` and ``second`` structs, omitting themes with fewer than two."""
    segment_id = F.struct(*SEGMENT_KEY[1:])
    return (
        sample_without_replacement(
            candidate_segments, ["theme"], SEGMENT_KEY[1:], 2, seed
        )
        .groupBy("theme")
        .agg(F.min(segment_id).alias("first"), F.max(segment_id).alias("second"))
        .filter("first < second")
    )


def end_points(pairs: DataFrame) -> DataFrame:
    """Explode ``sample_segment_pairs`` output to one row per segment, with ``end_point`` 0 (first) or 1 (second)."""
    exploded = pairs.select(
        "theme", F.posexplode(F.array("first", "second")).alias("end_point", "segment")
    )
    return exploded.select("theme", "end_point", "segment.*")


def temperature(seed: int) -> Column:
    """Return a per-theme sampling temperature, chosen from 0.1, 0.2, ..., 1.6 by a seeded hash."""
    return (
        (F.pmod(seeded_hash(seed, "temperature", "theme"), TEMPERATURE_STEPS) + 1) / 10
    ).alias("temperature")


def build_pair_report(
    songs: DataFrame, candidate_segments: DataFrame, pairs: DataFrame, seed: int
) -> DataFrame:
    """Return one row per theme with its sampled songs, candidate segment count, sampled pair and temperature."""
    songs_by_theme = songs.groupBy("theme").agg(
        F.sort_array(F.collect_list("seq_id")).alias("songs")
    )
    segment_counts = candidate_segments.groupBy("theme").agg(
        F.count("*").alias("pool_size")
    )
    fields = {"seq_id": "seq_id", "track": "part", "start_bar": "start_bar"}
    pair_exprs = [
        f"{endpoint}.{field} AS {endpoint}_{alias}"
        for endpoint in ("first", "second")
        for alias, field in fields.items()
    ]
    return (
        songs_by_theme.join(segment_counts, "theme", "left")
        .join(pairs, "theme", "left")
        .select(
            "theme",
            _segment_kind(),
            *[
                F.expr(f"songs[{index}] AS song_{index + 1}")
                for index in range(SONGS_PER_SAMPLE)
            ],
            F.expr("ifnull(pool_size, 0) AS pool_size"),
            *map(F.expr, pair_exprs),
            temperature(seed),
        )
    )


def _segment_kind() -> Column:
    return (
        F.when(F.col("theme") == TRIO_THEME, "trio").otherwise("melody").alias("kind")
    )


def _aggregate_bar_notes(condition: Column) -> Column:
    """Aggregate a bar's distinct notes matching ``condition`` into a count and a space-separated pitch string."""
    note_set = F.collect_set(
        F.when(
            condition, F.struct((F.col("start_sec") + 0.0).alias("start_sec"), "pitch")
        )
    )
    return F.struct(
        F.size(note_set).alias("notes"),
        join_with_spaces(F.sort_array(note_set)["pitch"]).alias("pitches"),
    )


def _total(array_col: str) -> Column:
    return F.expr(f"aggregate({array_col}, 0L, (total, n) -> total + n)")
