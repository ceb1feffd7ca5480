"""Decode and encode MIDI files in a library with one directory per theme."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.sampling import sample_with_replacement
from tablewright.plans.music.tables import (
    BASS,
    DRUMS,
    MELODY,
    SIXTEENTH_SECONDS,
    SONG_KEY,
    SONGS_PER_SAMPLE,
)
from tablewright.sources import midi
from tablewright.sources.files import map_files

MAX_SONG_SECONDS = 86_400
# Inclusive range of General MIDI bass programs (0-based).
BASS_PROGRAMS = (32, 39)


def filter_theme_files(files: DataFrame) -> DataFrame:
    """Keep files, including hidden ones, whose path has the form ``theme/name``, preventing path traversal."""
    component_pattern = r"(?!\.\.?(?:/|\z))[^/\x00]+"
    return files.filter(
        F.col("path").rlike(rf"\A{component_pattern}/{component_pattern}\z")
    )


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Keep files at ``theme/name`` where neither component starts with a dot, and add ``theme`` and ``file_name``."""
    return files.filter(F.col("path").rlike(r"\A[^./][^/]*/[^./][^/]*\z")).withColumns(
        {
            "theme": F.substring_index("path", "/", 1),
            "file_name": F.substring_index("path", "/", -1),
        }
    )


def sample_files(
    files: DataFrame, seed: int = 0, num_draws: int = SONGS_PER_SAMPLE
) -> DataFrame:
    """Sample each theme's visible files with replacement, numbering the draws. File contents are not read."""
    return sample_with_replacement(
        filter_visible_files(files), ["theme"], "path", num_draws, seed
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each visible file into one row per note, or a single row with an ``error`` if it is unreadable."""
    decoded = filter_visible_files(files).select(
        "theme", "path", midi.decode("content").alias("file")
    )
    return decoded.select("theme", "path", "file.error", F.inline_outer("file.notes"))


def select_decoded_notes(decoded: DataFrame) -> DataFrame:
    """Select the note rows from the output of ``decode_files``."""
    return decoded.filter("pitch IS NOT NULL").drop("error")


def piano_rolls(notes: DataFrame) -> DataFrame:
    """Quantize decoded notes to sixteenth notes at a common tempo and assign a melody, bass or drums ``track``.

    Notes with the same track, start and pitch are merged; chords and simultaneous drum hits are preserved.
    """
    is_drums = F.col("channel") == midi.DRUM_CHANNEL
    is_bass = F.col("program").between(*BASS_PROGRAMS)
    track = F.when(is_drums, DRUMS).when(is_bass, BASS).otherwise(MELODY)
    start = F.col("start_sixteenth") * SIXTEENTH_SECONDS
    end = F.greatest("end_sixteenth", F.col("start_sixteenth") + 1) * SIXTEENTH_SECONDS
    grouped_notes = notes.groupBy(
        "theme", "path", track.alias("track"), start.alias("start_sec"), "pitch"
    )
    return grouped_notes.agg(
        F.max(end).alias("end_sec"), F.max("velocity").alias("velocity")
    )


def encode_song_files(notes: DataFrame) -> DataFrame:
    """Encode each song that has valid notes as a MIDI file, returning its ``path`` and ``content`` chunks."""
    valid_notes = notes.select(
        *SONG_KEY, "track", "start_sec", "end_sec", "pitch", "velocity"
    ).filter(
        f"0 <= start_sec AND start_sec < end_sec AND end_sec <= {MAX_SONG_SECONDS} "
        "AND pitch BETWEEN 0 AND 127 AND velocity BETWEEN 1 AND 127"
    )
    channel = F.when(F.col("track") == DRUMS, midi.DRUM_CHANNEL).otherwise(
        F.pmod("track", midi.DRUM_CHANNEL)
    )
    # Percent-encode the theme so that even ".." or "a/b" maps to one non-hidden directory; an empty theme maps to "%".
    theme_dir = F.expr("if(theme = '', '%', replace(url_encode(theme), '.', '%2E'))")
    return midi.encode(
        valid_notes.distinct().withColumn("channel", channel), SONG_KEY
    ).select(
        F.concat(
            theme_dir, F.lit("/"), F.col("seq_id").cast("string"), F.lit(".mid")
        ).alias("path"),
        "content",
    )


def summarize_song_files(paths: DataFrame, base_dir: str) -> DataFrame:
    """Summarize the files written from ``encode_song_files`` output, using only their paths and contents."""
    theme_sql = "if(startswith(path, '%/'), '', url_decode(substring_index(path, '/', 1))) AS theme"
    seq_id_sql = "bigint(replace(substring_index(path, '/', -1), '.mid')) AS seq_id"
    return map_files(paths, base_dir, midi.tally, midi.SUMMARY_SCHEMA).selectExpr(
        theme_sql, seq_id_sql, "* EXCEPT (path)"
    )
