"""Named music queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.vectors import is_valid_vector
from tablewright.operators.partitions import repartition_small_scan
from tablewright.operators.sequences import interpolate_neighbours
from tablewright.plans.music import jobs, library, segments
from tablewright.plans.music.tables import (
    EMBEDDINGS,
    INTERPOLATION_STEPS,
    MIDI_FILES,
    SONG_NOTES,
)
from tablewright.sources.files import write_files
from tablewright.workspace import new_scratch_path


def midi_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library to theme directories, scan them and return each non-hidden file's size and SHA-256."""
    scratch_dir = new_scratch_path(spark, "midi-library")
    write_files(
        library.filter_theme_files(
            repartition_small_scan(MIDI_FILES.load(spark, data_dir), "path")
        ),
        f"{scratch_dir}/library",
    )
    return jobs.scan_library(spark, f"{scratch_dir}/library", scratch_dir).selectExpr(
        "theme",
        "file_name",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )


def midi_decode_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all readable MIDI files in the library into notes with start and end times."""
    notes = jobs.decode_library(
        spark, MIDI_FILES.path_in(data_dir), new_scratch_path(spark, "midi-notes")
    )
    return notes.drop("theme", "start_sixteenth", "end_sixteenth", "program")


def midi_piano_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the library's notes to a sixteenth-note grid and assign them to melody, bass and drums."""
    return jobs.build_piano_rolls(
        spark, MIDI_FILES.path_in(data_dir), new_scratch_path(spark, "piano-rolls")
    )


def theme_file_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three files per theme with replacement."""
    return library.sample_files(MIDI_FILES.load(spark, data_dir))


def melody_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all 16-bar single-track segments using a sliding window with a one-bar stride."""
    return segments.extract_melody_segments(SONG_NOTES.load(spark, data_dir))


def trio_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all 16-bar segments of dance songs that have melody, bass and drums in every bar."""
    return segments.trio_segments(SONG_NOTES.load(spark, data_dir))


def theme_unique_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment library, deduplicated per song: trios for dance and melodies for other themes."""
    unique_segments = jobs.build_segments(
        spark, SONG_NOTES.path_in(data_dir), new_scratch_path(spark, "segments")
    )
    return unique_segments.drop("notes").withColumnRenamed("part", "track")


def segment_concatenation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each song's distinct segments."""
    return segments.concatenate_segments(SONG_NOTES.load(spark, data_dir))


def theme_segment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three songs per theme, then two of their segments as interpolation endpoints."""
    return jobs.draw_segment_pairs(
        spark, SONG_NOTES.path_in(data_dir), new_scratch_path(spark, "segment-pairs")
    )


def theme_music_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the notes of a 96-second piece per theme by interpolating between two sampled segments."""
    return jobs.generate_music(
        spark, MIDI_FILES.path_in(data_dir), new_scratch_path(spark, "new-music")
    )


def song_midi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each song as a MIDI file and return summary counts for the written files."""
    return jobs.export_songs(
        spark, SONG_NOTES.path_in(data_dir), new_scratch_path(spark, "midi-export")
    )


def embedding_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three spherical interpolation steps from each latent vector to the next with the same label."""
    valid_embeddings = EMBEDDINGS.load(spark, data_dir).filter(
        F.isnotnull("label") & is_valid_vector("embedding")
    )
    return interpolate_neighbours(
        valid_embeddings, ["label"], "vec_id", "embedding", INTERPOLATION_STEPS
    )
