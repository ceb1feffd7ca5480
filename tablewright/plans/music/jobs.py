"""Job entry points for the music library. ``files`` and ``notes`` are paths to Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import semi_join
from tablewright.operators.partitions import repartition_small_scan
from tablewright.plans.music import composition, library, segments
from tablewright.plans.music.tables import MIDI_FILES, SONG_NOTES, SONGS_PER_SAMPLE
from tablewright.sources.files import list_subfolder_files, read_files, write_files
from tablewright.sources.tables import write_table, write_tables
from tablewright.workspace import checkpoint


def scan_library(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Ingest the non-hidden, non-empty files in a library's theme directories into ``<output>/midi_files``."""
    files = read_files(list_subfolder_files(spark, folder), folder).filter(
        "length(content) > 0"
    )
    return write_table(library.filter_visible_files(files), f"{output}/midi_files")


def decode_library(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Write decoded notes to ``<output>/notes``, and unreadable files with their errors to ``<output>/quarantine``."""
    decoded = checkpoint(
        library.decode_files(
            repartition_small_scan(MIDI_FILES.read(spark, files), "path")
        )
    )
    tables = {
        "notes": library.select_decoded_notes(decoded),
        "quarantine": decoded.filter("error IS NOT NULL").select(
            "theme", "path", "error"
        ),
    }
    return write_tables(tables, output)["notes"]


def build_piano_rolls(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Quantize melody, bass and drums to sixteenth notes and write ``<output>/piano_rolls``, partitioned by theme."""
    notes = library.select_decoded_notes(
        library.decode_files(
            repartition_small_scan(MIDI_FILES.read(spark, files), "path")
        )
    )
    return write_table(
        library.piano_rolls(notes), f"{output}/piano_rolls", partition_by=["theme"]
    )


def build_segments(spark: SparkSession, notes: str, output: str) -> DataFrame:
    """Write each song's distinct segments with their notes to ``<output>/segments``, partitioned by theme."""
    deduped_notes = checkpoint(
        segments.deduplicate_notes(SONG_NOTES.read(spark, notes))
    )
    segments_with_notes = segments.with_note_lists(
        segments.unique_segments(deduped_notes), deduped_notes
    )
    # Empty partition values are read back as null. Themes are never null, so restore the empty string.
    return write_table(
        segments_with_notes, f"{output}/segments", partition_by=["theme"]
    ).fillna("", ["theme"])


def draw_segment_pairs(
    spark: SparkSession, notes: str, output: str, seed: int = 0
) -> DataFrame:
    """Sample three songs and two of their segments per theme; write ``<output>/pairs`` and ``<output>/pair_notes``."""
    all_notes = SONG_NOTES.read(spark, notes)
    songs = checkpoint(segments.sample_songs(all_notes, seed))
    deduped_notes = checkpoint(
        segments.deduplicate_notes(segments.filter_notes_by_songs(all_notes, songs))
    )
    candidates = checkpoint(
        segments.unique_segments(deduped_notes).select(*segments.SEGMENT_KEY)
    )
    pairs = segments.sample_segment_pairs(candidates, seed)
    tables = {
        "pairs": segments.build_pair_report(songs, candidates, pairs, seed),
        "pair_notes": segments.join_segment_notes(
            segments.end_points(pairs), deduped_notes
        ),
    }
    return write_tables(tables, output)["pairs"]


def export_songs(spark: SparkSession, notes: str, output: str) -> DataFrame:
    """Write each song to ``<output>/<theme>/<seq_id>.mid``, overwriting existing files; return a summary per file."""
    written_paths = write_files(
        library.encode_song_files(SONG_NOTES.read(spark, notes)), output
    )
    return library.summarize_song_files(written_paths, output)


def generate_music(
    spark: SparkSession,
    files: str,
    output: str,
    theme: str | None = None,
    seed: int = 0,
    attempts: int = 6,
) -> DataFrame:
    """Generate a piece for one theme or for each; write ``<output>/pieces``, ``end_points`` and the ``midi`` files.

    Three files are sampled with replacement, and only sampled files are decoded. If they contain fewer than
    two segments, the next sample is used. A theme is skipped after ``attempts`` unsuccessful samples.
    """
    visible_files = library.filter_visible_files(MIDI_FILES.read(spark, files))
    theme_files = (
        visible_files
        if theme is None
        else visible_files.filter(F.col("path").startswith(f"{theme}/"))
    )
    sampled_files = checkpoint(
        library.sample_files(theme_files, seed, attempts * SONGS_PER_SAMPLE)
    )
    piano_rolls = library.piano_rolls(
        library.select_decoded_notes(
            library.decode_files(semi_join(theme_files, sampled_files.select("path")))
        )
    )
    endpoint_notes = write_table(
        composition.sample_endpoints(piano_rolls, sampled_files, seed),
        f"{output}/end_points",
    )
    pieces = write_table(composition.blend(endpoint_notes, seed), f"{output}/pieces")
    write_files(
        library.encode_song_files(pieces.withColumn("seq_id", F.lit(seed))),
        f"{output}/midi",
    )
    return pieces
