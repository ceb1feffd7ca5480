"""Table definitions for notes, MIDI files and embeddings, plus shared music constants."""

from tablewright.sources.tables import Table

SONG_NOTES = Table(
    "song_notes",
    "seq_id bigint, theme string, track int, start_sec double, end_sec double, pitch int, velocity int",
)
MIDI_FILES = Table("midi_files", "path string, content binary")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")

SONG_KEY = ("theme", "seq_id")
MELODY, BASS, DRUMS = TRIO_TRACKS = (0, 1, 2)
TRIO_THEME = "dance"

BAR_SECONDS = 2
SIXTEENTH_SECONDS = BAR_SECONDS / 16
SEGMENT_BARS = 16
SEGMENT_SECONDS = BAR_SECONDS * SEGMENT_BARS
SONGS_PER_SAMPLE = 3
INTERPOLATION_STEPS = 3
