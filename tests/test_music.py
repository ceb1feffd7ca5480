import random
from collections import Counter, defaultdict
from contextlib import suppress

import pytest

from tablewright.plans.music import jobs, library, queries, sql
from tablewright.plans.music.tables import MIDI_FILES, SONG_NOTES
from tablewright.sources.midi import read_notes
from tests.brute_force import midi
from tests.odd_tables import make_midi_file, tune
from tests.support import assert_same_rows, collect_records, store, read_stored_records


def visible(data_dir) -> dict[str, bytes]:
    def is_visible(path_parts):
        return len(path_parts) == 2 and all(
            part and part[0] != "." for part in path_parts
        )

    return {
        row["path"]: row["content"]
        for row in read_stored_records(MIDI_FILES, data_dir)
        if is_visible(row["path"].split("/"))
    }


# Hand-written MIDI events at 96 ticks per quarter note. Expected notes are (track, channel, pitch, velocity, start, end).
@pytest.mark.parametrize(
    ("tracks", "notes"),
    [
        (["00 903c40 60 803c00"], [(0, 0, 60, 64, 0.0, 0.5)]),
        (
            ["00 913c40 8140 3c00 00 3e01 60 3e00"],
            [(0, 1, 60, 64, 0.0, 1.0), (0, 1, 62, 1, 1.0, 1.5)],
        ),
        (
            ["00 903c40 60 3c41 60 803c7f 60 803c00"],
            [(0, 0, 60, 64, 0.0, 1.0), (0, 0, 60, 65, 0.5, 1.0)],
        ),
        (["00 903c40 00 3c40 60 3c00"], [(0, 0, 60, 64, 0.0, 0.5)] * 2),
        (["00 903c40 00 803c00 00 903d40 60 813d00", "60 803d00"], []),
        (
            ["60 ff51030f4240", "00 ff5103000001 00 903c40 8140 3c00"],
            [(1, 0, 60, 64, 0.0, 1.5)],
        ),
        (
            ["00 f0037d01f7 00 c005 00 903c40 00 b0407f 30 d010 00 e00040 30 803c00"],
            [(0, 0, 60, 64, 0.0, 0.5)],
        ),
    ],
    ids=[
        "plain",
        "running status",
        "one release",
        "equal notes",
        "empty or open",
        "tempo",
        "other events",
    ],
)
def test_decodes_midi_events(tracks, notes):
    assert [note[:6] for note in read_notes(make_midi_file(*tracks))] == notes


def test_rejects_malformed_files():
    # Every invalid file below is deliberately corrupted.
    valid_file = make_midi_file("00 903c40 60 803c00", "00 903c40 60 803c00")
    invalid_files = [valid_file[:length] for length in range(len(valid_file))]
    invalid_files += [
        make_midi_file("00 3c40"),
        make_midi_file("00 90ff40"),
        make_midi_file("ffffffff00 903c40"),
        make_midi_file("00 ff0170"),
    ]
    invalid_files += [
        make_midi_file("", file_format=2),
        make_midi_file("", resolution=0xE728),
        make_midi_file("", resolution=0),
    ]
    for data in invalid_files:
        with pytest.raises(ValueError):
            read_notes(data)


def test_fuzzed_files_decode_or_raise_value_error():
    # Fuzz the decoder by overwriting random bytes of a valid file.
    valid_file = make_midi_file(
        "00 ff51030f4240 00 f0027df7", "00 c005 00 903c40 8140 3c00 00 3e01 60 803e00"
    )
    rng, decoded_count = random.Random(0), 0
    for _ in range(20_000):
        corrupted = bytearray(valid_file)
        for _ in range(rng.randrange(1, 4)):
            corrupted[rng.randrange(len(valid_file))] = rng.randrange(256)
        with suppress(ValueError):
            assert all(
                0 <= note[4] < note[5] and 0 < note[3] < 128
                for note in read_notes(bytes(corrupted))
            )
            decoded_count += 1
    assert 0 < decoded_count < 20_000


def test_export_round_trips_notes_and_overwrites_previous_output(spark, tmp_path):
    notes = tune(7, "sad", 0, [0, 1, 7, 8, 9, 40, 1200, 43_000]) + tune(
        7, "sad", 2, range(5, 30)
    )
    notes = [(*note[:4], note[3] + 0.123, *note[5:]) for note in notes]
    jobs.export_songs(
        spark, store(SONG_NOTES, notes[:1], tmp_path / "old.parquet"), f"{tmp_path}/out"
    )
    report_df = jobs.export_songs(
        spark, store(SONG_NOTES, notes, tmp_path / "new.parquet"), f"{tmp_path}/out"
    )
    (output_file,) = (tmp_path / "out" / "sad").iterdir()
    assert [row.size_bytes for row in report_df.collect()] == [
        output_file.stat().st_size
    ]
    decoded = sorted(
        read_notes(output_file.read_bytes()), key=lambda note: (note[0], note[4])
    )
    assert len(decoded) == len(notes)
    for actual, (_, _, track, start, end, pitch, velocity) in zip(decoded, notes):
        assert actual[:4] == ((2, 9) if track else (1, 0)) + (pitch, velocity)
        assert actual[4:6] == pytest.approx((start, end), abs=0.001)


def test_generates_three_steps_per_theme_with_segments(spark, supplied_dir):
    rows = collect_records(queries.theme_music_generation(spark, supplied_dir))
    tracks_by_step = defaultdict(set)
    for row in rows:
        assert (
            32 * row["step_no"]
            <= row["start_sec"]
            < row["end_sec"]
            <= 32 * (row["step_no"] + 1)
        )
        tracks_by_step[row["theme"], row["step_no"]].add(row["track"])
    assert tracks_by_step == {
        (theme, step): tracks
        for theme, tracks in (("sad", {0}), ("dance", {0, 1, 2}))
        for step in range(3)
    }


def test_generated_music_interpolates_between_two_segments(spark, tmp_path):
    def make_single_pitch_file(pitch: int) -> bytes:
        return make_midi_file(f"00 90{pitch:02x}40 60 80{pitch:02x}00 " * 64)

    source = store(
        MIDI_FILES,
        [
            ("sad/low", make_single_pitch_file(50)),
            ("sad/high", make_single_pitch_file(70)),
        ],
        tmp_path / "files.parquet",
    )
    generated_notes = collect_records(
        jobs.generate_music(spark, source, str(tmp_path), seed=4)
    )
    pitch_counts = [
        Counter(row["pitch"] for row in generated_notes if row["step_no"] == step)
        for step in range(3)
    ]
    assert (
        pitch_counts[0] + pitch_counts[2] == {50: 64, 70: 64}
        and len(pitch_counts[0]) == 1
    )
    assert (
        pitch_counts[1].total() == 64
        and min(pitch_counts[1][50], pitch_counts[1][70]) > 16
    )
    exported_notes = read_notes((tmp_path / "midi" / "sad" / "4.mid").read_bytes())
    assert (
        len(exported_notes) == len(generated_notes)
        and max(note[5] for note in exported_notes) == 96
    )
    assert_same_rows(
        jobs.generate_music(spark, source, str(tmp_path), seed=4), generated_notes
    )


def test_selected_theme_endpoints_preserve_chords_and_simultaneous_drums(
    spark, tmp_path
):
    def make_song(root: int) -> tuple[bytes, set]:
        voices = {0: (0, root, root + 4), 1: (1, root - 24, root - 12), 2: (9, 36, 42)}
        format_beat = "00 9{0}{1:02x}40 00 9{0}{2:02x}40 60 8{0}{1:02x}00 00 8{0}{2:02x}00 ".format
        content = make_midi_file(
            *["00 c121 " + format_beat(*voice) * 64 for voice in voices.values()]
        )
        return content, {
            (track, n / 2, pitch)
            for track in voices
            for pitch in voices[track][1:]
            for n in range(64)
        }

    (low_file, low_notes), (high_file, high_notes) = make_song(60), make_song(67)
    rows = [
        (f"{theme}/{name}", data)
        for theme in ("dance", "sad")
        for name, data in (("a", low_file), ("b", high_file))
    ]
    generated_notes = collect_records(
        jobs.generate_music(
            spark,
            store(MIDI_FILES, rows, tmp_path / "f.parquet"),
            str(tmp_path),
            "dance",
        )
    )
    endpoints = [
        {
            (r["track"], r["start_sec"] % 32, r["pitch"])
            for r in generated_notes
            if r["step_no"] == step
        }
        for step in (0, 2)
    ]
    assert endpoints in ([low_notes, high_notes], [high_notes, low_notes]) and {
        row["theme"] for row in generated_notes
    } == {"dance"}
