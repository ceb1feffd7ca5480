"""Read and write Standard MIDI Files. Decoding parses each file in Python; encoding uses Spark expressions."""

import struct
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.functions.expressions import ColumnOrName

# Constants defined by the MIDI standard.
NOTE_OFF = 0x80
NOTE_ON = 0x90
PROGRAM_CHANGE = 0xC0
CHANNEL_PRESSURE = 0xD0
SYSTEM_EXCLUSIVE, ESCAPE, META = 0xF0, 0xF7, 0xFF
END_OF_TRACK, SET_TEMPO = 0x2F, 0x51
DRUM_CHANNEL = 9
DEFAULT_MICROSECONDS_PER_QUARTER = 500_000

TICKS_PER_QUARTER = 480
TICKS_PER_SECOND = TICKS_PER_QUARTER * 1_000_000 // DEFAULT_MICROSECONDS_PER_QUARTER
_TICKS_PER_CHUNK = 64 * TICKS_PER_SECOND
_FILES_PER_BATCH = 32

_NOTE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("track_no", "channel", "pitch", "velocity")]
    + [(name, pa.float64()) for name in ("start_sec", "end_sec")]
    + [
        ("start_sixteenth", pa.int64()),
        ("end_sixteenth", pa.int64()),
        ("program", pa.int32()),
    ]
)
_DECODE_RESULT_TYPE = pa.struct(
    [("notes", pa.list_(_NOTE_TYPE)), ("error", pa.string())]
)
SUMMARY_SCHEMA = "tracks int, note_count bigint, pitch_sum bigint, velocity_sum bigint, size_bytes bigint"

# Note event: (track_no, tick, channel, pitch, velocity), with velocity 0 for a note-off.
# Program change: (track_no, tick, channel, None, program). Tempo change: (track_no, tick, None, None, tempo).
Event = tuple[int, int, int | None, int | None, int]
# Marks the end of input; this value is neither a valid status byte nor a valid data byte.
_EOF_SENTINEL = 0xF4


def decode(content: ColumnOrName) -> Column:
    """Decode MIDI bytes into a struct containing the ``notes``, or an ``error`` message if parsing fails."""

    def try_decode(data: bytes) -> dict:
        try:
            return {"notes": read_notes(data)}
        except ValueError as error:
            return {"error": str(error)}

    @F.arrow_udf(from_arrow_type(_DECODE_RESULT_TYPE))
    def decode_udf(files: pa.Array) -> pa.Array:
        # Decode in small batches because notes use several times more memory as Python objects.
        batches = (
            files.slice(start, _FILES_PER_BATCH)
            for start in range(0, len(files) + 1, _FILES_PER_BATCH)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(try_decode, batch.to_pylist())), _DECODE_RESULT_TYPE)
                for batch in batches
            ]
        )

    return decode_udf(content)


def tally(blocks: Iterable[bytes]) -> dict[str, int]:
    """Stream a file to compute its ``SUMMARY_SCHEMA`` metrics, counting note-ons and the tracks that contain them."""
    block_sizes = []
    tracks = set()
    note_count = 0
    pitch_sum = 0
    velocity_sum = 0

    def record_size(block: bytes) -> bytes:
        block_sizes.append(len(block))
        return block

    for track_no, _, _, pitch, velocity in _read_file(
        chain.from_iterable(map(record_size, blocks))
    )[1]:
        if velocity and pitch is not None:
            tracks.add(track_no)
            note_count = note_count + 1
            pitch_sum = pitch_sum + pitch
            velocity_sum = velocity_sum + velocity
    summary = {
        "tracks": len(tracks),
        "note_count": note_count,
        "pitch_sum": pitch_sum,
        "velocity_sum": velocity_sum,
    }
    return summary | {"size_bytes": sum(block_sizes)}


def read_notes(data: bytes) -> list[tuple]:
    """Parse the notes in a MIDI file.

    A note-off ends all active notes with the same track, channel and pitch; unterminated notes are dropped.
    Times are in seconds and in sixteenths rounded half up. Each note uses the latest program set in its own track.
    """
    resolution, events = _read_file(iter(data))
    tempo_ticks = [0]
    tempos = [DEFAULT_MICROSECONDS_PER_QUARTER]
    elapsed = [0]
    active_notes = defaultdict(list)
    programs = defaultdict(int)
    completed_notes = []
    for track_no, tick, channel, pitch, value in events:
        if channel is None:
            if track_no == 0:
                elapsed.append(elapsed[-1] + (tick - tempo_ticks[-1]) * tempos[-1])
                tempo_ticks.append(tick)
                tempos.append(value)
        elif pitch is None:
            programs[track_no, channel] = value
        elif value:
            active_notes[track_no, channel, pitch].append(
                (value, tick, programs[track_no, channel])
            )
        else:
            for velocity, start_tick, program in active_notes.pop(
                (track_no, channel, pitch), ()
            ):
                completed_notes.append(
                    ((track_no, channel, pitch, velocity), (start_tick, tick), program)
                )

    def to_sixteenths(tick: int) -> int:
        return (8 * tick + resolution) // (2 * resolution)

    def to_seconds(tick: int) -> float:
        index = bisect_right(tempo_ticks, tick) - 1
        return (elapsed[index] + (tick - tempo_ticks[index]) * tempos[index]) / (
            resolution * 1_000_000
        )

    timed_notes = [
        (*note, *map(to_seconds, span), *map(to_sixteenths, span), program)
        for note, span, program in completed_notes
    ]
    return [note for note in timed_notes if note[4] < note[5]]


def _read_file(data: Iterator[int]) -> tuple[int, Iterator[Event]]:
    """Return the ticks per quarter note and an iterator of all track events. Malformed input raises ``ValueError``."""
    if (
        bytes(islice(data, 4)) != b"MThd"
        or (header_size := int.from_bytes(_read_exact(data, 4))) < 6
    ):
        raise ValueError("not a MIDI file")
    file_format, track_count, resolution = struct.unpack_from(
        ">HHh", _read_exact(data, header_size)
    )
    if resolution <= 0 or file_format > 1 or (file_format == 0 and track_count != 1):
        raise ValueError("not of format 0 or 1 with ticks per quarter")
    return resolution, chain.from_iterable(
        _read_track(data, track_no) for track_no in range(track_count)
    )


def _read_track(data: Iterator[int], track_no: int) -> Iterator[Event]:
    """Yield the events in the next track chunk, skipping other chunk types."""
    while _read_exact(data, 4) != b"MTrk":
        _read_exact(data, int.from_bytes(_read_exact(data, 4)))
    # If the file ends before the declared chunk length, reading falls through to the second iterator, which raises.
    chunk = islice(
        chain(data, map(_read_exact, [data], [1])), int.from_bytes(_read_exact(data, 4))
    )
    tick, running_status = 0, None
    for byte in chunk:
        tick += _read_vlq(byte, chunk) if byte & 0x80 else byte
        status = next(chunk, _EOF_SENTINEL)
        if status in (META, SYSTEM_EXCLUSIVE, ESCAPE):
            event_type = _read_exact(chunk, 1)[0] if status == META else None
            payload = _read_exact(chunk, _read_vlq(_read_exact(chunk, 1)[0], chunk))
            if event_type == SET_TEMPO and len(payload) == 3:
                yield track_no, tick, None, None, int.from_bytes(payload)
            elif event_type == END_OF_TRACK:
                deque(chunk, maxlen=0)
            continue
        running_status, data1 = (
            (status, next(chunk, _EOF_SENTINEL))
            if status & 0x80
            else (running_status, status)
        )
        if running_status is None or running_status > SYSTEM_EXCLUSIVE:
            raise ValueError("unknown or cut event")
        event_type = running_status & 0xF0
        data2 = (
            0
            if event_type in (PROGRAM_CHANGE, CHANNEL_PRESSURE)
            else next(chunk, _EOF_SENTINEL)
        )
        if (data1 | data2) & 0x80:
            raise ValueError("bad or missing data byte")
        if event_type <= NOTE_ON:
            yield track_no, tick, running_status & 0x0F, data1, (
                data2 if event_type == NOTE_ON else 0
            )
        elif event_type == PROGRAM_CHANGE:
            yield track_no, tick, running_status & 0x0F, None, data1


def _read_vlq(byte: int, data: Iterator[int]) -> int:
    value = 0
    for _ in range(4):
        value = value << 7 | byte & 0x7F
        if byte < 0x80:
            return value
        byte = next(data, _EOF_SENTINEL)
    raise ValueError("overlong or cut number")


def _read_exact(data: Iterator[int], count: int) -> bytes:
    buffer = bytes(islice(data, count))
    if len(buffer) < count:
        raise ValueError("cut short")
    return buffer


def encode(notes_df: DataFrame, song_keys: Sequence[str]) -> DataFrame:
    """Encode each song as a format 1 MIDI file, returned as consecutive ``content`` rows for ``write_files``.

    ``notes_df`` must have ``track``, ``channel``, ``pitch``, ``velocity``, ``start_sec`` and ``end_sec``. Events
    are sorted and encoded in parallel, in chunks of about one minute. Only a song's encoded chunks are shuffled
    to a single task, and they are never concatenated in memory. Times must stay below 77 hours, the maximum
    delta time that the format can represent at this resolution.
    """
    start_tick = f"floor(start_sec * {TICKS_PER_SECOND} + 0.5)"
    end_tick = f"greatest(floor(end_sec * {TICKS_PER_SECOND} + 0.5), {start_tick} + 1)"
    # Pack each event's tick and three bytes into one integer; note-offs sort before note-ons at the same tick.
    note_on = f"shiftleft({start_tick}, 24) + shiftleft({NOTE_ON} + channel, 16) + shiftleft(pitch, 8) + velocity"
    note_off = f"shiftleft({end_tick}, 24) + shiftleft({NOTE_OFF} + channel, 16) + shiftleft(pitch, 8)"
    # The delta time of a chunk's first event is added later, once the previous chunk's last tick is known.
    delta_times = (
        "transform(sorted, (event, i) -> (event >> 24) - (get(sorted, i - 1) >> 24))"
    )
    event_to_hex = f"(event, pause) -> ifnull({_build_vlq_hex_sql('pause')}, '') || hex(event & {0xFFFFFF})"
    chunks_df = (
        notes_df.selectExpr(
            *song_keys, "track", f"explode(array({note_on}, {note_off})) AS event"
        )
        .groupBy(
            *song_keys,
            "track",
            F.expr(f"(event >> 24) div {_TICKS_PER_CHUNK} AS piece"),
        )
        .agg(F.sort_array(F.collect_list("event")).alias("sorted"))
        .selectExpr(
            *song_keys,
            "track",
            "piece",
            "element_at(sorted, 1) >> 24 AS first_tick",
            "element_at(sorted, -1) >> 24 AS last_tick",
            f"unhex(array_join(zip_with(sorted, {delta_times}, {event_to_hex}), '')) AS events",
        )
    )
    track_window = Window.partitionBy(*song_keys, "track").orderBy("piece")
    song_window = Window.partitionBy(*song_keys).orderBy("track", "piece")
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    end_of_track = bytes([0, META, END_OF_TRACK, 0])
    tempo_track = (
        bytes([0, META, SET_TEMPO, 3])
        + DEFAULT_MICROSECONDS_PER_QUARTER.to_bytes(3)
        + end_of_track
    )
    file_header = F.concat(
        F.lit(struct.pack(">4sIH", b"MThd", 6, 1)),
        _encode_big_endian(
            F.count_if("opens_track").over(song_window.rowsBetween(*unbounded_frame))
            + 1,
            2,
        ),
        F.lit(
            struct.pack(">H4sI", TICKS_PER_QUARTER, b"MTrk", len(tempo_track))
            + tempo_track
        ),
    )
    track_size = F.sum(F.length("events")).over(
        track_window.rowsBetween(*unbounded_frame)
    )
    track_header = F.concat(F.lit(b"MTrk"), _encode_big_endian(track_size, 4))
    track_footer = _bytes_or_empty(
        F.lead("piece").over(track_window).isNull(), F.lit(end_of_track)
    )
    headers = (
        _bytes_or_empty(F.row_number().over(song_window) == 1, file_header),
        _bytes_or_empty(F.col("opens_track"), track_header),
    )
    return (
        chunks_df.repartition(*song_keys)
        .withColumn(
            "pause",
            F.col("first_tick") - F.lag("last_tick", default=0).over(track_window),
        )
        .withColumn("opens_track", F.row_number().over(track_window) == 1)
        .withColumn(
            "events",
            F.concat(
                F.unhex(F.expr(_build_vlq_hex_sql("pause"))), "events", track_footer
            ),
        )
        .withColumn("content", F.concat(*headers, "events"))
        .sortWithinPartitions(*song_keys, "track", "piece")
        .select(*song_keys, "content")
    )


def _bytes_or_empty(condition: Column, data: Column) -> Column:
    return F.when(condition, data).otherwise(F.lit(b""))


def _encode_big_endian(value: Column, num_bytes: int) -> Column:
    checked_value = F.when(value < 256**num_bytes, value).otherwise(
        F.raise_error("A song is too large for a MIDI file.")
    )
    return F.unhex(F.lpad(F.hex(checked_value), 2 * num_bytes, "0"))


def _build_vlq_hex_sql(column: str) -> str:
    """Build SQL that hex-encodes a variable-length quantity: 7 bits per byte, high bit set on all but the last."""
    groups = [
        f"if({column} >> {7 * i} > 0, ({column} >> {7 * i} & 127 | 128) << {8 * i}, 0)"
        for i in (3, 2, 1)
    ]
    return f"if({column} < 128, lpad(hex({column}), 2, '0'), hex({' + '.join(groups)} + ({column} & 127)))"
