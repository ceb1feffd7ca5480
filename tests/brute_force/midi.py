"""Reference MIDI decoder that parses every event and scans for each note's note-off event."""

import io
from fractions import Fraction

DATA_BYTES = {0x8: 2, 0x9: 2, 0xA: 2, 0xB: 2, 0xC: 1, 0xD: 1, 0xE: 2}


class Reader(io.BytesIO):
    def exactly(self, size: int) -> bytes:
        if len(data := self.read(size)) < size:
            raise EOFError
        return data

    def number(self, size: int = 1) -> int:
        return int.from_bytes(self.exactly(size))

    def variable(self, acc: int = 0) -> int:
        byte = self.number()
        return acc * 128 + byte if byte < 128 else self.variable(acc * 128 + byte - 128)


def events(chunk: bytes) -> list[tuple[int, int, bytes]]:
    reader, parsed_events, tick = Reader(chunk), [], 0
    while reader.tell() < len(chunk):
        tick += reader.variable()
        status = reader.number()
        if status < 128:
            reader.seek(-1, io.SEEK_CUR)
            status = next(
                prev_status
                for _, prev_status, _ in reversed(parsed_events)
                if prev_status < 0xF0
            )
        meta_type = reader.exactly(1 if status == 0xFF else 0)
        parsed_events.append(
            (
                tick,
                status,
                meta_type
                + reader.exactly(DATA_BYTES.get(status >> 4) or reader.variable()),
            )
        )
    return parsed_events


def notes(content: bytes, in_quarters: bool = False) -> list[tuple] | None:
    """Return the notes in a file, or None if it is truncated or not MIDI.

    With ``in_quarters``, times are in quarter notes instead of seconds and each note includes its program number.
    """
    reader, tracks = Reader(content), []
    try:
        if reader.exactly(8) != b"MThd\0\0\0\6":
            return None
        _, track_count, resolution = (reader.number(2) for _ in range(3))
        for _ in range(track_count):
            reader.exactly(4)
            tracks.append(events(reader.exactly(reader.number(4))))
    except EOFError:
        return None
    tempos = [(0, 500_000)]
    tempos += [
        (tick, int.from_bytes(data[1:]))
        for tick, status, data in tracks[0]
        if (status, data[0]) == (255, 81)
    ]

    def tick_to_seconds(tick: int) -> float:
        starts = [min(start, tick) for start, _ in tempos] + [tick]
        total = sum(
            (starts[i + 1] - starts[i]) * tempo for i, (_, tempo) in enumerate(tempos)
        )
        return float(Fraction(total, resolution * 10**6))

    parsed_notes = []
    for track_index, track in enumerate(tracks):
        note_events = [
            (tick, s & 15, d[0], d[1] * (s >= 0x90)) if s < 0xA0 else (tick, None, 0, 0)
            for tick, s, d in track
        ]
        for pos, (start, channel, pitch, velocity) in enumerate(note_events):
            note_off_ticks = (
                event[0]
                for event in note_events[pos:]
                if event[1:] == (channel, pitch, 0)
            )
            if velocity and (end := next(note_off_ticks, start)) > start:
                programs = (
                    data[0]
                    for _, status, data in reversed(track[:pos])
                    if status == 0xC0 + channel
                )
                if in_quarters:
                    timing = (
                        Fraction(start, resolution),
                        Fraction(end, resolution),
                        next(programs, 0),
                    )
                else:
                    timing = (tick_to_seconds(start), tick_to_seconds(end))
                parsed_notes.append((track_index, channel, pitch, velocity, *timing))
    return parsed_notes
