"""Small test tables covering edge cases. All rows, including the malformed ones, are synthetic."""

import json
import random
import struct
from datetime import datetime, timedelta
from math import inf, nan

from tablewright.plans.dating.tables import INTERESTS, RATINGS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "back\\slash\\",
    '\\"',
    "#hash",
    "tab\there",
    "Éléonore à Noël",
    "€ and 😀",
    "null",
    "NaN",
    "<b>&amp;</b> _x000D_",
    "${env:HOME} it's",
]


def at(minutes: float) -> datetime:
    return datetime(2024, 5, 1) + timedelta(minutes=minutes)


def rentals() -> list[tuple]:
    max_bigint = 2**63 - 1
    rows = [
        (1, 10, "mobile", "ended", 1.0, None, None),
        (2, 10, "mobile", "ended", 2.0, None, None),
        (3, 11, "connect", "ended", 3.0, None, None),
        (4, None, None, "ended", 10.0, None, None),
        (5, 12, "Mobile", "ended", nan, None, nan),
        (6, 12, "mobile", None, -720.0, None, None),
        (7, 12, "mobile", "ended", 720.0, None, None),
        (8, 12, "connect", "ended", 0.0, None, None),
        (9, 12, "connect", "ended", -0.5, None, None),
        (10, 13, "mobile", "canceled", 30.0, 10, 0.0),
        (max_bigint, max_bigint - 1, "mobile", "ended", 719.5, None, None),
        (-4, 14, "mobile", "Canceled", None, 1, 30.0),
    ]
    rows += [
        (20 + i, 15, "mobile", "canceled", None, previous_id, 60.5)
        for i, previous_id in enumerate([*range(1, 10), 7, 999])
    ]
    rows += [
        (40, 15, "connect", "canceled", None, max_bigint, inf),
        (41, 15, None, "canceled", None, None, -0.5),
    ]
    gaps = [None, nan, 0.0, 29.9, 30.0, 720.0, 721.0, -5.0, 719.5]
    rows += [
        (50 + i, 16, "connect", "ended", 5.0, 1 + i % 4, gap)
        for i, gap in enumerate(gaps)
    ]
    rows += [
        (100 + i, 17, text, text, 0.1 * i, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return rows + [rows[0], rows[0], rows[12], rows[25]]


def speed_dates() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for i in range(60):
        row = {
            name: rng.choice([None, nan, *map(float, range(1, 11)), 13.0])
            for name in (*INTERESTS, *RATINGS)
        }
        row |= {
            "iid": 10**12 + i,
            "wave": 1,
            "gender": rng.choice([0, 1, None]),
            "decision": i % 2,
        }
        row |= {
            "is_match": rng.choice([0, 1, None]),
            "age": rng.choice([None, nan, 24.9, 25.0, -0.5]),
        }
        row |= {
            "age_o": rng.choice([None, 21.0, 30.5]),
            "field": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        }
        # Columns with tied modes, a constant, a constant only where another is non-null, and a single non-null value.
        row |= {"career": "aZé"[i % 3], "yoga": 0.1}
        row |= {"tv": 0.3, "art": float(i)} if i % 2 else {"tv": i + 0.7, "art": None}
        rows.append(row | {"prob": 5.0 if i == 7 else None})
    return rows + rows[:3]


def store_weeks() -> list[tuple]:
    rng = random.Random(2)
    dates = [
        "05-02-2021",
        "31-02-2022",
        "4-3-2022",
        "29-02-2024",
        " 05-02-2021",
        "01-01-0000",
        "",
        None,
        "a\nb",
    ]
    rows = []
    for i in range(1, 241):
        store_id = rng.choice([2.0, 10.0, 6.5, None, nan])
        temperature = rng.gauss(60, 15)
        fuel_price = rng.gauss(3, 0.4)
        # Unemployment is collinear with fuel price, and the flag with one store, so the fit has no unique solution.
        flag = float(store_id == 10.0)
        cpi = rng.gauss(180, 30)
        unemployment = 2 * fuel_price + 1
        sales = 900 + 4 * temperature - 80 * fuel_price + 300 * flag + rng.gauss(0, 40)
        rows.append(
            [
                i,
                store_id,
                dates[i % len(dates)],
                sales,
                flag,
                temperature,
                fuel_price,
                cpi,
                unemployment,
            ]
        )
    for row, (column_index, value) in zip(
        rows, [(3, None), (3, nan), (5, 900.0), (5, nan), (6, None), (7, 3000.0)]
    ):
        row[column_index] = value
    rows += [
        [
            300 + i,
            100.0 + i,
            None,
            1000.0 + i,
            None if i % 2 else 0.0,
            60.0,
            3.0,
            180.0,
            7.0,
        ]
        for i in range(12)
    ]
    return [tuple(row) for row in rows] + [
        (-7, 2.0**40, None, None, 0.5, None, None, None, None)
    ]


def car_prices() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(1, 301):
        brand = rng.choice(
            ["Citroën", "citroën", "Zed", "", "${env:HOME} it's", "😀", "￮", None]
        )
        mileage = rng.randrange(-50, 300_000)
        flags = [rng.random() < 0.5 for _ in range(5)]
        price = (
            90
            - mileage / 5000
            + 12 * flags[0]
            + 20 * (brand == "Zed")
            + rng.gauss(0, 5)
        )
        colour = f"rare {i}" if i % 25 == 0 else rng.choice(["grey", "black"])
        # Engine power and one flag are constant, and two flag columns are identical.
        body_type = rng.choice(["van", None])
        rows.append(
            [
                i,
                brand,
                mileage,
                100,
                "diesel",
                colour,
                body_type,
                *flags,
                flags[0],
                True,
                price,
            ]
        )
    for row, (column_index, value) in zip(
        rows, [(2, None), (3, None), (14, None), (14, nan), (14, inf), (8, None)]
    ):
        row[column_index] = value
    return [tuple(row) for row in rows]


def price_requests() -> list[tuple]:
    numbers = [
        "7",
        "7.0",
        "70.00",
        "7.5",
        "-0",
        "-0.0",
        "1e3",
        "1.5e1",
        "1e-3",
        "1e30",
        "1e999",
        "true",
        "null",
        "[1]",
    ]
    numbers += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9" * 50,
        f'"{2**63}"',
        "100",
        "0.0",
    ]
    numbers += [
        '"7"',
        '"+7"',
        '"-007"',
        '"7.0"',
        '" 7"',
        '"7\\n"',
        '"٧"',
        '""',
        '"1_0"',
        '{"a":1}',
    ]
    flags = [
        "true",
        "false",
        "0",
        "1",
        "1.0",
        "1e0",
        "2",
        "10",
        "null",
        "{}",
        '"YES"',
        '"oFF"',
        '"t"',
        '" t"',
        '"1.0"',
    ]
    strings = [
        '"Zed"',
        '" Zed"',
        '""',
        '"Citro\\u00ebn"',
        '"unheard of"',
        '"null"',
        "null",
        "7",
        "true",
        '["x"]',
    ]
    bodies = [
        None,
        "",
        " ",
        "{}",
        " {} \n",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    bodies += [
        "{'fuel': 'x'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{fuel: "x"}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
    ]
    bodies += [
        '{"Mileage": "x", "extra": {"fuel": 1, "fuel": 2}}',
        '{"mileage": "x", "mileage": 5}',
        '{"__seal__": 1}',
    ]
    bodies += [
        '{"mileage": 5, "mileage": null}',
        '{"winter_tires": 3, "fuel": 1, "automatic_car": []}',
    ]
    bodies += [
        '{"fuel": {"a": 1, "a": 2}}',
        '{},{"__seal__": 1}]',
        json.dumps({"remark": "x" * 50_000, "mileage": 3}),
    ]
    for field, values in (
        ("mileage", numbers),
        ("has_gps", flags),
        ("model_key", strings),
    ):
        bodies += [f'{{"{field}": {value}}}' for value in values]
    rows = [(i, at(i * 55), body) for i, body in enumerate(bodies)] + [
        (999, at(20 * 1440 - 0.001), "broken")
    ]
    return rows + rows[2:6] + rows[3:4]


def word_lexicon() -> list[tuple]:
    return [
        ("the", "the", True),
        ("was", "be", True),
        ("thee", "the", False),
        ("fires", "fire", False),
        ("fire", "flame", False),
        ("cannot", "can  not", False),
        ("uh", "", False),
    ]


def short_posts() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        "The FIRES was_here ½!",
        "thee the was",
        "fire fires uh cannot",
        "see http://x.example then",
    ]
    texts += [
        "aHTTPb",
        "no\u00a0break  two",
        "e\u0301 ΟΔΟΣ İz",
        "be be",
        "日本語 текст",
        "tie1 tie2",
        "tie2 tie1",
    ]
    texts += [" ".join(f"w{i}" for i in range(1100, 0, -1))]
    rows = [
        (3 * i - 10, text, [0, 1, 1, 0, None, 2, 1][i % 7])
        for i, text in enumerate(texts * 2)
    ]
    return rows + [(2**63 - 1, "fires last", 1)]


def api_responses() -> list[tuple]:
    def make_forecast(num_days: int, base_temp: float, **overrides) -> str:
        defaults = {
            "weather": [{"description": "sun, mostly"}, {"description": "x"}],
            "pop": 1,
            "wind_speed": base_temp % 3,
        }
        return json.dumps(
            {
                "daily": [
                    {"temp": {"day": base_temp + i}, **defaults, **overrides}
                    for i in range(num_days)
                ]
            }
        )

    malformed_days = [
        {},
        None,
        5,
        {"temp": 3, "pop": "0.5", "weather": []},
        {"weather": [{"description": ""}], "pop": True},
    ]
    malformed_days += [
        {"temp": {"day": "warm"}, "weather": [{"description": 7}], "wind_speed": 1e2},
        {"weather": {"a": 1}},
    ]
    forecasts = [
        make_forecast(8, 20),
        make_forecast(12, 20),
        make_forecast(3, 25.5),
        make_forecast(1, 9),
        json.dumps({"daily": malformed_days}),
    ]
    forecasts += [make_forecast(8, 11, pop=None), None, "", "[]", '{"daily": 3}']
    forecasts += [make_forecast(8, 40) + "x", make_forecast(8, 40)[:-1]]
    geocodes = [
        '[{"lat": "47.10", "lon": "-2.5"}, 5]',
        '[{"lat": 47.10, "lon": 0.00001}]',
    ]
    geocodes += ['[{"lat": "n/a", "lon": "+.5"}]']
    geocodes += [
        '[{"lon": "1e2"}, {"lat": "1", "lon": "2"}]',
        "[]",
        '{"lat": "1", "lon": "2"}',
        None,
        "[null]",
    ]
    geocodes += [
        '[{"lat": "1", "lon": "2"}] x',
        "[{'lat': '1', 'lon': '2'}]",
        '[{"lat": true, "lon": "3."}]',
    ]
    rows = [
        ("forecast", CITIES[i], at(10), 200, body) for i, body in enumerate(forecasts)
    ]
    rows += [
        ("geocode", CITIES[i], at(10), 200, body) for i, body in enumerate(geocodes)
    ]
    rows += [("forecast", CITIES[0], at(5), 200, make_forecast(8, 99))]
    rows += [("forecast", CITIES[0], at(50), 502, make_forecast(8, 98))]
    rows += [
        ("forecast", CITIES[6], at(1), 200, make_forecast(8, 97)),
        ("geocode", "only failed", at(1), None, None),
    ]
    rows += [("geocode", CITIES[4], at(10), 200, '[{"lat": "5", "lon": "6"}]')]
    return [(i, *row) for i, row in enumerate(rows)]


CITIES = [
    "Val d'Or",
    "a b  c",
    "Évry",
    "evry",
    "",
    "Zed ",
    "100%s",
    "h",
    "i",
    "j",
    "k",
    "l",
]


def tune(seq_id: int, theme: str, track: int, bars, period: int = 5) -> list[tuple]:
    return [
        (
            seq_id,
            theme,
            track,
            2.0 * bar + offset,
            2.0 * bar + offset + 1.5,
            60 + bar % period,
            80,
        )
        for bar in bars
        for offset in (0.0, 1.25)
    ]


def song_notes() -> list[tuple]:
    rows = [
        note
        for num_bars in (15, 16, 17)
        for note in tune(num_bars, "sad", 0, range(num_bars))
    ]
    rows += tune(1, "sad", 0, range(3, 300)) + tune(1, "sad", 3, range(20))
    rows += tune(1, "Dance", -1, range(1015, 1045), period=31)
    rows += tune(2, "", 0, [*range(16), *range(17, 34)]) + tune(
        2, "../up_", 7, range(16)
    )
    rows += [
        note
        for track in range(4)
        for note in tune(1, "dance", track, range(track, 24), 2 + track)
    ]
    rows += (
        tune(3, "dance", 0, range(20))
        + tune(3, "dance", 1, range(20))
        + tune(-9, "short", 0, range(2))
    )
    intervals = [
        (0.0, None),
        (-0.0, 99.0),
        (0.1, nan),
        (0.2, inf),
        (0.3, 0.3),
        (0.4, 0.4001),
        (0.5, 0.1),
        (-1.0, 1.0),
    ]
    intervals += [(nan, 1.0), (inf, inf), (86_399.0, 86_400.0), (86_399.0, 86_401.0)]
    rows += [(16, "sad", 0, start, end, 60, 90) for start, end in intervals]
    rows += [
        (17, "sad", 0, 1.0, 2.0, pitch, velocity)
        for pitch, velocity in [(0, 1), (127, 127), (128, 9), (5, 0)]
    ]
    return rows + rows[30:50]


def make_midi_file(*tracks: str, file_format: int = 1, resolution: int = 96) -> bytes:
    """Build a MIDI file from hex-encoded track events."""
    chunks = [bytes.fromhex(f"{events} 00 ff2f00") for events in tracks]
    header = struct.pack(">4sIHHH", b"MThd", 6, file_format, len(chunks), resolution)
    return header + b"".join(
        struct.pack(">4sI", b"MTrk", len(chunk)) + chunk for chunk in chunks
    )


def midi_files() -> list[tuple]:
    def make_melody(base_pitch: int) -> bytes:
        return make_midi_file(
            " ".join(
                f"00 90{base_pitch + i % 7:02x}40 8140 80{base_pitch + i % 7:02x}00"
                for i in range(40)
            )
        )

    valid_midi = make_midi_file("00 903c40 60 803c00")
    files = {
        f"sad/tune {base_pitch}.MID": make_melody(base_pitch)
        for base_pitch in (50, 60, 70)
    }
    files |= {
        path: valid_midi
        for path in (
            "sad/_intro.mid",
            "sad/a:b [1]*%20é.gz",
            "_misc/x",
            "k=v/x",
            "sad/x._COPYING_",
        )
    }
    files |= {
        path: valid_midi
        for path in (
            "sad/.hidden",
            ".sad/x",
            "top",
            "a/b/c",
            "/x",
            "sad/",
            "../x",
            "sad/..",
        )
    }
    return [
        *files.items(),
        ("dance/empty.mid", b""),
        ("dance/cut.mid", valid_midi[:-2]),
        ("dance/text.mid", b"hello"),
    ]


def embeddings() -> list[tuple]:
    vectors = [[1.0, 0.0], [0.0, 2.0], [0.0, 2.0], [0.0, -1.0], [0.0, 0.0], [3.0, 4.0]]
    vectors += [[1.0, 2.0, 3.0], [3.0, 1.0, 0.5]]
    invalid_vectors = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(10 * i, vector, 0) for i, vector in enumerate(vectors)]
    rows += [(10 * i + 5, vector, 0) for i, vector in enumerate(invalid_vectors)]
    return rows + [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], 1),
        (-(2**62), [0.1, 0.7], 2),
        (2**62, [0.3, 0.2], 2),
    ]
