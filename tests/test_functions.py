import json
import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tablewright.functions import hashing, numeric, text
from tablewright.functions import json as strict
from tablewright.sources.tables import create_literal_table
from tests.brute_force.requests import parse_strict_json


def apply_column_function(spark, function, values, sql_type="double"):
    df = create_literal_table(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(function("x")).collect()]


def test_portable_hash_matches_documented_value(spark):
    assert apply_column_function(
        spark, lambda x: hashing.portable_hash(0, x), [42], "bigint"
    ) == [2845920338]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, nan, inf, -inf, None]
    assert apply_column_function(spark, numeric.is_finite, values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    texts = ["8.4", "-.5", "+3.", " 7\n", "8,4", "1e3", "NaN", "1d", "", ".", "٣", None]
    assert (
        apply_column_function(spark, numeric.parse_decimal, texts, "string")
        == [8.4, -0.5, 3.0] + [None] * 9
    )
    assert apply_column_function(
        spark, lambda x: numeric.parse_decimal(x, padded=True), texts, "string"
    )[3:5] == [7.0, None]


def test_integer_conversion_and_floor_formatting(spark):
    values = [6.0, -0.5, 2.0**31, 1e20, nan, inf]
    assert (
        apply_column_function(spark, numeric.whole_number, values) == [6] + [None] * 5
    )
    assert apply_column_function(spark, numeric.floor_text, values) == [
        "6",
        "-1",
        "2147483648",
        "1" + "0" * 20,
        None,
        None,
    ]


def test_bins_are_left_inclusive_and_last_bin_includes_maximum(spark):
    values = [0.0, 1.9, 2.0, 8.0]
    assert apply_column_function(
        spark, lambda x: numeric.equal_width_bin(x, F.lit(0), F.lit(8), 4), values
    ) == [0, 0, 1, 3]
    assert apply_column_function(
        spark, lambda x: numeric.equal_width_bin(x, x, x, 4), [5.0]
    ) == [0]


def test_sign_label_does_not_treat_nan_as_positive(spark):
    values = [0.1, 0.0, nan, None]
    assert apply_column_function(
        spark, lambda x: numeric.sign_label(x, "+", "-"), values
    ) == ["+", "-", "-", "-"]
    nullable_labels = apply_column_function(
        spark, lambda x: numeric.sign_label(x, "+", "-", label_missing=False), values
    )
    assert nullable_labels == ["+", "-", None, None]


def test_text_statistics_and_cleaning_match_python(spark):
    # Build random strings from edge-case fragments.
    rng = random.Random(0)
    fragments = [
        *"aZ9 _.\n\t\u00a0\u2003\u0085é½ΣİЖ語😀\u0301\U0001d400",
        "  ",
        "http",
        "HT",
        "TP",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    expected_cleaned = [
        "".join(c for c in t if c.isalnum() or c == " ")
        .lower()
        .strip(" ")
        .split("http")[0]
        for t in texts
    ]
    assert (
        apply_column_function(spark, text.clean_text, texts, "string")
        == expected_cleaned
    )
    assert apply_column_function(spark, text.word_count, texts, "string") == [
        len(t.split()) for t in texts
    ]
    expected_lengths = [
        len("".join(t.split())) / len(t.split()) if t.split() else None for t in texts
    ]
    assert (
        apply_column_function(spark, text.mean_word_length, texts, "string")
        == expected_lengths
    )


def test_json_validation_matches_python_parser(spark):
    # Fuzz the parser by randomly mutating valid documents.
    rng = random.Random(1)
    seed_documents = [
        {"a": 'x"y\\', "b": [1, -2.5e-3, True, None], "c": {"a": "_"}},
        {"a": 10},
        [{"a": "1"}, 2, "]"],
        {},
        [],
    ]
    texts = []
    for _ in range(6000):
        chars = list(json.dumps(rng.choice(seed_documents)))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", "null", *"{}[],:\"'\\ 01.e-_#\n"]
            )
        texts.append("".join(chars))
    parsed = [parse_strict_json(document) for document in texts]
    objects = apply_column_function(
        spark, lambda x: strict.parse_object(x, {"a": "string"}), texts, "string"
    )
    assert [result is not None for result in objects] == [
        isinstance(value, dict) for value in parsed
    ]
    lists = apply_column_function(spark, strict.parse_list, texts, "string")
    assert [result is not None for result in lists] == [
        isinstance(value, list) for value in parsed
    ]
    strings = apply_column_function(
        spark,
        lambda x: strict.as_string(strict.parse_object(x, {"a": "string"})["a"]),
        texts,
        "string",
    )
    members = [value.get("a") if isinstance(value, dict) else None for value in parsed]
    assert strings == [
        member if isinstance(member, str) else None for member in members
    ]


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (strict.as_number, [7.1, None, None, None, None]),
        (strict.as_string, [None, "7.10", None, None, "a_b"]),
        (strict.as_written, ["7.10", "7.10", "true", "null", "a_b"]),
    ],
)
def test_json_values_preserve_type_and_raw_text(spark, reader, expected):
    texts = [
        f'[{{"a": {{"b": {value}}}}}]'
        for value in ("7.10", '"7.10"', "true", "null", '"a_b"')
    ]
    assert (
        apply_column_function(
            spark,
            lambda x: reader(strict.member(strict.parse_list(x)[0], "a.b")),
            texts,
            "string",
        )
        == expected
    )
