"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import create_literal_table

# Column names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row digest size rule kept terms vector lines ids rare draw rank dropped root host key n_lines n_tokens "
    "fingerprint toxic sequence_id _salt _block a.b"
).split()


def prose(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    """Generate random synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join("aeiostnrlm"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, word_count, 12)
    )


def generate_random_strings(
    fragments: list[str], count: int, fragment_limit: int = 12
) -> list[str]:
    """Generate ``count`` strings, each concatenating fewer than ``fragment_limit`` randomly sampled fragments."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE ",
    "É é\u00a0no\u2003break \x85 \x1c 😀 e\u0301 \x00 İ",
    "a b c\r\na b c\r\n#1 <b> & $2 | 3% *\n \n \na b c",
    "la " * 5000,
    "x" * 20_000,
    prose(1, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id here"),
    (None, None),
    (50, prose(2, 80)),
    (50, prose(2, 80)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of document IDs and texts."""
    return create_literal_table(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMN_NAMES``, each set to its own name, and a map column, which Spark cannot hash or sort."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES],
        F.expr("map(1, 2) AS meta"),
    )


def assert_columns_preserved(
    rows: list[dict], overwritten: set[str] = frozenset()
) -> None:
    """Assert that the ``overwritten`` output columns changed and all other conflicting columns are unchanged."""
    assert rows and all(
        (row[name] == name) != (name in overwritten)
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
