"""Deterministic splits, samples and shuffles based on the seed and keys, independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import (
    PORTABLE_HASH_RANGE,
    portable_hash,
    seeded_hash,
)
from tablewright.operators.ordering import with_preceding_count
from tablewright.operators.partitions import get_num_blocks

TRAIN = "train"


def with_split(
    df: DataFrame,
    key: str,
    held_out_fraction: float,
    seed: int,
    held_out: str = "test",
    folds: int | None = None,
) -> DataFrame:
    """Add a ``split`` column and, if ``folds`` is given, a ``fold`` number for the training rows.

    A row's split is independent of other rows, so it is the same before and after cleaning.
    """
    key_hash = portable_hash(seed, key)
    is_training = key_hash >= held_out_fraction * PORTABLE_HASH_RANGE
    new_columns = {"split": F.when(is_training, TRAIN).otherwise(held_out)}
    if folds:
        new_columns["fold"] = F.when(is_training, (key_hash % folds).cast("int"))
    return df.withColumns(new_columns)


def sample_with_replacement(
    df: DataFrame, by: Sequence[str], item_col: str, num_draws: int, seed: int
) -> DataFrame:
    """Sample each group's distinct items uniformly with replacement, adding a 1-based ``draw_no``.

    Each draw selects the item with the smallest hash, so a task shuffles only one candidate per group and draw.
    """
    draw_hashes = [
        seeded_hash(seed, f"draw {draw_no}", *by, item_col)
        for draw_no in range(1, num_draws + 1)
    ]
    sampled = df.groupBy(*by).agg(
        F.array(*[F.min_by(item_col, h) for h in draw_hashes]).alias("_winners")
    )
    numbered = sampled.select(*by, F.posexplode("_winners").alias("draw_no", item_col))
    return numbered.withColumn("draw_no", F.col("draw_no") + 1)


def sample_without_replacement(
    df: DataFrame, by: Sequence[str], keys: Sequence[str], num_draws: int, seed: int
) -> DataFrame:
    """Sample up to ``num_draws`` rows per group without replacement. Spark applies the limit before the shuffle."""
    window = Window.partitionBy(*by).orderBy(
        seeded_hash(seed, "lottery", *by, *keys), *keys
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= num_draws)
        .drop("_place")
    )


def assign_shuffled_batches(
    df: DataFrame, by: Sequence[str], key: str, batch_size: int, seed: int
) -> DataFrame:
    """Randomly order all rows of each group and add consecutive, 0-based ``batch_no`` and ``slot`` numbers.

    The high bits of the hash split each group into evenly sized blocks that are numbered in parallel.
    """
    block_bits = get_num_blocks(df).bit_length()
    key_hash = seeded_hash(seed, "shuffle", key)
    numbered = with_preceding_count(
        df, by, F.shiftright(key_hash, 64 - block_bits), [key_hash, key], "_place"
    )
    return numbered.withColumns(
        {
            "batch_no": F.expr(f"_place div {batch_size}"),
            "slot": F.expr(f"int(_place % {batch_size})"),
        }
    ).drop("_place")
