"""Joins that handle skewed keys."""

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal, quoted
from tablewright.operators.partitions import get_num_blocks
from tablewright.workspace import checkpoint

_FIELD_BYTES = 12
_HOT_KEY_QUANTILES = 256
FILTER_WORDS_SETTING = "spark.tablewright.bloomFilterWords"
_DEFAULT_FILTER_WORDS = 2**19
_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, using null-safe equality.

    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from a
    shuffle, which is not the case for a lookup just grouped by the join key. The null-safe comparison
    forces a separate shuffle of the lookup, so skew handling applies. Without join keys, ``lookup``
    must have one row, which is added to every row through a scalar subquery.
    """
    if not on:
        with_lookup = df.withColumn("_lookup", lookup.select(F.struct("*")).scalar())
        return with_lookup.select("*", "_lookup.*").drop("_lookup")
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that have a match in ``keys_df``, joining on all of its columns. Nulls never match.

    The keys' size and range are computed first. The range is pushed down to the scan of ``df`` for
    Parquet data skipping. If the keys are small enough, they are broadcast to avoid shuffling ``df``.
    """
    join_keys = keys_df.columns
    keys_df = checkpoint(keys_df.dropna().distinct())
    range_exprs = [
        f"array(min({quoted(name)}), max({quoted(name)}))" for name in join_keys
    ]
    size_bytes, *bounds = keys_df.selectExpr(
        _total_bytes_sql(keys_df), *range_exprs
    ).first()
    for name, (low, high) in zip(join_keys, bounds):
        df = df.filter(F.col(quoted(name)).between(low, high))
    if size_bytes <= _get_broadcast_threshold(keys_df):
        return lookup_join(df, F.broadcast(keys_df), join_keys, "left_semi")
    df, keys_df = salt_hot_keys(df, join_keys, keys_df, join_keys, "_salt")
    return lookup_join(df, keys_df, [*join_keys, "_salt"], "left_semi").drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread the hot keys of ``left`` across tasks. ``left`` is read twice."""
    join_keys = [on] if isinstance(on, str) else on
    left, right = salt_hot_keys(left, join_keys, right, join_keys, "_salt")
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def salt_hot_keys(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column that spreads each hot key of ``left`` across tasks in proportion to its frequency.

    Rows of ``right`` with a hot key are replicated once per salt value; other keys get salt 0. AQE alone
    can miss skew caused by identical rows, because they compress so well. Hot keys are detected in one
    pass, as those whose hash spans several quantiles of the key hashes.
    """
    # Equal values only have equal hashes if they have the same type.
    cast_keys = [
        F.col(rk).try_cast(left.schema[lk].dataType)
        for lk, rk in zip(left_keys, right_keys, strict=True)
    ]
    left_hash = F.hash(*left_keys)
    right_hash = F.hash(*cast_keys)
    ranks = nested_literal(
        [step / _HOT_KEY_QUANTILES for step in range(_HOT_KEY_QUANTILES)],
        "array<double>",
    )
    (quantiles,) = left.agg(
        F.percentile_approx(left_hash, ranks, 4 * _HOT_KEY_QUANTILES)
    ).first()
    hot_hashes = {
        value: count for value, count in Counter(quantiles).items() if count > 1
    }
    if not hot_hashes:
        return left.withColumn(salt_col, F.lit(0)), right.withColumn(salt_col, F.lit(0))
    num_blocks = get_num_blocks(left)
    hot_salt_counts = [
        math.ceil(count / _HOT_KEY_QUANTILES * num_blocks)
        for count in hot_hashes.values()
    ]
    salt_counts = nested_literal([1, *hot_salt_counts], "array<int>")

    def get_num_salts(key_hash: Column) -> Column:
        return F.get(
            salt_counts,
            F.array_position(
                nested_literal(list(hot_hashes), "array<int>"), key_hash
            ).cast("int"),
        )

    # Use a hash rather than a random number so that the salt is deterministic across task retries.
    hashable_cols = [
        quoted(name)
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
    all_salts = F.explode(F.sequence(F.lit(0), get_num_salts(right_hash) - 1))
    return left.withColumn(
        salt_col, F.pmod(row_hash, get_num_salts(left_hash))
    ), right.withColumn(salt_col, all_salts)


def with_bloom_filter_match(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Flag the rows whose key may be in the single-column ``keys_df``, without shuffling ``df``.

    Uses a blocked Bloom filter. ``FILTER_WORDS_SETTING`` caps its broadcast size in 64-bit words, regardless of
    the number of keys. Above roughly eight keys per word, the false positive rate rises steadily. There are no
    false negatives.
    """
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(_DEFAULT_FILTER_WORDS))
    )
    (key,) = keys_df.columns
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    positions = [
        F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.withColumn(
        name, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Pre-filter ``df`` before an exact join with ``keys_df``, so that few unmatched rows are shuffled."""
    return (
        with_bloom_filter_match(df, keys_df, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a table of plain values is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return df.selectExpr(_total_bytes_sql(df)).first()[0] <= _get_broadcast_threshold(
        df
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add a prefix to every column name."""
    return df.toDF(*[prefix + name for name in df.columns])


def predecessor_join(
    earlier: DataFrame,
    later: DataFrame,
    key: str,
    previous_key: str,
    salted: bool = False,
) -> DataFrame:
    """Join each earlier row (``prev_*``) to the later rows (``next_*``) whose ``previous_key`` equals its ``key``.

    Set ``salted`` if either side may have skewed keys.
    """
    salt_cols = ["earlier_salt", "later_salt"] if salted else []
    if salted:
        later = later.filter(F.isnotnull(previous_key))
        earlier, later = salt_hot_keys(
            earlier, [key], later, [previous_key], "earlier_salt"
        )
        later, earlier = salt_hot_keys(
            later, [previous_key], earlier, [key], "later_salt"
        )
    key_pairs = [(key, previous_key), *zip(salt_cols, salt_cols)]
    condition = [
        F.col(f"prev_{left_key}") == F.col(f"next_{right_key}")
        for left_key, right_key in key_pairs
    ]
    joined = prefix_columns(earlier, "prev_").join(
        prefix_columns(later, "next_"), condition
    )
    return joined.drop(
        *[prefix + salt_col for prefix in ("prev_", "next_") for salt_col in salt_cols]
    )


def _total_bytes_sql(df: DataFrame) -> str:
    lengths = [
        f"ifnull(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return f"ifnull(sum({' + '.join([f'{_FIELD_BYTES * len(df.columns)}L', *lengths])}), 0)"


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
