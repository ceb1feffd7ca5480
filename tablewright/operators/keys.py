"""Deduplication by key. Uses aggregations, so hot keys are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Supports batch and streaming input."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def deduplicate_with_count(
    df: DataFrame, key: str, count_col: str = "copies"
) -> DataFrame:
    """Deduplicate by ``key`` and add each key's row count. Rows that share a key must be identical."""
    first_values = [F.first(name).alias(name) for name in df.columns if name != key]
    return df.groupBy(key).agg(F.count("*").alias(count_col), *first_values)
