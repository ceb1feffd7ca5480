"""Compute lag and lead over a global sort order, with one shuffle and at most one block per window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal
from tablewright.llm.columns import count_leading
from tablewright.operators.ordering import MAX_RANGE_BLOCKS
from tablewright.operators.partitions import get_num_blocks

_SAMPLES_PER_BLOCK = 8


def with_neighbours(
    df: DataFrame, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``previous`` and ``next``, the lag and lead of ``value_column``, wrapping around at both ends.

    Rows are range-partitioned and boundary rows are replicated to adjacent ranges, so the result does not depend on
    the split points. Nulls sort first and ties are broken by a hash of ``value_column``. The extra passes that
    compute the ranges read only the ``order_by`` columns.
    """
    keyed = df.withColumn("_key", F.struct(*order_by))
    key, block = F.col("_key"), F.col("_block")

    def to_array_literal(keys: list) -> Column:
        return nested_literal(
            [row.asDict() for row in keys],
            f"array<{keyed.schema['_key'].dataType.simpleString()}>",
        )

    sample_size = _SAMPLES_PER_BLOCK * min(get_num_blocks(df), MAX_RANGE_BLOCKS)
    is_sampled = F.pmod(F.xxhash64(key), F.lit(df.count() // sample_size + 1)) == 0
    (sampled_keys,) = (
        keyed.filter(is_sampled).agg(F.sort_array(F.collect_set(key))).first()
    )
    split_points = sampled_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    with_blocks = keyed.withColumn(
        "_block",
        count_leading(to_array_literal(split_points), lambda split: split <= key),
    )
    block_bounds = sorted(
        with_blocks.groupBy(block)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .collect()
    )

    def assign_range(offset: int) -> Column:
        return F.struct(
            F.pmod(block + offset, F.lit(len(split_points) + 1)).alias("_range"),
            F.lit(-offset).alias("_side"),
        )

    range_assignments = F.array(
        assign_range(0),
        F.when(
            key
            == F.get(to_array_literal([bounds.low for bounds in block_bounds]), block),
            assign_range(-1),
        ),
        F.when(
            key
            == F.get(to_array_literal([bounds.high for bounds in block_bounds]), block),
            assign_range(1),
        ),
    )
    range_window = Window.partitionBy("_range").orderBy(
        "_side", *order_by, F.xxhash64(value_column)
    )
    return (
        with_blocks.select(*df.columns, F.inline(F.array_compact(range_assignments)))
        .withColumns(
            {
                "previous": F.lag(value_column).over(range_window),
                "next": F.lead(value_column).over(range_window),
            }
        )
        .filter(F.col("_side") == 0)
        .drop("_range", "_side")
    )
