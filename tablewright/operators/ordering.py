"""Order-dependent operations on groups that are too large for one task.

A window over a whole group sends the group to a single task. These operators range-partition each
group into blocks instead: windows run within each block, and only one or two rows per block go
through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, column, nested_literal
from tablewright.operators.partitions import get_num_blocks

MAX_RANGE_BLOCKS = 8192


def rank_top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows in the given order, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_range_block(
    df: DataFrame, order_by: str, name: str, num_blocks: int | None = None
) -> DataFrame:
    """Add a block number that splits a numeric column into consecutive ranges with roughly equal row counts.

    The boundaries are computed in one approximate quantile pass and inlined as literals, so the blocks
    are deterministic across task retries.
    """
    num_blocks = num_blocks or min(get_num_blocks(df), MAX_RANGE_BLOCKS)
    ranks = nested_literal(
        [step / num_blocks for step in range(1, num_blocks + 1)], "array<double>"
    )
    (boundaries,) = df.agg(
        F.percentile_approx(F.col(order_by).cast("double"), ranks, 4 * num_blocks)
    ).first()
    strides = ", ".join(str(2**bit) for bit in reversed(range(num_blocks.bit_length())))
    bisect_sql = f"aggregate(array({strides}), 0, (n, step) -> if(get(_cuts, n + step - 1) <= {order_by}, n + step, n))"
    with_boundaries = df.withColumn(
        "_cuts", nested_literal(boundaries or [], "array<double>")
    )
    return with_boundaries.withColumn(name, F.expr(bisect_sql)).drop("_cuts")


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    block: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Add the count (or total ``weight``) of the rows that precede each row in its group.

    ``block`` must be non-decreasing when sorted by ``order_by``. ``df`` is read twice.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    with_blocks = df.withColumn(
        "_block", F.struct(*keys, column(block).alias("_number"))
    )
    group_window = Window.partitionBy(*[f"_block.{key}" for key in keys]).orderBy(
        "_block._number"
    )
    block_offsets = (
        with_blocks.groupBy("_block")
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            "_block",
            (F.sum("_size").over(group_window) - F.col("_size")).alias("_start"),
        )
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumn(name, F.sum(row_weight).over(block_window) - row_weight)
        .join(block_offsets, "_block")
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_block", "_start")
    )


def with_successor(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    name: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add the next row of the same group as a struct, and drop each group's last row.

    ``order_by`` must be a numeric column that is unique within each group.
    """
    row_struct = F.struct(
        *[col_name for col_name in df.columns if col_name not in keys]
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    with_next = with_range_block(df, order_by, "_block", num_blocks).select(
        *df.columns,
        F.lead(row_struct).over(block_window).alias(name),
        F.lag(order_by).over(block_window).isNull().alias("_opens_block"),
    )
    is_last_in_block = F.col(name).isNull()
    boundary_rows = (
        with_next.filter(is_last_in_block | F.col("_opens_block"))
        .withColumn(
            "_across",
            F.lead(row_struct).over(Window.partitionBy(*keys).orderBy(order_by)),
        )
        .filter(is_last_in_block)
        .select(*df.columns, F.col("_across").alias(name))
    )
    return (
        with_next.drop("_opens_block")
        .unionByName(boundary_rows)
        .filter(F.col(name).isNotNull())
    )
