"""Sliding windows over numbered steps, and interpolation between neighbouring vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.vectors import angle, dot, slerp_weight
from tablewright.operators.ordering import with_successor

WINDOWS_PER_BLOCK = 128


def build_contiguous_windows(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    length: int,
    block_size: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return the first step and a ``steps`` array of rows for each window of ``length`` consecutive steps in a group.

    ``df`` must have one row per group and non-negative step. To bound window partition size, groups are
    split into blocks, each of which also includes the first ``length - 1`` steps of the next block.
    """
    value_cols = [name for name in df.columns if name not in (*keys, step_col)]
    block_ids_sql = f"sequence(greatest({step_col} - {length - 1}, 0) div {block_size}, {step_col} div {block_size})"
    block_window = Window.partitionBy(*keys, "_block").orderBy(step_col)
    return (
        df.withColumn("_block", F.explode(F.expr(block_ids_sql)))
        .withColumns(
            {
                "steps": F.collect_list(F.struct(*value_cols)).over(
                    block_window.rowsBetween(0, length - 1)
                ),
                "_last": F.lead(step_col, length - 1).over(block_window),
            }
        )
        .filter(
            f"_last - {step_col} = {length - 1} AND _block = {step_col} div {block_size}"
        )
        .select(*keys, step_col, "steps")
    )


def interpolate_neighbours(
    df: DataFrame, keys: Sequence[str], order_col: str, vector_col: str, num_steps: int
) -> DataFrame:
    """Spherically interpolate from each vector to the next in its group, skipping pairs of different dimensions.

    Returns ``start_id``, ``end_id``, ``step_no``, ``dim`` and ``component``. The first and last
    steps equal the two input vectors.
    """
    if num_steps < 2:
        raise ValueError("An interpolation has at least two steps.")
    pairs = (
        with_successor(df.select(*keys, order_col, vector_col), keys, order_col, "next")
        .selectExpr(
            f"{order_col} AS start_id",
            f"next.{order_col} AS end_id",
            f"{vector_col} AS a",
            f"next.{vector_col} AS b",
        )
        .filter("size(a) = size(b)")
        .withColumn("angle", angle(dot("a", "b"), dot("a", "a"), dot("b", "b")))
    )
    fraction = F.col("step_no") / (num_steps - 1)
    return (
        pairs.withColumn("step_no", F.explode(F.lit(list(range(num_steps)))))
        .withColumns(
            {
                "of_a": slerp_weight(1 - fraction, "angle"),
                "of_b": slerp_weight(fraction, "angle"),
            }
        )
        .select("*", F.posexplode("a").alias("dim", "x"))
        .selectExpr(
            "start_id",
            "end_id",
            "step_no",
            "dim",
            "of_a * x + of_b * b[dim] AS component",
        )
    )
