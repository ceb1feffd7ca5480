"""Frequency tables and statistics derived from them: shares, moments and exact quantiles.

Counting values first allows partial aggregation before the shuffle, so all later steps scale with
the number of distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal
from tablewright.functions.numeric import percent
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import with_range_block, with_preceding_count
from tablewright.workspace import checkpoint

MAX_IN_MEMORY_VALUES = 100_000


def value_counts(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    name: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Count each non-null value per group. If ``weight`` is given, sum that column instead of counting rows."""
    total = F.sum(weight) if weight else F.count("*")
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(total.alias(name))
    )


def with_share(
    counts: DataFrame, shares: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add counts as percentages of their group's total; ``shares`` maps each new column to its count column."""
    totals = counts.groupBy(*by).agg(
        *[F.sum(count).alias(name) for name, count in shares.items()]
    )
    return lookup_join(counts, totals, by).withColumns(
        {name: percent(count, name) for name, count in shares.items()}
    )


def value_shares(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    name: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_counts`` with a ``share_pct`` column that sums to 100 in each group."""
    return with_share(
        value_counts(df, value_col, by, name, weight), {"share_pct": name}, by
    )


def count_moments(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total``, ``mean``, sample ``sd``, ``minimum`` and ``maximum`` per group of a frequency table."""
    means = counts.groupBy(*by).agg(
        F.expr(f"sum(n * double({value_col})) / sum(n) AS _mean")
    )
    return (
        lookup_join(counts, means, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("total"),
            F.first("_mean").alias("mean"),
            F.expr(
                f"sqrt(try_divide(sum(n * pow({value_col} - _mean, 2)), sum(n) - 1)) AS sd"
            ),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
        )
    )


def exact_quantiles(
    counts: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    max_in_memory_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute ``total`` and the named, linearly interpolated quantiles per group of a frequency table.

    Spark's ``percentile`` holds a group's distinct values in one task's memory, so it is used only
    if no group has more than ``max_in_memory_values``. Otherwise, the same result is computed by
    ranking the values in parallel blocks.
    """
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {dict(probabilities)}."
        )
    counts = checkpoint(counts).select(*by, F.col(value_col).cast("double"), "n")
    if (
        counts.groupBy(*by)
        .count()
        .filter(F.col("count") > max_in_memory_values)
        .isEmpty()
    ):
        quantiles = [
            F.percentile(value_col, p, F.col("n")).alias(name)
            for name, p in probabilities.items()
        ]
    else:
        with_blocks = with_range_block(counts, value_col, "_range")
        ranked = with_preceding_count(
            with_blocks, by, "_range", [value_col], "_before", weight="n"
        )
        counts = lookup_join(
            ranked, counts.groupBy(*by).agg(F.sum("n").alias("_total")), by
        )
        quantiles = [
            _ranked_quantile(value_col, p).alias(name)
            for name, p in probabilities.items()
        ]
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), *quantiles
    )


def approximate_quantile(
    df: DataFrame, value_col: str, probability: float, accuracy: int = 1000
) -> DataFrame:
    """Return the exact ``total`` of the weights ``n`` and a ``quantile`` with rank error within ``2 / accuracy``.

    Spark's sketch does not support weights, so one sketch is built per bit of the weight. Each is
    reduced to ``accuracy`` evenly spaced points, and the quantile is computed from these weighted points.
    """
    ranks = nested_literal(
        [(point + 0.5) / accuracy for point in range(accuracy)], "array<double>"
    )
    return (
        df.selectExpr(
            value_col, "n", "explode(sequence(0, length(bin(n)) - 1)) AS digit"
        )
        .filter(f"getbit(n, digit) = 1 AND {value_col} IS NOT NULL")
        .groupBy("digit")
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(value_col, ranks, accuracy).alias("points"),
        )
        .selectExpr(
            "shiftleft(rows, digit) AS weight", "posexplode(points) AS (place, point)"
        )
        .agg(
            F.expr("ifnull(sum(weight) FILTER (WHERE place = 0), 0) AS total"),
            F.percentile("point", probability, F.col("weight")).alias("quantile"),
        )
    )


def _ranked_quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate over ranked counts that interpolates the value at position ``probability * (total - 1)``."""
    position = (F.col("_total") - 1) * float(probability)
    lower = F.max(F.when(F.col("_before") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("_before") <= F.ceil(position), F.col(value_col)))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
