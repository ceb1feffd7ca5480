"""Aggregations for charts: histograms, density curves and scatter grids."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import equal_width_bin, is_finite
from tablewright.operators.columns import stack_measures
from tablewright.operators.counts import count_moments
from tablewright.operators.joins import lookup_join
from tablewright.workspace import checkpoint

NEGLIGIBLE_DENSITY = 1e-12


def histogram(
    counts: DataFrame,
    value_col: str,
    bins: int,
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Aggregate a frequency table into equal-width bins between each group's minimum and maximum.

    Returns ``bin_no``, ``bin_start``, ``bin_end`` and ``n``. With ``keep_empty`` every bin gets a
    row, and a group with a single value gets a range of width 1 around it.
    """
    counts = checkpoint(counts)
    low = F.min(value_col).cast("double")
    high = F.max(value_col).cast("double")
    margin = F.when(low == high, 0.5 if keep_empty else 0.0).otherwise(0.0)
    ranges = counts.groupBy(*by).agg(
        (low - margin).alias("_low"), (high + margin).alias("_high")
    )
    binned = lookup_join(counts, ranges, by).select(
        *by,
        "_low",
        "_high",
        equal_width_bin(value_col, "_low", "_high", bins).alias("bin_no"),
        "n",
    )
    if keep_empty:
        binned = binned.unionByName(
            ranges.selectExpr(
                "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0L AS n"
            )
        )
    return (
        binned.groupBy(*by, "_low", "_high", "bin_no")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *by,
            "bin_no",
            f"_low + bin_no * (_high - _low) / {bins} AS bin_start",
            f"_low + (bin_no + 1) * (_high - _low) / {bins} AS bin_end",
            "n",
        )
    )


def density_histogram(
    counts: DataFrame, value_col: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return a histogram, including empty bins, with a ``density`` column that integrates to 1 per group."""
    counts = checkpoint(counts)
    bin_counts = histogram(counts, value_col, bins, by, keep_empty=True)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    density = F.expr("try_divide(n, _total * (bin_end - bin_start))")
    return (
        lookup_join(bin_counts, totals, by)
        .withColumn("density", density)
        .drop("_total")
    )


def density_curve(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_points: int = 200,
    padding: float = 3.0,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate from a frequency table, with the bandwidth from Scott's rule.

    Each group is evaluated on an evenly spaced grid that extends ``padding`` bandwidths beyond its range.
    A group whose values are all equal has no bandwidth and produces no rows.
    """
    counts = checkpoint(counts)
    grids = (
        count_moments(counts, value_col, by)
        .filter("minimum < maximum")
        .withColumn("_bandwidth", F.expr("sd * pow(total, -0.2D)"))
        .select(
            *by,
            F.col("total").alias("_total"),
            "_bandwidth",
            (F.col("minimum") - padding * F.col("_bandwidth")).alias("_first"),
            (F.col("maximum") + padding * F.col("_bandwidth")).alias("_last"),
        )
    )
    distance = (F.col("_point") - F.col(value_col)) / F.col("_bandwidth")
    kernel = F.exp(-0.5 * distance * distance) / (
        F.col("_bandwidth") * math.sqrt(2 * math.pi)
    )
    density = F.sum(kernel * F.col("n") / F.col("_total"))
    return (
        lookup_join(counts, grids, by)
        .filter("_bandwidth IS NOT NULL")
        .withColumn("point_no", F.expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn(
            "_point", F.expr(f"_first + point_no * (_last - _first) / {num_points - 1}")
        )
        .groupBy(*by, "point_no", "_point")
        .agg(
            F.when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density")
        )
        .withColumnRenamed("_point", value_col)
    )


def scatter_grids(
    df: DataFrame, features: Sequence[str], y: str, bins: int
) -> DataFrame:
    """Bin the scatter plot of ``y`` against each feature into a ``bins`` by ``bins`` grid.

    Returns the count and centroid of the finite points in each non-empty cell.
    """
    plots = {name: {"x": F.col(name).cast("double"), "y": y} for name in features}
    points = stack_measures(df, "feature", plots).filter(
        is_finite("x") & is_finite("y")
    )
    feature_bounds = points.groupBy("feature").agg(
        F.min("x").alias("left"),
        F.max("x").alias("right"),
        F.min("y").alias("bottom"),
        F.max("y").alias("top"),
    )
    return (
        points.join(F.broadcast(feature_bounds), "feature")
        .groupBy(
            "feature",
            equal_width_bin("x", "left", "right", bins).alias("x_bin"),
            equal_width_bin("y", "bottom", "top", bins).alias("y_bin"),
        )
        .agg(
            F.count("*").alias("points"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )
