"""Outlier filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.functions.numeric import is_finite


def filter_sigma_outliers(
    df: DataFrame, columns: Sequence[str], k: float = 3.0
) -> DataFrame:
    """For each column in turn, keep the rows strictly within ``k`` sample standard deviations of the mean.

    Each column's statistics are computed after filtering on the previous columns. Rows without a finite
    value are also dropped, and a constant column removes every row. Each step scans the columns processed
    so far once; its bounds become literals, which Spark pushes down to later scans.
    """
    for name in columns:
        value = F.col(quoted(name))
        mean, sd, has_variance = (
            df.filter(is_finite(value))
            .agg(F.avg(value), F.stddev_samp(value), F.min(value) < F.max(value))
            .first()
        )
        if not has_variance:
            return df.filter(F.lit(False))
        df = df.filter((value > mean - k * sd) & (value < mean + k * sd))
    return df
