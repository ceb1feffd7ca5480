"""Model evaluation metrics, computed as aggregations over scored rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBABILITY_EPSILON = 1e-7


def regression_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``r2``, ``rmse`` and ``mae`` of ``prediction``; ``r2`` is null for a constant label."""
    error = F.col("prediction") - F.col(label_col)
    mse = F.avg(error * error)
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.when(
            F.min(label_col) < F.max(label_col),
            1 - F.try_divide(mse, F.var_pop(label_col)),
        ).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def binary_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, mean cross-entropy ``loss`` and ``accuracy`` of ``probability`` against a 0/1 label."""
    is_positive = F.col(label_col) == 1
    probability = F.col("probability")
    true_class_prob = F.when(is_positive, probability).otherwise(1 - probability)
    clipped = F.least(
        F.greatest(true_class_prob, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg(-F.log(clipped)).alias("loss"),
        F.avg(((probability > 0.5) == is_positive).cast("int")).alias("accuracy"),
    )


def binary_metric_sums(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return one block's partial sums for ``binary_metrics``: row count, cross-entropy and correct predictions."""
    is_positive = labels == 1
    clipped = np.where(is_positive, probabilities, 1 - probabilities).clip(
        PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON
    )
    return np.array(
        [
            len(labels),
            -np.log(clipped).sum(),
            np.count_nonzero((probabilities > 0.5) == is_positive),
        ]
    )
