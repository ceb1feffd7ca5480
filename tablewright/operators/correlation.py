"""Single-pass Pearson correlations with pairwise deletion of missing values.

Each task computes per-pair moments from its Arrow batches with a few matrix products, and Spark merges
the partial moments for each pair with the update formulas of Chan, Golub and LeVeque (1979).
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.operators.columns import get_numeric_columns
from tablewright.operators.ordering import rank_top_k
from tablewright.sources.tables import create_literal_table

_PARTIAL_SCHEMA = "a bigint, b bigint, n bigint, mean_a double, mean_b double, ss_a double, ss_b double, sp double"


class _PairMoments(NamedTuple):
    """Square matrices whose entry ``[a, b]`` covers the rows where columns a and b are both finite.

    ``mean`` and ``squares`` (sum of squared deviations) describe column a. They are exact where a
    is constant on those rows, which is how constant columns are detected after merging.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``row_count`` and ``pearson_r`` for every ordered pair of numeric columns.

    ``pearson_r`` is null if the pair has fewer than two complete rows or either column is constant on them.
    """
    names = get_numeric_columns(df)
    pairs = [
        (min(a, b), max(a, b), col_a, col_b)
        for a, col_a in enumerate(names)
        for b, col_b in enumerate(names)
    ]
    matrix = create_literal_table(
        df.sparkSession, pairs, "a bigint, b bigint, col_a string, col_b string"
    )
    numeric_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{index}" for index, name in enumerate(names)]
    )
    pair_stats = _merge_partial_moments(
        numeric_df.mapInArrow(_compute_partition_moments, _PARTIAL_SCHEMA)
    )
    return matrix.join(F.broadcast(pair_stats), ["a", "b"], "left").selectExpr(
        "col_a", "col_b", "ifnull(row_count, 0) AS row_count", "pearson_r"
    )


def rank_correlates(matrix: DataFrame, target: str, k: int) -> DataFrame:
    """Return the top ``k`` columns in ``matrix`` by absolute correlation with ``target``, itself included."""
    factors = matrix.filter(F.col("col_b") == target).selectExpr(
        "col_a AS factor", "pearson_r", "abs(pearson_r) AS strength"
    )
    return rank_top_k(factors, [F.round("strength", 9).desc_nulls_last(), "factor"], k)


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("a", "b")
    shifted = partials.withColumns(
        {
            f"shift_{side}": F.col(f"mean_{side}")
            - F.min(f"mean_{side}").over(pair_window)
            for side in "ab"
        }
    )

    def pooled_moment_sql(moment: str, shift_x: str, shift_y: str) -> str:
        return f"sum({moment} + n * {shift_x} * {shift_y}) - sum(n * {shift_x}) * sum(n * {shift_y}) / sum(n) AS {moment}"

    return (
        shifted.groupBy("a", "b")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr(pooled_moment_sql("ss_a", "shift_a", "shift_a")),
            F.expr(pooled_moment_sql("ss_b", "shift_b", "shift_b")),
            F.expr(pooled_moment_sql("sp", "shift_a", "shift_b")),
        )
        .withColumn(
            "pearson_r",
            F.expr(
                "if(ss_a > 0 AND ss_b > 0, greatest(-1D, least(1D, sp / sqrt(ss_a * ss_b))), NULL)"
            ),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_batch_moments(batch)
        for batch in batches
        if batch.num_rows and batch.num_columns
    )
    first = next(batch_moments, None)
    if first is None:
        return
    n, mean, squares, products = reduce(_combine_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(n))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": n[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "ss_a": squares[a, b],
            "ss_b": squares[b, a],
            "sp": products[a, b],
        }
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> _PairMoments:
    values = np.stack([array.to_numpy(zero_copy_only=False) for array in batch.columns])
    moments, raw_squares = _compute_shifted_moments(values)
    # Catastrophic cancellation means a pair's complete rows lie far from the shift, so recompute it separately.
    unstable = moments.squares < 1e-6 * raw_squares
    for a, b in zip(*np.nonzero(np.triu(unstable | unstable.T))):
        pair = values[[a, b]]
        pair_moments, _ = _compute_shifted_moments(
            pair[:, np.isfinite(pair).all(axis=0)]
        )
        for matrix, recomputed in zip(moments, pair_moments):
            matrix[a, b], matrix[b, a] = recomputed[0, 1], recomputed[1, 0]
    return moments


def _compute_shifted_moments(values: np.ndarray) -> tuple[_PairMoments, np.ndarray]:
    """Compute the moments of a ``(columns, rows)`` array, shifting each column by its first finite value."""
    finite = np.isfinite(values)
    values = np.where(finite, values, 0.0)
    shift = np.take_along_axis(values, finite.argmax(axis=1)[:, None], axis=1)
    mask = finite.astype(np.float64)
    centred = (values - shift) * mask
    n = mask @ mask.T
    sums = centred @ mask.T
    raw_squares = centred**2 @ mask.T
    offset = sums / np.maximum(n, 1)
    products = centred @ centred.T - offset * sums.T
    return (
        _PairMoments(n, shift + offset, raw_squares - offset * sums, products),
        raw_squares,
    )


def _combine_moments(left: _PairMoments, right: _PairMoments) -> _PairMoments:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _PairMoments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )
