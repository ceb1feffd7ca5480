"""Data profiling, with one result row per column.

Values are unpivoted within each task and aggregated by column, which keeps the generated code small
however wide the table is. NaN is treated as missing throughout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.functions.numeric import is_finite
from tablewright.operators.columns import get_numeric_columns, replace_nan_with_null
from tablewright.operators.counts import count_moments, exact_quantiles, value_counts
from tablewright.operators.ordering import rank_top_k
from tablewright.sources.tables import create_literal_table
from tablewright.workspace import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by ``order_by``."""
    return replace_nan_with_null(df.orderBy(order_by).limit(num_rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing share, mean and sample standard deviation, plus row and column counts."""
    numeric_cols = set(get_numeric_columns(df))
    exprs = [
        (
            f"double({quoted(name)})"
            if name in numeric_cols
            else f"if({quoted(name)} IS NULL, NULL, 0D)"
        )
        for name in df.columns
    ]
    stats = (
        _unpivot(df, exprs)
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("present"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("sd"),
        )
    )
    is_numeric = F.col("column_name").isin(*numeric_cols)
    return (
        _join_column_names(df, df.columns, stats)
        .fillna(0, ["row_count", "present"])
        .select(
            "column_name",
            "data_type",
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            "present",
            F.expr("try_divide(row_count - present, row_count) AS missing_share"),
            F.when(is_numeric, F.col("mean")).alias("mean"),
            F.when(is_numeric, F.col("sd")).alias("sd"),
        )
    )


def rank_columns_by_missing(df: DataFrame) -> DataFrame:
    """Rank columns by their number of missing values, flagging those with more than half missing."""
    missing_counts = profile_columns(df).selectExpr(
        "column_name",
        "row_count - present AS missing",
        "row_count - present > present AS mostly_missing",
    )
    return rank_top_k(
        missing_counts, [F.desc("missing"), "column_name"], len(df.columns)
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute moments and exact quartiles for numeric columns, and distinct count and mode for all others."""
    numeric_cols = get_numeric_columns(df)
    categorical_cols = [name for name in df.columns if name not in numeric_cols]
    stats = _describe_numeric_columns(df, numeric_cols).unionByName(
        _describe_categorical_columns(df, categorical_cols), allowMissingColumns=True
    )
    return stats.fillna(0, ["present"])


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return the exact count, min and max of finite values, and quartiles with rank error within ``1 / accuracy``."""
    stats = (
        _unpivot(df, [f"double({quoted(name)})" for name in columns])
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(
            F.count("*").alias("present"),
            F.min("value").alias("minimum"),
            F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("value").alias("maximum"),
        )
    )
    quartiles = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return _join_column_names(df, columns, stats).selectExpr(
        "column_name", "ifnull(present, 0) AS present", "minimum", *quartiles, "maximum"
    )


def _describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = _unpivot(df, [f"double({quoted(name)})" for name in columns])
    counts = checkpoint(value_counts(unpivoted, "value", ["position"]))
    quartiles = exact_quantiles(counts, "value", QUARTILES, ["position"]).drop("total")
    stats = count_moments(counts, "value", ["position"]).join(quartiles, "position")
    return _join_column_names(df, columns, stats).selectExpr(
        "column_name",
        "total AS present",
        "mean",
        "sd",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def _describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = _unpivot(df, [f"string({quoted(name)})" for name in columns], "string")
    stats = (
        value_counts(unpivoted, "value", ["position"])
        .groupBy("position")
        .agg(
            F.sum("n").alias("present"),
            F.count("*").alias("distinct_values"),
            F.expr("min(struct(-n, value)).value AS top_value"),
            F.max("n").alias("top_count"),
        )
    )
    return _join_column_names(df, columns, stats).drop("data_type")


def _unpivot(df: DataFrame, exprs: Sequence[str], dtype: str = "double") -> DataFrame:
    """Return one ``(position, value)`` row per input row and SQL expression."""
    array_expr = f"CAST(array({', '.join(exprs)}) AS array<{dtype}>)"
    return replace_nan_with_null(df).selectExpr(
        f"posexplode({array_expr}) AS (position, value)"
    )


def _join_column_names(
    df: DataFrame, columns: Sequence[str], stats: DataFrame
) -> DataFrame:
    """Join column names and types to ``stats`` (at most one row per column), keeping columns that have no stats."""
    dtypes = dict(df.dtypes)
    rows = [(position, name, dtypes[name]) for position, name in enumerate(columns)]
    column_metadata = create_literal_table(
        df.sparkSession, rows, "position int, column_name string, data_type string"
    )
    return column_metadata.join(F.broadcast(stats), "position", "left").drop("position")
