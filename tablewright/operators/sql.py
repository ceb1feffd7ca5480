"""DuckDB SQL equivalents of the generic operators, used to build each domain's cross-check queries."""

from collections.abc import Sequence


def present(column: str) -> str:
    """Return a SQL expression that converts NaN to null."""
    return f"if(isnan({column}), NULL, {column})"


def portable_hash(seed: int, key: str) -> str:
    """Return the SQL hash expression used to assign splits and folds."""
    return f"('0x' || left(md5('{seed}:' || {key}), 8))::BIGINT"


def unpivot(table: str, columns: Sequence[str], sql_type: str) -> str:
    """Build a query that unpivots ``columns`` into ``(column_name, value)`` rows."""
    values = ", ".join(
        f"{present(name) if sql_type == 'DOUBLE' else name}::{sql_type}"
        for name in columns
    )
    return f"SELECT unnest({list(columns)}) AS column_name, unnest([{values}]) AS value FROM {table}"


def describe(table: str, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> str:
    """Build a query for summary statistics of numeric and text columns."""
    return f"""
SELECT column_name, count(value) AS present, avg(value) AS mean, stddev_samp(shifted) AS sd, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS maximum
FROM (SELECT *, value - min(value) OVER (PARTITION BY column_name) AS shifted FROM ({unpivot(table, numeric_cols, "DOUBLE")}))
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, sum(n)::BIGINT AS present, nullif(count(value), 0) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT column_name, value, count(value) AS n FROM ({unpivot(table, text_cols, "VARCHAR")}) GROUP BY ALL)
GROUP BY column_name
"""


def correlation_matrix(table: str, columns: Sequence[str]) -> str:
    """Build a query for pairwise Pearson correlations over the rows where both columns are finite."""
    names = list(columns)
    values = f"[{', '.join(f'{name}::DOUBLE' for name in columns)}]"
    return f"""
SELECT col_a, col_b, count(a) AS row_count, if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson_r
FROM (SELECT col_a, unnest({names}) AS col_b FROM (SELECT unnest({names}) AS col_a))
LEFT JOIN (
    FROM (
        SELECT col_a, a, unnest({names}) AS col_b, unnest(numbers) AS b
        FROM (SELECT unnest({names}) AS col_a, unnest({values}) AS a, {values} AS numbers FROM {table})
    )
    WHERE isfinite(a) AND isfinite(b)
) USING (col_a, col_b)
GROUP BY col_a, col_b
"""
