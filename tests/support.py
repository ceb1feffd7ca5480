"""Helpers shared by the tests."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import build_session
from tablewright.sources.tables import Table


def create_local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "4g"
) -> SparkSession:
    """Create a local SparkSession tuned for short runs, where code compilation and memory allocation dominate."""
    spark_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix"),
    }
    return build_session(f"local[{cores}]", spark_conf)


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def read_stored_records(table: Table, data_dir) -> list[dict]:
    """Read all rows of a Parquet table as dictionaries, without using Spark."""
    return pq.read_table(table.path_in(data_dir)).to_pylist()


def store(table: Table, rows, path) -> str:
    """Write rows, given as tuples or dictionaries, to one Parquet file with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two collections of rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _sorted_tuples(rows) -> list[tuple]:
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return (
            non_float_values,
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            [v is None for v in row],
        )

    return sorted(tuples, key=sort_key)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
