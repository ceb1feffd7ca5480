"""Table definitions and I/O helpers for Parquet, the format used for all data exchanged between jobs."""

import warnings
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.columns import ERRORS_COLUMN
from tablewright.session import run_concurrently
from tablewright.sources.folders import Location
from tablewright.workspace import new_scratch_path


@dataclass(frozen=True)
class Table:
    """An input table's name and DDL schema. The explicit schema avoids schema inference on every read."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a Parquet file or directory."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a directory of Parquet tables."""
        return self.read(spark, self.path_in(data_dir))


def read_source(
    spark: SparkSession,
    table: Table,
    path: str,
    source_format: str,
    **readers: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Read a job's input from Parquet, or with the reader provided for ``source_format``.

    Non-Parquet input is parsed once and staged as Parquet so that later scans benefit from column pruning.
    If the reader reports ``errors``, a warning gives the number of values set to null in each column.
    """
    if source_format == "parquet":
        return table.read(spark, path)
    if source_format not in readers:
        raise ValueError(
            f"Cannot read {table.name} from {source_format!r}; use one of {['parquet', *readers]}."
        )
    parsed_df = write_table(
        readers[source_format](spark, path), new_scratch_path(spark, table.name)
    )
    if ERRORS_COLUMN in parsed_df.columns and (
        rejected_counts := dict(rejected_values(parsed_df).collect())
    ):
        warnings.warn(
            f"Values in {path} did not fit their column's type and count as missing: {rejected_counts}"
        )
    return parsed_df.drop(ERRORS_COLUMN)


def rejected_values(parsed_df: DataFrame) -> DataFrame:
    """Count the ``rejected`` values for each column listed in ``errors``."""
    error_columns_df = parsed_df.select(
        F.explode(F.split(ERRORS_COLUMN, ",")).alias("column_name")
    )
    return error_columns_df.groupBy("column_name").agg(F.count("*").alias("rejected"))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of literal rows, such as model coefficients, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites complete or partial Spark output at ``path``; raise if it holds other data."""
    target = Location(df.sparkSession, path)
    if target.exists() and not target.matching("{_SUCCESS,_temporary,part-00000*}"):
        if target.is_file() or target.size():
            raise FileExistsError(f"{path} holds files that Spark did not write.")
    return df.write.mode("overwrite")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    create_overwrite_writer(df, path).partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``output_dir/<name>`` and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def insert_new_rows(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append one row for each key not already in a Parquet table, and return the full table.

    Existing rows are never rewritten, so a rerun after an interruption inserts only the missing rows.
    """
    spark = df.sparkSession
    new_rows_df = df.dropDuplicates([key])
    if Location(spark, path).exists():
        new_rows_df = new_rows_df.join(
            spark.read.schema(df.schema).parquet(path), key, "left_anti"
        )
    new_rows_df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
