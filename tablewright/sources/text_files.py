"""Read and write CSV and JSON files."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablewright.functions.expressions import quoted
from tablewright.operators.columns import (
    ERRORS_COLUMN,
    serialize_nested_columns,
    cast_to_schema,
    replace_nan_with_null,
)
from tablewright.operators.ordering import with_preceding_count
from tablewright.sources.tables import create_overwrite_writer
from tablewright.workspace import checkpoint

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROWS_PER_CSV_FILE = 1_000_000
_FILE_SPLIT_EXPR = "struct(_metadata.file_path, _metadata.file_block_start) AS _piece"


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Overwrite ``path`` with CSV files, writing missing values as empty fields and nested values as JSON.

    Characters that cannot be encoded become ``?``. Rows per file are capped because a file with
    quoted line breaks is not splittable on read.
    """
    writer = create_overwrite_writer(
        serialize_nested_columns(replace_nan_with_null(df)), path
    )
    writer.options(
        **CSV_DIALECT,
        encoding=encoding,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    encoding: str = "UTF-8",
    line_breaks: bool = True,
    aliases: Mapping[str, str] | None = None,
    line_number: str | None = None,
    optional: Sequence[str] = (),
    ignore_case: bool = True,
    report_errors: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Empty fields and values that fail to cast become null.

    Schema columns are matched by name against each file's header, and extra columns are ignored. ``aliases``
    maps alternative header names, including the empty string, to schema columns. A missing column raises an error
    unless it is ``optional`` or is the ``line_number`` column, which is then generated as a 1-based row number
    across all files. With ``report_errors``, an ``errors`` column lists the columns that failed to cast in each row.

    Without a schema, types are inferred and all files must have the same header. Disable ``line_breaks``
    if there are no multiline fields, so that Spark can split large files.
    """

    def create_reader() -> DataFrameReader:
        # charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from quoted fields.
        options = {
            "encoding": encoding,
            "multiLine": line_breaks,
            "charToEscapeQuoteEscaping": '"',
        }
        return spark.read.options(**CSV_DIALECT, **options)

    if schema is None:
        return create_reader().options(inferSchema=True, enforceSchema=False).csv(path)
    target_schema = StructType.fromDDL(schema)
    normalize = str.lower if ignore_case else str
    group_dfs, needs_line_numbers = [], False
    for files in _group_files_by_header(spark, path):
        # When inferring a header in multiline mode, Spark expands an escaped file name as a glob a second time.
        raw_columns = (
            create_reader()
            .csv(files[0], multiLine=line_breaks and "\\" not in files[0])
            .columns
        )
        header = [
            "" if column == f"_c{i}" else column for i, column in enumerate(raw_columns)
        ]
        positions = {
            normalize((aliases or {}).get(column, column)): i
            for i, column in enumerate(header or target_schema.names)
        }
        missing = [
            name for name in target_schema.names if normalize(name) not in positions
        ]
        if missing_required := [
            name for name in missing if name not in (line_number, *optional)
        ]:
            raise ValueError(
                f"The CSV header in {files[0]} lacks the columns {missing_required}."
            )
        needs_line_numbers |= line_number in missing
        raw_df = (
            create_reader()
            .schema(
                ", ".join(f"c{i} string" for i in range(len(header or target_schema)))
            )
            .csv(files)
        )
        exprs = {
            name: (
                "string(NULL)" if name in missing else f"c{positions[normalize(name)]}"
            )
            for name in target_schema.names
        }
        group_dfs.append(
            raw_df.selectExpr(
                *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()],
                _FILE_SPLIT_EXPR,
            )
        )
    combined_df = reduce(DataFrame.union, group_dfs)
    typed_df = cast_to_schema(
        (
            _with_line_number(combined_df, line_number)
            if needs_line_numbers
            else combined_df
        ),
        target_schema,
    )
    return typed_df if report_errors else typed_df.drop(ERRORS_COLUMN)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group non-empty files by header line. Return ``[[path]]`` if all headers match."""
    headers_df = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
        .selectExpr(
            "_metadata.file_path",
            "xxhash64(value) AS line",
            "monotonically_increasing_id() AS place",
        )
        .groupBy("file_path")
        .agg(F.min_by("line", "place").alias("header"))
    )
    groups = [
        files
        for _, files in headers_df.groupBy("header")
        .agg(F.sort_array(F.collect_list("file_path")))
        .collect()
    ]
    if len(groups) < 2:
        return [[path]]
    return [
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in files]
        for files in sorted(groups)
    ]


def _with_line_number(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with the row number, ordered by file path and then by position within the file."""
    indexed_df = checkpoint(df.withColumn("_place", F.monotonically_increasing_id()))
    numbered_df = with_preceding_count(indexed_df, [], "_piece", ["_place"], "_before")
    return numbered_df.withColumn(
        column, F.coalesce(quoted(column), (F.col("_before") + 1).cast("string"))
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, including null fields."""
    create_overwrite_writer(df, path).option("ignoreNullFields", "false").json(path)


def read_json(
    spark: SparkSession, path: str, schema: str, arrays: bool = False
) -> DataFrame:
    """Read JSON Lines files or, with ``arrays``, one JSON array of records per file. Fail on malformed input."""
    if not arrays:
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    # Spark ignores content after the first JSON value, so parse the file as the first of two arrays to detect it.
    wrapped_json = F.concat(
        F.lit("["), F.regexp_replace("value", r"\A\uFEFF", ""), F.lit(",[]]")
    )
    strict_options = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    parsed_arrays = F.explode(
        F.array(
            F.from_json(
                wrapped_json,
                ArrayType(ArrayType(StructType.fromDDL(schema))),
                strict_options,
            )
        )
    )
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", parsed_arrays.alias("lists")
    )
    parse_error = F.raise_error(
        F.concat("file_path", F.lit(" does not hold exactly one JSON list."))
    )
    return files_df.select(
        F.inline(F.when(F.size("lists") == 2, F.col("lists")[0]).otherwise(parse_error))
    )
