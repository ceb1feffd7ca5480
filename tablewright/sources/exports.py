"""Ingest CSV exports from external systems using declared table schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.columns import replace_nan_with_null
from tablewright.sources.tables import Table, rejected_values, write_table
from tablewright.sources.text_files import read_csv

# Maps source column names to target table column names.
ColumnMapping = Mapping[str, str]


@dataclass(frozen=True)
class CsvExport:
    """CSV reader configuration for a table. See ``read_csv`` for the options."""

    table: Table
    names: ColumnMapping = field(default_factory=dict)
    encoding: str = "UTF-8"
    line_number: str | None = None
    optional: tuple[str, ...] = ()
    ignore_case: bool = True
    line_breaks: bool = True

    def adapted(self, names: ColumnMapping | None, line_breaks: bool) -> "CsvExport":
        """Return a copy with additional column mappings and multiline field support enabled or disabled."""
        return replace(
            self, names={**self.names, **(names or {})}, line_breaks=line_breaks
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read CSV files with the table schema. Values that fail to parse become null and are reported in ``errors``."""
        column_options = {
            "aliases": self.names,
            "optional": self.optional,
            "ignore_case": self.ignore_case,
        }
        parser_options = {
            "encoding": self.encoding,
            "line_breaks": self.line_breaks,
            "line_number": self.line_number,
        }
        return replace_nan_with_null(
            read_csv(
                spark,
                path,
                self.table.schema,
                **column_options,
                **parser_options,
                report_errors=True,
            )
        )

    def ingest(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        name: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write the typed table to ``<output>/<name>``, and its error counts to ``<output>/rejected_values``."""
        ingested_df = write_table(
            prepare(self.read(spark, source)), f"{output}/{name or self.table.name}"
        )
        write_table(rejected_values(ingested_df), f"{output}/rejected_values")
        return ingested_df
