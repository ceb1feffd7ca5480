"""Job entry points for the dating study."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.dating import study
from tablewright.plans.dating.tables import EXPORT_ENCODING, SPEED_DATES, UNUSED
from tablewright.sources.exports import CsvExport, ColumnMapping
from tablewright.sources.tables import read_source, write_table, write_tables

# Shorter headers that some exports use.
HEADER_ALIASES = {
    "match": "is_match",
    "dec": "decision",
    "like": "liking",
    "from": "hometown",
}
EXPORT = CsvExport(SPEED_DATES, HEADER_ALIASES, EXPORT_ENCODING)


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest the Latin-1 CSV into ``<output>/dates``, dropping unused columns and counting ``rejected_values``."""
    return EXPORT.adapted(names, line_breaks).ingest(
        spark, source, output, "dates", lambda df: df.drop(*UNUSED)
    )


def report_matches(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write the match report, both correlation matrices and the decision factors; return the report."""
    export = EXPORT.adapted(names, line_breaks)
    dates = read_source(
        spark, SPEED_DATES, source, source_format, csv=export.read
    ).drop(*UNUSED)
    tables = {
        "match_report": study.match_report(dates),
        "interest_correlations": study.interest_correlations(dates),
        "rating_correlations": study.rating_correlations(dates),
    }
    written_tables = write_tables(tables, output)
    write_table(
        study.decision_factors(written_tables["rating_correlations"]),
        f"{output}/decision_factors",
    )
    return written_tables["match_report"]
