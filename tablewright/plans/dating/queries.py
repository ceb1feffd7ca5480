"""Named queries for the dating study over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.partitions import repartition_small_scan
from tablewright.operators.profile import describe, rank_columns_by_missing
from tablewright.plans.dating import jobs, study
from tablewright.plans.dating.tables import EXPORT_ENCODING, SPEED_DATES
from tablewright.sources.text_files import write_csv
from tablewright.workspace import new_scratch_path


def dating_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the speed dates as Latin-1 CSV and ingest the columns that the study uses."""
    scratch_dir = new_scratch_path(spark, "dating-csv")
    write_csv(
        repartition_small_scan(SPEED_DATES.load(spark, data_dir)),
        f"{scratch_dir}/export",
        EXPORT_ENCODING,
    )
    return jobs.ingest_export(spark, f"{scratch_dir}/export", scratch_dir).drop(
        "errors"
    )


def dating_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing value count to help choose which to drop."""
    return rank_columns_by_missing(SPEED_DATES.load(spark, data_dir))


def dating_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric and text column."""
    return describe(SPEED_DATES.load(spark, data_dir))


def dating_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall match percentage and the match rate by age, gender and age gap."""
    return jobs.report_matches(
        spark,
        SPEED_DATES.path_in(data_dir),
        new_scratch_path(spark, "match-report"),
        "parquet",
    )


def dating_interest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the 17 interests."""
    return study.interest_correlations(SPEED_DATES.load(spark, data_dir))


def dating_rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the decision and the eight ratings."""
    return study.rating_correlations(SPEED_DATES.load(spark, data_dir))


def dating_decision_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ratings by absolute correlation with ``decision``."""
    return study.decision_factors(dating_rating_correlations(spark, data_dir))
