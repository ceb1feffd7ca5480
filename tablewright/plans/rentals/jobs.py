"""Entry points for the rental delay analysis."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.rentals import delays, pairs
from tablewright.plans.rentals.tables import CANCELED, RENTALS, normalize_rentals
from tablewright.sources.tables import (
    insert_new_rows,
    read_source,
    write_table,
    write_tables,
)
from tablewright.sources.workbooks import read_workbooks
from tablewright.workspace import checkpoint, checkpoint_all


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of rental workbooks, keeping duplicates and reporting ``errors`` per row."""
    return read_workbooks(spark, path, RENTALS.schema, report_errors=True)


def ingest_workbooks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge a directory of overlapping workbooks into ``<output>/rentals``, deduplicating by ``rental_id``."""
    rentals = read_source(spark, RENTALS, source, "xlsx", xlsx=read_export)
    return insert_new_rows(rentals, f"{output}/rentals", "rental_id")


def report_delays(
    spark: SparkSession, source: str, output: str, source_format: str = "xlsx"
) -> DataFrame:
    """Write the delay dashboard's headline metrics and chart tables, and return the headline metrics."""
    rentals = normalize_rentals(
        read_source(spark, RENTALS, source, source_format, xlsx=read_export)
    )
    rental_counts, canceled_pairs = checkpoint_all(
        delays.preaggregate_rentals(rentals),
        pairs.aggregate_pair_counts(rentals, [CANCELED]),
    )
    tables = {
        "headline": delays.headline(rentals),
        "shares": delays.compute_overall_shares(rental_counts),
        "shares_by_checkin": delays.shares_by_checkin(rental_counts),
        "delay_histogram": delays.delay_histogram(rental_counts),
        "cancellation_gap_shares": delays.cancellation_gap_shares(rental_counts),
        "cancellation_breakdown": pairs.cancellation_breakdown(canceled_pairs),
        "cancellation_delay_histogram": pairs.compute_late_delay_histogram(
            canceled_pairs
        ),
    }
    return write_tables(tables, output)["headline"]


def assess_threshold(
    spark: SparkSession,
    source: str,
    output: str,
    percentile: float = pairs.COVERAGE_QUANTILE,
    source_format: str = "xlsx",
) -> DataFrame:
    """Write the minimum gap between rentals and its impact to ``<output>/threshold_impact``.

    ``percentile`` is the fraction (0 to 1) of late returns preceding a cancellation that the gap should cover.
    """
    rentals = normalize_rentals(
        read_source(spark, RENTALS, source, source_format, xlsx=read_export)
    )
    impact = pairs.threshold_impact(
        checkpoint(pairs.aggregate_pair_counts(rentals)), percentile
    )
    return write_table(impact, f"{output}/threshold_impact")
