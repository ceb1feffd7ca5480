"""Named rental queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.partitions import repartition_small_scan
from tablewright.plans.rentals import delays, jobs, pairs, streams
from tablewright.plans.rentals.tables import CANCELED, RENTALS, normalize_rentals
from tablewright.sources.workbooks import write_workbooks
from tablewright.workspace import new_scratch_path


def _load_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rentals(RENTALS.load(spark, data_dir))


def rental_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rentals as workbooks and load them into a table deduplicated by ``rental_id``."""
    scratch_dir = new_scratch_path(spark, "rental-workbooks")
    write_workbooks(
        repartition_small_scan(RENTALS.load(spark, data_dir)),
        f"{scratch_dir}/workbooks",
    )
    return jobs.ingest_workbooks(spark, f"{scratch_dir}/workbooks", scratch_dir)


def rental_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delay dashboard's tables and return its headline metrics."""
    return jobs.report_delays(
        spark,
        RENTALS.path_in(data_dir),
        new_scratch_path(spark, "delay-report"),
        "parquet",
    )


def rental_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct car and rental counts, overall and per check-in type."""
    return delays.approximate_counts(_load_rentals(spark, data_dir))


def rental_overall_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of check-in types, late returns and cancellations among all rentals."""
    return delays.compute_overall_shares(_load_rentals(spark, data_dir))


def rental_shares_by_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of late returns and cancellations within each check-in type."""
    return delays.shares_by_checkin(_load_rentals(spark, data_dir))


def rental_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of checkout delays within +/-12 hours, in 10-minute bins per check-in type."""
    return delays.delay_histogram(_load_rentals(spark, data_dir))


def car_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay and cancellation metrics per car."""
    return delays.summarize_by_car(_load_rentals(spark, data_dir))


def cancellation_gap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of cancellations by planned gap to the previous rental."""
    return delays.cancellation_gap_shares(_load_rentals(spark, data_dir))


def rental_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rental to every successor that references it as the previous rental."""
    return pairs.join_consecutive_rentals(_load_rentals(spark, data_dir))


def rentals_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals that were followed by a cancellation."""
    return pairs.filter_before_cancellation(_load_rentals(spark, data_dir))


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cancellations by the previous rental's check-in type and lateness."""
    return pairs.cancellation_breakdown(
        pairs.build_weighted_pairs(_load_rentals(spark, data_dir), [CANCELED])
    )


def cancellation_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 250-bin delay histogram for late returns preceding a cancellation."""
    return pairs.compute_late_delay_histogram(
        pairs.build_late_cancellation_pairs(_load_rentals(spark, data_dir))
    )


def rental_delay_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap that covers 75% of late returns preceding a cancellation, overall and per check-in type."""
    return pairs.compute_delay_threshold(
        pairs.build_late_cancellation_pairs(_load_rentals(spark, data_dir))
    )


def rental_delay_threshold_all_successors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the delay threshold, weighting each late return preceding a cancellation by its successor count."""
    relabelled_rentals = pairs.propagate_sibling_cancellations(
        _load_rentals(spark, data_dir)
    )
    return pairs.compute_delay_threshold(
        pairs.build_late_cancellation_pairs(relabelled_rentals)
    )


def rental_delay_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall 75th-percentile delay threshold without sorting."""
    return pairs.approximate_delay_threshold(
        pairs.build_late_cancellation_pairs(_load_rentals(spark, data_dir))
    )


def rental_threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 75th-percentile delay threshold and count the completed successor rentals it would have blocked."""
    output = new_scratch_path(spark, "threshold-impact")
    return jobs.assess_threshold(
        spark, RENTALS.path_in(data_dir), output, source_format="parquet"
    )


def rental_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late returns covered with completed rentals blocked for each scope and candidate threshold."""
    return pairs.compute_threshold_tradeoff(
        pairs.build_weighted_pairs(_load_rentals(spark, data_dir))
    )


def rental_stream_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and mean delays per check-in type in a streaming query."""
    return streams.track_figures(
        spark, RENTALS.path_in(data_dir), new_scratch_path(spark, "rental-figures")
    )


def late_cancellation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming query that emits cancellations following a late return once both rentals have arrived."""
    output = new_scratch_path(spark, "late-cancellations")
    return streams.report_late_cancellations(spark, RENTALS.path_in(data_dir), output)
