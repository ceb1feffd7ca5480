"""Streaming jobs that incrementally update rental metrics and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import salted_join
from tablewright.plans.rentals.delays import compute_checkin_metrics
from tablewright.plans.rentals.tables import CANCELED, RENTALS, normalize_rentals
from tablewright.session import run_concurrently
from tablewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_batches,
)
from tablewright.streaming.tables import ChangeTable, stage_batch

METRICS_SCHEMA = "checkin_type string, row_count bigint, canceled bigint, with_delay bigint, late bigint, mean_delay double"
RETURN_SCHEMA = "rental_id bigint, delay double"
CANCELLATION_SCHEMA = "rental_id bigint, car_id bigint, previous_id bigint, gap double"
REPORT_SCHEMA = "rental_id bigint, car_id bigint, prev_rental_id bigint, prev_delay double, gap_minutes double"


def track_figures(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert running counts and mean delay per check-in type into ``<output>/figures``."""
    metrics_table = ChangeTable(
        spark, f"{output}/figures", METRICS_SCHEMA, ["checkin_type"]
    )
    rentals_stream = normalize_rentals(read_stream(spark, RENTALS, source, pace))
    run_batches(
        compute_checkin_metrics(rentals_stream),
        metrics_table.merge,
        f"{output}/checkpoint",
        pace,
    )
    return metrics_table.read()


def report_late_cancellations(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append each cancellation that follows a late return to ``<output>/late_cancellations`` exactly once.

    The two rentals may arrive in either order and arbitrarily far apart, so a watermark cannot bound the state.
    Late returns and cancellations are therefore stored in two narrow tables bucketed by the join key.
    Stream-stream join state would be skewed, with all successors of a rental in one partition. A pair
    is emitted by the first micro-batch in which both rentals are available.
    """
    returns_table = ChangeTable(
        spark, f"{output}/late_returns", RETURN_SCHEMA, ["rental_id"], append_only=True
    )
    cancellations_table = ChangeTable(
        spark,
        f"{output}/cancellations",
        CANCELLATION_SCHEMA,
        ["previous_id"],
        append_only=True,
    )
    report_table = ChangeTable(
        spark,
        f"{output}/late_cancellations",
        REPORT_SCHEMA,
        ["rental_id"],
        append_only=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage_batch(spark, batch_df, f"{output}/arrived")
        new_returns, new_cancellations = run_concurrently(
            spark,
            lambda: returns_table.merge(staged_df.filter("delay > 0"), batch_id),
            lambda: cancellations_table.merge(
                staged_df.filter("previous_id IS NOT NULL"), batch_id
            ),
        )
        prior_returns = returns_table.matching(
            new_cancellations.selectExpr("previous_id AS rental_id"), batch_id
        )
        prior_cancellations = cancellations_table.matching(
            new_returns.selectExpr("rental_id AS previous_id"), batch_id
        )
        matched_df = _join_late_cancellations(
            new_returns.unionByName(prior_returns), new_cancellations
        )
        report_table.merge(
            matched_df.unionByName(
                _join_late_cancellations(new_returns, prior_cancellations)
            ),
            batch_id,
        )

    filtered_stream = (
        normalize_rentals(read_stream(spark, RENTALS, source, pace))
        .withColumn(
            "previous_id", F.when(F.col("state") == CANCELED, F.col("previous_id"))
        )
        .filter("delay > 0 OR previous_id IS NOT NULL")
        .select(*cancellations_table.columns, "delay")
    )
    run_batches(
        deduplicate_stream(filtered_stream, "rental_id"),
        process_batch,
        f"{output}/checkpoint",
        pace,
        large_state=True,
    )
    return report_table.read()


def _join_late_cancellations(returns: DataFrame, cancellations: DataFrame) -> DataFrame:
    joined_df = salted_join(
        cancellations,
        returns.withColumnRenamed("rental_id", "previous_id"),
        "previous_id",
    )
    report_df = joined_df.select("rental_id", "car_id", "previous_id", "delay", "gap")
    return report_df.toDF(
        "rental_id", "car_id", "prev_rental_id", "prev_delay", "gap_minutes"
    )
