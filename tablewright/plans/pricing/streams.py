"""Streaming jobs that score and aggregate price requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.registry import ModelRegistry
from tablewright.plans.pricing.requests import answer
from tablewright.plans.pricing.tables import PRICE_REQUESTS
from tablewright.sources.exports import ColumnMapping
from tablewright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_batches,
)
from tablewright.streaming.tables import ChangeTable

RESPONSE_SCHEMA = (
    "request_id bigint, is_valid boolean, errors string, prediction double"
)
DAILY_SCHEMA = "request_day date, requests bigint, rejected bigint, priced bigint, price_high double, price_low double"

# Split prices into high and low parts at this value and sum them separately. Otherwise an extreme outlier
# could cause floating-point precision loss and make the mean depend on arrival order.
_PRICE_SPLIT = 2**20


def answer_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Append one response per request, with a prediction or validation errors, to ``<output>/answers``.

    ``model`` is the directory of a registered model; its latest version is loaded when the stream starts.
    """
    response_table = ChangeTable(
        spark, f"{output}/answers", RESPONSE_SCHEMA, ["request_id"], append_only=True
    )
    responses = _score_request_stream(spark, source, model, pace, names).select(
        *response_table.columns
    )
    run_batches(
        deduplicate_stream(responses, "request_id"),
        response_table.merge,
        f"{output}/checkpoint",
        pace,
        large_state=True,
    )
    return response_table.read()


def track_daily_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Upsert daily totals into ``<output>/daily`` and return request counts, rejection counts and mean prices.

    There is no cutoff for late data: a request always counts towards the day it was made.
    """
    daily_table = ChangeTable(spark, f"{output}/daily", DAILY_SCHEMA, ["request_day"])
    responses = _score_request_stream(spark, source, model, pace, names).select(
        "request_id",
        F.to_date("requested_at").alias("request_day"),
        "is_valid",
        "prediction",
    )

    def upsert_daily_totals(batch: DataFrame, batch_id: int) -> None:
        increments = batch.selectExpr(
            "request_day",
            "1L AS requests",
            "bigint(NOT is_valid) AS rejected",
            "bigint(prediction IS NOT NULL) AS priced",
            f"prediction - prediction % {_PRICE_SPLIT} AS price_high",
            f"prediction % {_PRICE_SPLIT} AS price_low",
        )
        sums = [F.sum(name).alias(name) for name in daily_table.columns[1:]]
        daily_table.merge(
            increments.unionByName(daily_table.read(before=batch_id))
            .groupBy("request_day")
            .agg(*sums),
            batch_id,
        )

    run_batches(
        deduplicate_stream(responses, "request_id"),
        upsert_daily_totals,
        f"{output}/checkpoint",
        pace,
        large_state=True,
    )
    return daily_table.read().selectExpr(
        "request_day",
        "requests",
        "rejected",
        "try_divide(price_high + price_low, priced) AS mean_prediction",
    )


def _score_request_stream(
    spark: SparkSession,
    source: str,
    model: str,
    pace: TriggerConfig,
    names: ColumnMapping | None,
) -> DataFrame:
    requests = read_stream(spark, PRICE_REQUESTS, source, pace, spread=True)
    return answer(requests, ModelRegistry(spark, model).load(), names)
