"""Entry points for training the price model and running batch scoring.

For CSV sources, ``names`` maps source headers to table column names. Disable ``line_breaks`` if there are no
multiline fields, so large files can be split across tasks. Request jobs accept the same ``names`` mapping.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.registry import ModelRegistry
from tablewright.operators.partitions import repartition_small_scan
from tablewright.plans.pricing import requests, training
from tablewright.plans.pricing.tables import CAR_PRICES, PRICE_REQUESTS
from tablewright.session import run_concurrently
from tablewright.sources.exports import CsvExport, ColumnMapping
from tablewright.sources.tables import (
    read_source,
    create_literal_table,
    write_table,
    write_tables,
)
from tablewright.workspace import checkpoint

MODEL_NAME = "daily_price"
RUN_SCHEMA = "seed int, test_share double, features int, training_seconds double, " + ", ".join(
    f"{split}_rows bigint, {split}_r2 double, {split}_rmse double, {split}_mae double"
    for split in ("train", "test")
)
CSV_EXPORT = CsvExport(CAR_PRICES, line_number="listing_id", ignore_case=False)


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest CSV exports of any layout into a typed table at ``<output>/car_prices`` and count ``rejected_values``."""
    return CSV_EXPORT.adapted(names, line_breaks).ingest(spark, source, output)


def build_features(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = training.DEFAULT_SEED,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write the labelled feature matrix and the feature names, and return the feature matrix."""
    cars = training.split_cars(
        _read_car_prices(spark, source, source_format, names, line_breaks), seed
    )
    encoder = training.fit_encoder(cars)
    tables = {
        "features": training.build_feature_matrix(cars, encoder),
        "feature_names": encoder.feature_table(spark),
    }
    return write_tables(tables, output)["features"]


def train_and_register(
    spark: SparkSession,
    source: str,
    output: str,
    name: str = MODEL_NAME,
    seed: int = training.DEFAULT_SEED,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Train the price model, register it as the next version in ``<output>/<name>`` and return its metrics.

    Listings missing a numeric feature or a finite price are written to ``<output>/set_aside``.
    """
    listings = _read_car_prices(spark, source, source_format, names, line_breaks)
    cars = training.split_cars(listings, seed)
    start_time = time.monotonic()
    model = training.fit_price_model(cars)
    run = {
        "seed": seed,
        "test_share": training.TEST_FRACTION,
        "features": model.encoder.width,
        "training_seconds": time.monotonic() - start_time,
        "train_rows": 0,
        "test_rows": 0,
    }
    metrics = training.evaluate(model, cars)
    split_metrics, _ = run_concurrently(
        spark,
        metrics.collect,
        lambda: write_table(
            listings.filter(~training.is_usable()), f"{output}/set_aside"
        ),
    )
    for split, row_count, r2, rmse, mae in split_metrics:
        run |= {
            f"{split}_rows": row_count,
            f"{split}_r2": r2,
            f"{split}_rmse": rmse,
            f"{split}_mae": mae,
        }
    ModelRegistry(spark, f"{output}/{name}").register(model, run)
    return create_literal_table(spark, split_metrics, metrics.schema)


def list_runs(spark: SparkSession, model: str) -> DataFrame:
    """Return a registered model's run log, flagging the run with the highest test R2 (the earliest on ties)."""
    runs = ModelRegistry(spark, model).runs(RUN_SCHEMA)
    best_version = (
        runs.orderBy(F.desc_nulls_last("test_r2"), "model_version")
        .limit(1)
        .select("model_version")
    )
    return runs.withColumn("is_best", F.col("model_version") == best_version.scalar())


def price_fleet(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    version: int | None = None,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Score the listings with a registered model and write the prices to ``<output>/fleet_prices``."""
    price_model = ModelRegistry(spark, model).load(version)
    prices = training.price_listings(
        price_model, _read_car_prices(spark, source, source_format, names, line_breaks)
    )
    return write_table(prices, f"{output}/fleet_prices")


def validate_requests(
    spark: SparkSession, source: str, output: str, names: ColumnMapping | None = None
) -> DataFrame:
    """Parse, deduplicate and write stored requests. Invalid requests are also written to ``<output>/quarantine``."""
    validated = checkpoint(
        requests.validate(
            repartition_small_scan(PRICE_REQUESTS.read(spark, source)), names
        ).distinct()
    )
    tables = {
        "requests": validated.drop("body", "requested_at"),
        "quarantine": _select_invalid_requests(validated),
    }
    return write_tables(tables, output)["requests"]


def score_requests(
    spark: SparkSession,
    model: str,
    source: str | None = None,
    output: str | None = None,
    record: str | None = None,
    version: int | None = None,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Score the requests at ``source`` and write them to ``<output>/prices``, or score a single JSON ``record``.

    ``model`` is the directory of a registered model. Invalid stored requests are written to ``<output>/quarantine``.
    """
    if (record is None) == (source is None) or (source is None) != (output is None):
        raise ValueError("Give either a record, or a source and an output.")
    price_model = ModelRegistry(spark, model).load(version)
    if record is not None:
        return create_literal_table(
            spark,
            [(requests.price_car(spark, price_model, record, names),)],
            "prediction double",
        )
    responses = checkpoint(
        requests.answer(
            repartition_small_scan(PRICE_REQUESTS.read(spark, source)),
            price_model,
            names,
        ).distinct()
    )
    prices = responses.filter("prediction IS NOT NULL").select(
        "request_id", "prediction", "unseen_fields"
    )
    return write_tables(
        {"prices": prices, "quarantine": _select_invalid_requests(responses)}, output
    )["prices"]


def _read_car_prices(
    spark: SparkSession,
    source: str,
    source_format: str,
    names: ColumnMapping | None,
    line_breaks: bool,
) -> DataFrame:
    return read_source(
        spark,
        CAR_PRICES,
        source,
        source_format,
        csv=CSV_EXPORT.adapted(names, line_breaks).read,
    )


def _select_invalid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter("NOT is_valid").select(
        "request_id", "requested_at", "body", "errors"
    )
