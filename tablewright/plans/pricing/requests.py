"""Request validation and scoring. These transformations are shuffle-free, so they work on batch and streaming data."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.linear import LinearModel
from tablewright.operators.records import conform_records
from tablewright.plans.pricing.tables import DEFAULT_CAR
from tablewright.sources.exports import ColumnMapping
from tablewright.sources.tables import create_literal_table


def validate(requests: DataFrame, names: ColumnMapping | None = None) -> DataFrame:
    """Parse each request into typed car fields and apply defaults. Only invalid requests keep their ``body``."""
    validated = conform_records(requests, "body", DEFAULT_CAR, names)
    return validated.withColumn("body", F.when(~F.col("is_valid"), F.col("body")))


def answer(
    requests: DataFrame, model: LinearModel, names: ColumnMapping | None = None
) -> DataFrame:
    """Validate and score requests, adding ``prediction`` and ``unseen_fields`` if valid or ``errors`` otherwise."""
    return model.predict(validate(requests, names)).drop(*DEFAULT_CAR)


def price_car(
    spark: SparkSession,
    model: LinearModel,
    car: Mapping[str, object] | str,
    names: ColumnMapping | None = None,
) -> float | None:
    """Predict one car's price from a mapping or JSON string, applying the same rules as for stored requests."""
    body = car if isinstance(car, str) else json.dumps(dict(car))
    response = answer(
        create_literal_table(spark, [(body,)], "body string"), model, names
    ).first()
    if not response.is_valid:
        raise ValueError(f"Invalid request: {response.errors}")
    return response.prediction
