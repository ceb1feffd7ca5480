"""Training and evaluation of the daily price model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite, nan_to_null
from tablewright.functions.text import join_with_spaces
from tablewright.ml.encoding import Encoder
from tablewright.ml.linear import LinearModel, collect_moments
from tablewright.ml.metrics import regression_metrics
from tablewright.operators.sampling import TRAIN, with_split
from tablewright.plans.pricing.tables import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from tablewright.sources.tables import create_literal_table

TEST_FRACTION = 0.3
DEFAULT_SEED = 20


def is_usable() -> Column:
    """Return whether a listing has both numeric features and a finite label. Never evaluates to null."""
    return (
        F.isnotnull("mileage")
        & F.isnotnull("engine_power")
        & F.isnotnull(LABEL)
        & is_finite(LABEL)
    )


def split_cars(cars: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Filter to usable listings and add a 70/30 train/test ``split`` column."""
    return with_split(cars.filter(is_usable()), "listing_id", TEST_FRACTION, seed)


def fit_encoder(cars: DataFrame) -> Encoder:
    """Fit the encoder on the training split, ordering one-hot features before numeric features."""
    return Encoder.fit(
        _filter_training_rows(cars),
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        CATEGORICAL_FEATURES,
        LABEL,
    )


def build_feature_matrix(cars: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode split listings as labelled feature vectors, with the active one-hot indices in ``hot_slots``."""
    return encoder.transform(cars.filter(F.lit(encoder.training_rows > 0))).select(
        "listing_id",
        "split",
        join_with_spaces(F.array(*encoder.slot_columns)).alias("hot_slots"),
        *encoder.scaled_columns,
        F.lit(encoder.width).alias("width"),
        encoder.vector().alias("features"),
        F.col(LABEL).alias("label"),
    )


def fit_price_model(cars: DataFrame) -> LinearModel:
    """Fit a least-squares model on the training split in two scans."""
    encoder = fit_encoder(cars)
    return LinearModel(
        encoder,
        collect_moments(encoder.transform(_filter_training_rows(cars)), encoder)[
            0
        ].least_squares(),
    )


def evaluate(model: LinearModel, cars: DataFrame) -> DataFrame:
    """Compute regression metrics for the train and test splits."""
    return regression_metrics(
        model.predict(cars.filter(F.lit(model.is_trained))), LABEL, ["split"]
    )


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the coefficient of each categorical level and scaled numeric feature, with the intercept at slot -1."""
    feature_weights = zip(model.encoder.features, model.fit.coefficients.tolist())
    rows = [(-1, "intercept", None, model.fit.intercept)]
    rows += [
        (feature.slot, feature.column, feature.level_text, weight)
        for feature, weight in feature_weights
    ]
    schema = "slot int, field string, level string, coefficient double"
    return create_literal_table(spark, rows if model.is_trained else [], schema)


def price_listings(model: LinearModel, cars: DataFrame) -> DataFrame:
    """Return the listed and predicted prices for every listing that has both numeric features."""
    predictions = (
        model.predict(cars)
        .dropna(subset=NUMERIC_FEATURES)
        .filter(F.lit(model.is_trained))
    )
    return predictions.select(
        "listing_id", nan_to_null(LABEL).alias("listed_price"), "prediction"
    )


def _filter_training_rows(cars: DataFrame) -> DataFrame:
    return cars.filter(F.col("split") == TRAIN)
