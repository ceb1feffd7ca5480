"""Named pricing queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.partitions import repartition_small_scan
from tablewright.plans.pricing import jobs, streams, training
from tablewright.plans.pricing.tables import CAR_PRICES, PRICE_REQUESTS
from tablewright.sources.text_files import write_csv
from tablewright.workspace import new_scratch_path

COMPARED_SEEDS = (20, 21, 22)


def _train(
    spark: SparkSession, data_dir: str, output: str, seed: int = training.DEFAULT_SEED
) -> DataFrame:
    return jobs.train_and_register(
        spark, CAR_PRICES.path_in(data_dir), output, seed=seed, source_format="parquet"
    )


def _prepare_model_args(
    spark: SparkSession, data_dir: str, scratch_name: str
) -> dict[str, str]:
    """Train and register a model in a new scratch directory; return the ``model`` and ``output`` job arguments."""
    scratch_dir = new_scratch_path(spark, scratch_name)
    _train(spark, data_dir, scratch_dir)
    return {"model": f"{scratch_dir}/{jobs.MODEL_NAME}", "output": scratch_dir}


def car_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the car listings as CSV and load them into a typed table."""
    scratch_dir = new_scratch_path(spark, "car-csv")
    write_csv(
        repartition_small_scan(CAR_PRICES.load(spark, data_dir)),
        f"{scratch_dir}/export",
    )
    return jobs.ingest_export(spark, f"{scratch_dir}/export", scratch_dir).drop(
        "errors"
    )


def car_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings encoded for the price model, with a 70/30 train/test split."""
    output = new_scratch_path(spark, "car-features")
    features = jobs.build_features(
        spark, CAR_PRICES.path_in(data_dir), output, source_format="parquet"
    )
    return features.drop("features", "label")


def car_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price model's coefficient for each feature, such as brand, body type or option."""
    model = training.fit_price_model(
        training.split_cars(CAR_PRICES.load(spark, data_dir))
    )
    return training.build_coefficient_table(spark, model)


def car_price_train_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the price model, and return its evaluation metrics per split."""
    return _train(spark, data_dir, new_scratch_path(spark, "price-model"))


def car_price_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fleet with a model saved to and reloaded from the registry."""
    job_args = _prepare_model_args(spark, data_dir, "fleet-prices")
    return jobs.price_fleet(
        spark, CAR_PRICES.path_in(data_dir), **job_args, source_format="parquet"
    )


def car_price_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with three different split seeds and return the run log, flagging the best run."""
    scratch_dir = new_scratch_path(spark, "price-runs")
    for seed in COMPARED_SEEDS:
        _train(spark, data_dir, scratch_dir, seed)
    runs = jobs.list_runs(spark, f"{scratch_dir}/{jobs.MODEL_NAME}")
    return runs.select(
        "model_version",
        "seed",
        "train_rows",
        "test_rows",
        "train_r2",
        "test_r2",
        "is_best",
    )


def price_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's typed fields with defaults applied, or its validation errors."""
    return jobs.validate_requests(
        spark,
        PRICE_REQUESTS.path_in(data_dir),
        new_scratch_path(spark, "request-validation"),
    )


def price_request_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score all valid requests with a registered model."""
    job_args = _prepare_model_args(spark, data_dir, "request-prices")
    return jobs.score_requests(
        spark, source=PRICE_REQUESTS.path_in(data_dir), **job_args
    )


def price_request_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests in a streaming query, returning a prediction or validation errors for each."""
    job_args = _prepare_model_args(spark, data_dir, "request-answers")
    return streams.answer_requests(spark, PRICE_REQUESTS.path_in(data_dir), **job_args)


def price_request_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily request counts, rejection counts and mean predicted prices in a streaming query."""
    job_args = _prepare_model_args(spark, data_dir, "request-days")
    return streams.track_daily_requests(
        spark, PRICE_REQUESTS.path_in(data_dir), **job_args
    )
