import json
import math
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from tablewright import cli
from tablewright.plans.pricing import jobs, queries, requests
from tablewright.plans.pricing.requests import price_car
from tablewright.plans.pricing.tables import (
    CAR_PRICES,
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PRICE_REQUESTS,
)
from tablewright.sources.tables import create_literal_table
from tablewright.sources.text_files import write_csv
from tests.brute_force import regression
from tests.brute_force.requests import validate_request
from tests.support import assert_same_rows, collect_records, store, read_stored_records


def fit_dense_reference(data_dir, seed=20):
    cars = [
        car
        for car in read_stored_records(CAR_PRICES, data_dir)
        if None not in (car["mileage"], car["engine_power"])
    ]
    splits = defaultdict(list)
    for car in cars:
        if car[LABEL] is not None and math.isfinite(car[LABEL]):
            splits[
                (
                    "test"
                    if regression.hash_key(seed, car["listing_id"]) < 0.3 * 2**32
                    else "train"
                )
            ].append(car)
    encoder = regression.ReferenceEncoder(
        splits["train"],
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        CATEGORICAL_FEATURES,
    )
    datasets = {
        split: (encoder.matrix(rows), np.array([car[LABEL] for car in rows]))
        for split, rows in splits.items()
    }
    weights, intercept = regression.ridge(*datasets["train"])
    metrics = {}
    for split, (x, y) in datasets.items():
        errors = x @ weights + intercept - y
        r2 = regression.r2(x, y, weights, intercept)
        metrics[split] = (len(y), r2, np.mean(errors**2) ** 0.5, np.abs(errors).mean())
    return SimpleNamespace(
        cars=cars,
        design=encoder,
        weights=weights,
        intercept=intercept,
        metrics=metrics,
        price=lambda rows: encoder.matrix(rows) @ weights + intercept,
    )


@pytest.fixture(scope="module")
def dense(data_dir):
    return fit_dense_reference(data_dir)


@pytest.fixture(scope="module")
def replies(data_dir, dense):
    requests_by_id = {
        request["request_id"]: request
        for request in read_stored_records(PRICE_REQUESTS, data_dir)
    }
    responses = []
    for request_id, request in requests_by_id.items():
        errors, car = validate_request(request["body"])
        price = None if errors else dense.price([car])[0]
        responses.append(
            SimpleNamespace(
                id=request_id,
                day=request["requested_at"].date(),
                errors=errors,
                car=car,
                price=price,
            )
        )
    return responses


def test_training_accepts_csv_export(spark, supplied_dir, tmp_path):
    cars_df = CAR_PRICES.load(spark, supplied_dir)
    write_csv(cars_df, f"{tmp_path}/export")
    metrics = collect_records(
        jobs.train_and_register(spark, f"{tmp_path}/export", str(tmp_path))
    )
    assert_same_rows(
        metrics, queries.car_price_train_register(spark, supplied_dir), 1e-8
    )
    rejected_count = spark.read.parquet(f"{tmp_path}/set_aside").count()
    assert rejected_count + sum(row["row_count"] for row in metrics) == cars_df.count()


def test_scoring_returns_no_price_when_training_data_is_empty(spark, tmp_path):
    store(CAR_PRICES, [], CAR_PRICES.path_in(tmp_path))
    store(
        PRICE_REQUESTS,
        [{"request_id": 1, "requested_at": 0, "body": "{}"}],
        PRICE_REQUESTS.path_in(tmp_path),
    )
    assert_same_rows(
        queries.price_request_stream_scoring(spark, str(tmp_path)),
        [(1, True, None, None)],
    )
    assert queries.price_request_batch_scoring(spark, str(tmp_path)).isEmpty()


def test_integer_validation_uses_exact_decimal_value(spark):
    expected_by_literal = {
        "1e-400": None,
        "1.00000000000000000000001": None,
        "0e-400": 0,
        "-0.0": 0,
        "10e-1": 1,
        "0.01E2": 1,
    }
    rows = [
        (literal, field, f'{{"{field}": {literal}}}')
        for literal in expected_by_literal
        for field in ("mileage", "has_gps")
    ]
    validated_df = requests.validate(
        create_literal_table(spark, rows, "number string, field string, body string")
    )
    values_df = validated_df.selectExpr(
        "number", "if(field = 'mileage', mileage, bigint(has_gps)) AS value"
    )
    assert_same_rows(values_df, [*expected_by_literal.items()] * 2)


def test_training_and_scoring_accept_same_column_mapping(spark, supplied_dir, tmp_path):
    column_mapping = {"remote_unlock": "has_connect"}
    cars_df = CAR_PRICES.load(spark, supplied_dir)
    write_csv(
        cars_df.withColumnRenamed("has_connect", "remote_unlock"), f"{tmp_path}/export"
    )
    with pytest.raises(ValueError, match="has_connect"):
        jobs.train_and_register(spark, f"{tmp_path}/export", str(tmp_path))
    path_args = ["--source", f"{tmp_path}/export", "--output", str(tmp_path)]
    cli.main(
        [
            "pricing-train",
            *path_args,
            "--names",
            json.dumps(column_mapping),
            "--no-line-breaks",
        ]
    )

    def predict_price(record: str) -> float:
        return jobs.score_requests(
            spark, f"{tmp_path}/{jobs.MODEL_NAME}", record=record, names=column_mapping
        ).first()[0]

    assert (
        predict_price('{"remote_unlock": false}')
        == predict_price('{"has_connect": false}')
        != predict_price("{}")
    )
