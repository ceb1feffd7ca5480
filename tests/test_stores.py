import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from tablewright.ml.encoding import to_mllib_vector
from tablewright.plans.stores import jobs, queries, sql
from tablewright.plans.stores.tables import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    STORE_WEEKS,
)
from tests.brute_force import regression
from tests.support import assert_same_rows, connect_duckdb

ALPHAS = [0.0, 0.1, 0.5, 1.0]
SOLVERS = {
    "linear": regression.ridge,
    "ridge": regression.ridge,
    "lasso": regression.lasso,
}


@pytest.fixture(scope="module")
def dense(data_dir):
    query = f"FROM ({sql.STORE_OUTLIER_FILTER}) JOIN ({sql.STORE_TRAIN_TEST_SPLIT}) USING (row_id)"
    rows = pa.table(connect_duckdb(data_dir).sql(query)).to_pylist()
    train_rows = [row for row in rows if row["split"] == "train"]
    encoder = regression.ReferenceEncoder(
        train_rows, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], CATEGORICAL_FEATURES
    )
    test_rows = [
        row for row in rows if row["split"] == "test" and not encoder.unseen(row)
    ]
    feature_names = [*NUMERIC_FEATURES]
    for column in CATEGORICAL_FEATURES:
        feature_names += [
            f"{column}_{'missing' if level is None else f'{level:g}'}"
            for level in encoder.levels[column][1:]
        ]
    return SimpleNamespace(
        lines=train_rows + test_rows,
        rejected=len(rows) - len(train_rows) - len(test_rows),
        names=feature_names,
        x=encoder.matrix(train_rows),
        y=np.array([row[LABEL] for row in train_rows]),
        folds=np.array([row["fold"] for row in train_rows]),
        test_x=encoder.matrix(test_rows),
        test_y=np.array([row[LABEL] for row in test_rows]),
    )


def compute_fold_scores(dataset, model, alpha):
    fold_masks = [dataset.folds == fold for fold in np.unique(dataset.folds)]
    return [
        regression.r2(
            dataset.x[mask],
            dataset.y[mask],
            *SOLVERS[model](dataset.x[~mask], dataset.y[~mask], alpha),
        )
        for mask in fold_masks
    ]


def test_coefficients_match_mllib_fit_on_exported_vectors(
    spark, supplied_dir, tmp_path
):
    features_df = jobs.build_features(
        spark, STORE_WEEKS.path_in(supplied_dir), str(tmp_path), source_format="parquet"
    )
    train_df = features_df.filter("split = 'train'").withColumn(
        "features", to_mllib_vector("features")
    )
    mllib_model = LinearRegression(solver="normal").fit(train_df)
    feature_names = spark.read.parquet(f"{tmp_path}/feature_names").collect()
    ranking_df = queries.store_coefficient_ranking(spark, supplied_dir).select(
        "feature", "coefficient"
    )
    assert_same_rows(
        ranking_df,
        [(row.feature, mllib_model.coefficients[row.slot]) for row in feature_names],
        1e-7,
    )
