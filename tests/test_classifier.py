"""Tests for the classifier's numerical correctness and number of passes over the data. All examples are synthetic."""

import tracemalloc
import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors

from tablewright.ml import classifier, perceptron
from tablewright.ml.metrics import binary_metrics
from tablewright.operators.sampling import assign_shuffled_batches
from tablewright.plans.posts import models
from tablewright.sources.tables import create_literal_table
from tests.support import assert_same_rows


def make_examples(spark, count=200):
    rows = [
        (
            i,
            [1 + i % 2, *range(3, 3 + i % 19), 0],
            "train" if i % 4 else "validation",
            i % 2,
        )
        for i in range(count)
    ]
    schema = "post_id bigint, token_ids array<int>, split string, target int"
    return create_literal_table(spark, [*rows, (count, [], "train", 1)], schema)


def count_spark_jobs(spark, network_names, epochs, eval_epochs=()) -> int:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        models.train(
            make_examples(spark),
            network_names,
            classifier.TrainingConfig(epochs),
            eval_epochs,
        )
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag))


def test_training_matches_mllib_gradient_descent(spark):
    examples_df = make_examples(spark)
    network = models.NETWORKS["deep"]
    config = classifier.TrainingConfig(epochs=3)
    *feature_stages, mlp_model = models.train(examples_df, ["deep"], config)[0][
        "deep"
    ].stages
    batches_df = assign_shuffled_batches(
        examples_df.filter("split = 'train'"),
        [],
        "post_id",
        config.batch_size,
        config.seed,
    )
    sorted_df = (
        PipelineModel(feature_stages)
        .transform(batches_df)
        .repartition(1)
        .sortWithinPartitions("batch_no", "slot")
    )
    initial_weights = network.initial_weights(config.seed)
    estimator = MultilayerPerceptronClassifier(
        layers=network.layers, solver="gd", tol=0, labelCol="target"
    )
    estimator.setParams(
        maxIter=config.epochs,
        stepSize=config.learning_rate,
        blockSize=config.batch_size,
    )
    expected = (
        estimator.setInitialWeights(Vectors.dense(initial_weights))
        .fit(sorted_df)
        .weights.toArray()
    )
    assert (
        np.abs(mlp_model.weights.toArray() - expected).max()
        < 1e-3 * np.abs(expected - initial_weights).max()
    )


def test_each_epoch_takes_one_pass(spark):
    assert count_spark_jobs(spark, ["deep"], 11) - count_spark_jobs(
        spark, ["deep"], 1
    ) in range(8, 13)


def test_predictions_match_mllib_without_dense_matmul_and_are_batch_invariant(
    spark, monkeypatch
):
    examples_df = make_examples(spark, 1200)
    model = models.train(examples_df, ["small"], classifier.TrainingConfig(epochs=2))[
        0
    ]["small"]
    expected = {
        row.post_id: row.chances[1]
        for row in model.transform(examples_df).select("post_id", "chances").collect()
    }
    monkeypatch.setattr(model.stages[-1], "transform", None)
    batch_probs, single_row_probs = (
        dict(classifier.predict(model, df).select("post_id", "probability").collect())
        for df in (examples_df.coalesce(1), examples_df.filter("post_id = 7"))
    )
    assert (
        max(abs(batch_probs[post_id] - prob) for post_id, prob in expected.items())
        < 1e-9
    )
    assert single_row_probs == {7: batch_probs[7]}


def test_multiple_networks_share_training_passes(spark):
    assert (
        count_spark_jobs(spark, ["small", "deep"], 10)
        - count_spark_jobs(spark, ["small"], 10)
        < 10
    )


def test_evaluates_ten_epochs_in_one_pass(spark):
    assert (
        count_spark_jobs(spark, ["small"], 10, range(1, 11))
        - count_spark_jobs(spark, ["small"], 10, [10])
        < 3
    )


def test_token_id_counts_match_pipeline_without_string_conversion(spark, monkeypatch):
    rows = [
        (500, [0, 0, 0], "train", 0),
        (501, [7, 0, 7, None, 1000, -3, 999], "train", 1),
        (502, [4000], "train", 1),
    ]
    examples_df = make_examples(spark).union(
        create_literal_table(spark, rows, make_examples(spark).schema)
    )
    row_counts = []
    original_transform = CountVectorizerModel.transform

    def spy_transform(model, df):
        row_counts.append(df.count())
        return original_transform(model, df)

    with monkeypatch.context() as patch:
        patch.setattr(CountVectorizerModel, "transform", spy_transform)
        model = models.train(
            examples_df, ["small"], classifier.TrainingConfig(epochs=2)
        )[0]["small"]
        actual = dict(
            classifier.predict(model, examples_df)
            .select("post_id", "probability")
            .collect()
        )
    assert sum(row_counts) <= 2
    expected = model.transform(examples_df).select("post_id", "chances").collect()
    assert max(abs(actual[post_id] - probs[1]) for post_id, probs in expected) < 1e-9


def test_evaluating_every_epoch_takes_no_more_passes_than_last_epoch_only(spark):
    assert (
        count_spark_jobs(spark, ["small"], 21, range(1, 22))
        - count_spark_jobs(spark, ["small"], 21, [21])
        < 2
    )


def test_history_records_metrics_after_each_epoch(spark):
    examples_df = make_examples(spark, 4500)
    expected = []
    for epochs in (1, 2):
        trained_models, history = models.train(
            examples_df, ["small"], classifier.TrainingConfig(epochs), [1, 2]
        )
        metrics_df = binary_metrics(
            classifier.predict(trained_models["small"], examples_df),
            "target",
            ["split"],
        )
        expected += [("small", epochs, *row) for row in metrics_df.collect()]
    assert_same_rows(history, expected, 1e-6)


def test_validation_only_input_is_scored_by_untrained_network(spark):
    validation_df = make_examples(spark).filter("split = 'validation'")
    _, history = models.train(
        validation_df, ["small"], classifier.TrainingConfig(epochs=2), [1, 2]
    )
    expected = [
        ("small", epoch, "validation", 50, float(np.log(2))) for epoch in (1, 2)
    ]
    assert_same_rows([metrics[:5] for metrics in history], expected, 1e-6)


def test_repeated_block_reuses_buffers_and_accumulates_same_gradient():
    network = models.NETWORKS["deep"]
    num_rows = 1000
    rng = np.random.default_rng(0)
    weights = network.initial_weights(0)
    weights += rng.normal(scale=0.1, size=len(weights))
    model = perceptron.Perceptron(
        perceptron.unpack_layers(weights, network.layers), np.float32
    )
    identity = perceptron.build_sparse_rows(
        np.ones(num_rows, int), np.arange(num_rows), np.ones(num_rows, np.float32)
    )
    block = (identity, np.arange(num_rows) % 2, identity, np.ones(num_rows))
    gradient_sum = np.zeros(len(weights))
    model.add_gradient(perceptron.unpack_layers(gradient_sum, network.layers), *block)
    first_gradient = gradient_sum.copy()
    tracemalloc.start()
    try:
        model.add_gradient(
            perceptron.unpack_layers(gradient_sum, network.layers), *block
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * num_rows * sum(network.layers[1:]) / 2
    assert first_gradient.any() and np.array_equal(gradient_sum, 2 * first_gradient)
