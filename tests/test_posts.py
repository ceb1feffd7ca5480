from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.ml.classifier import TrainingConfig, predict, train_classifiers
from tablewright.plans.posts import jobs, models, queries, sql
from tablewright.plans.posts.tables import SHORT_POSTS, WORD_LEXICON
from tablewright.sources.tables import create_literal_table
from tablewright.sources.text_files import write_csv
from tests.brute_force.regression import hash_key
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_records,
    store,
    read_stored_records,
)

EXAMPLE_SCHEMA = "post_id bigint, token_ids array<int>, split string, target int"


def labelled(data_dir) -> list[tuple]:
    return [
        (
            post["post_id"],
            "validation" if hash_key(0, post["post_id"]) < 0.3 * 2**32 else "train",
            post["target"],
        )
        for post in read_stored_records(SHORT_POSTS, data_dir)
        if post["text"] is not None and post["target"] in (0, 1)
    ]


def test_batch_shuffling_is_independent_of_input_order(spark, supplied_dir, tmp_path):
    for table in (SHORT_POSTS, WORD_LEXICON):
        store(
            table,
            read_stored_records(table, supplied_dir)[::-1],
            table.path_in(tmp_path),
        )
    rows = collect_records(queries.post_training_batches(spark, supplied_dir))
    assert_same_rows(queries.post_training_batches(spark, str(tmp_path)), rows)
    assert (
        abs(
            np.corrcoef(
                [(row["post_id"], row["batch_no"]) for row in rows], rowvar=False
            )[0, 1]
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "query", [queries.post_classifier_small, queries.post_classifier_deep]
)
def test_classifier_beats_majority_baseline_on_validation_set(
    spark, supplied_dir, query
):
    rows = collect_records(query(spark, supplied_dir))
    assert_same_rows(
        [(row["post_id"], row["split"], row["target"]) for row in rows],
        labelled(supplied_dir),
    )
    validation_rows = [row for row in rows if row["split"] == "validation"]
    majority_baseline = max(
        Counter(row["target"] for row in validation_rows).values()
    ) / len(validation_rows)
    assert (
        np.mean([row["predicted"] == row["target"] for row in validation_rows])
        > majority_baseline + 0.1
    )
    sequences = {
        row[0]: row[-1]
        for row in connect_duckdb(supplied_dir)
        .sql(sql.POST_PADDED_SEQUENCES)
        .fetchall()
    }
    probabilities_by_sequence = defaultdict(set)
    for row in rows:
        assert 0 <= row["probability"] <= 1 and row["predicted"] == (
            row["probability"] > 0.5
        )
        probabilities_by_sequence[sequences[row["post_id"]]].add(row["probability"])
    assert all(len(values) == 1 for values in probabilities_by_sequence.values())


def test_model_comparison_from_csv_matches_saved_model_scores(
    spark, supplied_dir, tmp_path
):
    write_csv(SHORT_POSTS.load(spark, supplied_dir), f"{tmp_path}/export")
    paths = (
        f"{tmp_path}/export",
        WORD_LEXICON.path_in(supplied_dir),
        f"{tmp_path}/trained",
    )
    comparison = collect_records(jobs.compare_classifiers(spark, *paths))
    splits = {post_id: split for post_id, split, _ in labelled(supplied_dir)}
    best_model = min(
        (row for row in comparison if row["split"] == "validation"),
        key=lambda row: row["loss"],
    )["model"]
    expected = []
    for model in models.NETWORKS:
        predictions = collect_records(
            jobs.classify_posts(spark, *paths, str(tmp_path), model)
        )
        for split in ("train", "validation"):
            p, y = np.array(
                [
                    (r["probability"], r["target"])
                    for r in predictions
                    if splits.get(r["post_id"]) == split
                ]
            ).T
            loss = -np.log(np.where(y == 1, p, 1 - p).clip(1e-7, 1 - 1e-7)).mean()
            accuracy = ((p > 0.5) == y).mean()
            majority_baseline = max(y.mean(), 1 - y.mean())
            expected.append(
                (
                    model,
                    split,
                    len(y),
                    majority_baseline,
                    loss,
                    accuracy,
                    model == best_model,
                )
            )
            assert accuracy > majority_baseline + 0.1
        split_sizes = [row[2] for row in expected[-2:]]
        overall_metrics = np.average(
            [row[4:6] for row in expected[-2:]], axis=0, weights=split_sizes
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/metrics"),
            [(sum(split_sizes), *overall_metrics)],
        )
    assert_same_rows(comparison, expected, 1e-4)


def test_weights_are_independent_of_validation_labels_input_order_and_task_count(spark):
    def fit_weights(validation_label, order, num_tasks):
        rows = [(i, [1 + i % 2, 3 + i % 7], "train", i % 2) for i in range(500)]
        rows += [(i, [1, 0], "validation", validation_label) for i in range(500, 560)]
        examples_df = create_literal_table(spark, rows[::order], EXAMPLE_SCHEMA)
        networks = {"deep": models.NETWORKS["deep"]}
        trained_models, _ = train_classifiers(
            examples_df,
            "post_id",
            "target",
            networks,
            TrainingConfig(epochs=3),
            tasks=num_tasks,
        )
        return trained_models["deep"].stages[-1].weights.toArray()

    assert (
        np.abs(fit_weights(0, 1, num_tasks=1) - fit_weights(1, -1, num_tasks=28)).max()
        < 1e-12
    )


def test_embeddings_are_averaged_over_the_padded_sequence(spark):
    rows = [(i, [1, 1 - i % 2], "train", i % 2) for i in range(128)]
    examples_df = create_literal_table(spark, rows, EXAMPLE_SCHEMA)
    trained_models, history = models.train(
        examples_df, ["small"], TrainingConfig(epochs=3), scored_epochs=[2, 3]
    )
    assert (
        predict(trained_models["small"], examples_df)
        .filter("predicted != target")
        .isEmpty()
    )
    assert [(score.epoch, score.rows) for score in history] == [(2, 128), (3, 128)]
    assert history[1].loss < history[0].loss
