import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.tables import DOCUMENTS, LABELS, load_repartitioned
from tablewright.llm.toxicity import (
    CategoryModel,
    ToxicityChain,
    fit_toxicity_chain,
    score_toxicity,
)
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_records

CATEGORIES = ["insult", "threat", "severe"]
SCHEMA = "doc_id bigint, text string, insult int, threat int, severe int"


def generate_comments(start_id: int, count: int) -> list[tuple]:
    """Generate synthetic comments with placeholder words for insults and threats. Severe comments contain both."""
    rng, rows = random.Random(start_id), []
    for doc_id in range(start_id, start_id + count):
        is_insult = rng.random() < 0.4
        is_threat = rng.random() < 0.4
        toxic_words = rng.sample(
            ["blorg", "snarf", "gleep"], is_insult * rng.randint(1, 3)
        )
        toxic_words += rng.sample(
            ["ZAP!", "thwack", "kapow"], is_threat * rng.randint(1, 3)
        )
        text = " ".join([prose(doc_id, 20, 300), *toxic_words])
        rows.append(
            (doc_id, text, int(is_insult), int(is_threat), int(is_insult and is_threat))
        )
    return rows


def test_chain_learns_category_that_is_not_linearly_separable(spark, tmp_path):
    train_df, test_df = (
        create_literal_table(spark, generate_comments(start_id, 500), SCHEMA)
        for start_id in (0, 1000)
    )
    chain = fit_toxicity_chain(with_conflicting_columns(train_df), train_df, CATEGORIES)
    chain.save(spark, f"{tmp_path}/chain.json")
    scored_df = score_toxicity(
        test_df.select("doc_id", "text"),
        ToxicityChain.load(spark, f"{tmp_path}/chain.json"),
    )
    assert_same_rows(
        scored_df.select("doc_id", *CATEGORIES), collect_records(test_df.drop("text"))
    )
    assert [len(model.weights) - len(chain.vocabulary) for model in chain.links] == [
        0,
        1,
        2,
    ]
    assert min(chain.links[2].weights[-2:]) > 2


def test_downstream_models_do_not_rely_on_overfit_upstream_predictions(spark):
    # Each text is repeated ten times with one random label, so a model can only predict texts seen in training.
    rng = random.Random(0)
    labels = [int(rng.random() < 0.3) for _ in range(90)]
    rows = [
        (i, f"{i % 90:02d}word", labels[i % 90], labels[i % 90], None)
        for i in range(900)
    ]
    train_df = create_literal_table(spark, rows, SCHEMA)
    upstream_model, downstream_model = fit_toxicity_chain(
        train_df, train_df, CATEGORIES[:2]
    ).links
    assert max(upstream_model.weights) > 1 and downstream_model.weights[-1] < 1


def test_unlearnable_category_does_not_degrade_next_model(spark):
    rows = [
        (*row[:2], int(row[0] % 150 == 0), *row[3:])
        for row in generate_comments(0, 1500)
    ]
    train_df = create_literal_table(spark, rows, SCHEMA)
    chain = fit_toxicity_chain(train_df, train_df, CATEGORIES[:2], terms_per_model=10)
    assert chain.links[1].weights[-1] == 0
    scored_df = score_toxicity(train_df.select("doc_id", "text"), chain)
    assert_same_rows(
        scored_df.select("doc_id", "threat"), [(row[0], row[3]) for row in rows]
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    docs = load_repartitioned(spark, DOCUMENTS, get_data_dir("sf0.1"))
    labels = LABELS.load(spark, get_data_dir("sf0.1"))
    is_train = F.col("doc_id") % 4 > 0
    chain = fit_toxicity_chain(docs, labels.filter(is_train), ["toxic"])
    # Low-quality documents labelled toxic often no longer contain a toxic word, so evaluate on readable ones only.
    test_df = docs.join(
        labels.filter(~is_train)
        .filter("quality = 1")
        .withColumnRenamed("toxic", "truth"),
        "doc_id",
    )
    is_flagged, is_toxic = np.array(
        score_toxicity(test_df, chain).select("toxic", "truth").collect(), bool
    ).T
    assert is_flagged[is_toxic].mean() > 0.9 and is_flagged[~is_toxic].mean() < 0.01


def test_edge_case_scores_match_logistic_formula(spark):
    chain = ToxicityChain(
        ["one", "la "],
        [
            CategoryModel("rude", [2.0, 1.0], -1.0),
            CategoryModel("toxic", [0.0, 0.0, 4.0], -2.0),
        ],
    )
    rows = collect_records(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), chain
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        words = (row["text"] or "").lower().split()
        rude_prob = 1 / (1 + math.exp(1 - 2 * ("one" in words) - ("la" in words)))
        assert row["rude_probability"] == pytest.approx(rude_prob) and row[
            "rude"
        ] == row["toxic"] == (rude_prob > 0.5)
        assert row["toxic_probability"] == pytest.approx(
            1 / (1 + math.exp(2 - 4 * rude_prob))
        )
    assert_columns_preserved(rows, {"toxic"})


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_flags_nothing_without_toxic_training_examples(spark, rows):
    labels = create_literal_table(
        spark,
        [(None, 1, 1), (0, None, 0), (50, None, 0), (50, None, None)],
        LABELS.schema,
    )
    chain = fit_toxicity_chain(documents(spark, rows), labels, ["quality", "toxic"])
    assert_same_rows(
        score_toxicity(documents(spark, rows), chain).select("toxic"),
        [(False,)] * len(rows),
    )
