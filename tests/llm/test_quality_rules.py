import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import queries, sql
from tablewright.llm.decision_list import Condition, DecisionList, learn_decision_list
from tablewright.llm.quality_rules import COUNTS, fit_quality_rules, apply_quality_rules
from tablewright.llm.tables import DOCUMENTS, LABELS
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_random_strings,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_records,
)


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_sql_without_python_udfs(spark, supplied_dir):
    quality_df = queries.document_quality(spark, supplied_dir)
    assert_matches_sql(
        quality_df.drop("kept", "rule"),
        connect_duckdb(supplied_dir),
        sql.QUALITY_COUNTS,
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["rule"] is None)
        for row in collect_records(quality_df)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(quality_df))


def test_edge_case_counts_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_random_strings(["a ", "b ", "\n", "#"], 300, 30), 100),
    ]
    results = collect_records(
        apply_quality_rules(
            with_conflicting_columns(documents(spark, rows)), DecisionList()
        )
    )
    actual = [[row[name] for name in ("doc_id", *COUNTS)] for row in results]
    assert_same_rows(actual, [(doc_id, *counts(text)) for doc_id, text in rows])
    assert_columns_preserved(results, {"rule", "kept"})
    assert sorted(row["doc_id"] for row in results if row["kept"]) == [10, 50, 50]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_prefix = prose(0, 15) + " " + prose(0, 15) + " "
    texts = [
        prose(1, 49),
        prose(1, 50),
        repeated_prefix + prose(1, 30),
        repeated_prefix + prose(1, 29),
    ]
    quality_df = apply_quality_rules(documents(spark, enumerate(texts)), DecisionList())
    assert_same_rows(
        quality_df.select("doc_id", "base_failed"),
        enumerate([True, False, False, True]),
    )


def test_filtering_on_kept_computes_text_statistics_once(spark):
    plan = get_executed_plan(
        apply_quality_rules(documents(spark, [(1, "a")]), DecisionList()).where("kept")
    )
    assert plan.count("[#*$%&|<>]") == 1


def test_rules_classify_held_out_documents_accurately(spark, supplied_dir):
    docs = DOCUMENTS.load(spark, supplied_dir)
    labels = LABELS.load(spark, supplied_dir)
    is_train = F.col("doc_id") % 3 > 0
    rules = fit_quality_rules(docs, labels.where(is_train))
    predictions = (
        apply_quality_rules(docs, rules)
        .join(labels.where(~is_train), "doc_id")
        .where("n_words >= 50")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in predictions]) >= 0.99
    assert fit_quality_rules(docs.repartition(5), labels.where(is_train)) == rules


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 6000))
    true_labels = ((x > 0.7) & (y <= 0.4)) | (z > 0.9)
    features = {"x": x, "y": y, "z": z}
    model = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.03), np.arange(6000) % 3 == 0
    )
    rule_matches = [
        np.all(
            [condition.holds(features[condition.statistic]) for condition in rule], 0
        )
        for rule in model.rules
    ]
    assert (np.any(rule_matches, 0) == true_labels).mean() > 0.99 and len(
        model.rules
    ) <= 6


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 1.0), Condition("x", False, 2.0)),
            (Condition("x", True, 0.0),),
        )
    )
    matches_df = spark.range(4).toDF("x").select("x", rules.first_match())
    assert_same_rows(
        matches_df, enumerate([None, "x > 0", "x > 1 AND x <= 2", "x > 0"])
    )


def test_learns_no_rules_from_empty_or_single_class_data(spark):
    labels = create_literal_table(
        spark,
        [(None, 0, 0), (0, None, None), (4, 1, 0), (4, 0, 0), (50, 1, 0)],
        LABELS.schema,
    )
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert (
        fit_quality_rules(docs, labels)
        == fit_quality_rules(docs.limit(0), labels)
        == DecisionList()
    )
    assert apply_quality_rules(documents(spark, []), DecisionList()).count() == 0
