import random
from itertools import combinations
from pathlib import Path

import pytest

from tablewright.llm import queries, sql
from tablewright.llm.components import connected_components
from tablewright.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
    similar_pairs,
)
from tablewright.session import session_settings
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_records,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_jaccard_join(
    texts: list[str], similarity: SimilarityConfig
) -> tuple[list[tuple], list[tuple]]:
    """Return all similar pairs, along with each text's index, shingle count and component ID."""
    shingle_sets, roots = [
        get_shingles(text, similarity.width) for text in texts
    ], list(range(len(texts)))
    pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b)
    ]
    edges = [
        (i, j, intersection / union)
        for i, j, intersection, union in overlaps
        if intersection >= similarity.ratio * union
    ]
    for i, j, _ in edges:
        low, high = sorted((roots[i], roots[j]))
        roots = [low if root == high else root for root in roots]
    return edges, list(zip(range(len(texts)), map(len, shingle_sets), roots))


def generate_near_duplicate_texts(count: int, vocab_size: int) -> list[str]:
    """Generate distinct texts, mostly by lightly editing earlier ones, so that many pairs lie near the threshold."""
    rng = random.Random(count)
    texts = [prose(seed, 3 + 4 * seed, vocab_size).split() for seed in range(30)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = prose(
                rng.random(), rng.randrange(3), vocab_size
            ).split()
        texts.append(words)
    return list(
        dict.fromkeys(
            " ".join(words).upper() if rng.random() < 0.3 else " ".join(words)
            for words in texts
        )
    )


def test_query_matches_sql(spark, supplied_dir):
    classes_df = queries.near_duplicate_classes(spark, supplied_dir)
    assert_matches_sql(
        classes_df, connect_duckdb(supplied_dir), sql.NEAR_DUPLICATE_CLASSES
    )


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [
        (SimilarityConfig(), 5000),
        (SimilarityConfig(1, 0.9), 120),
        (SimilarityConfig(2, 0.6, ordered_shingles=0), 30),
    ],
    ids=["five words", "equal prefixes", "unordered"],
)
def test_pairs_and_components_match_brute_force(spark, similarity, vocabulary):
    texts = generate_near_duplicate_texts(700, vocabulary)
    edges, components = brute_force_jaccard_join(texts, similarity)
    docs_df = documents(spark, enumerate(texts))
    assert len(edges) > 300 and len({root for *_, root in components}) > 20
    assert_same_rows(near_duplicate_components(docs_df, similarity), components)
    assert_same_rows(similar_pairs(docs_df, similarity), edges)


def test_handles_edge_cases_ties_and_skew(spark):
    words = prose(7, 104).split()
    similar_rows = [
        (60, " ".join(words)),
        (61, " ".join(words[:84])),
        (62, " ".join(words[21:])),
        (None, " ".join(words)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *similar_rows,
        (63, prose(1, 30_000) + " more"),
        *[(100 + i, prose(3, 40)) for i in range(2000)],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    duplicate_to_root = {5: 4, 61: 60, 63: 10} | dict.fromkeys(range(101, 2100), 100)
    expected = [
        (
            i,
            len(get_shingles(text, 5)),
            60 if (i, text) == similar_rows[-1] else duplicate_to_root.get(i, i),
        )
        for i, text in rows
    ]
    assert_same_rows(near_duplicate_components(docs_df), expected)

    deduplicated = collect_records(drop_near_duplicates(docs_df))
    expected_deduplicated = [
        row
        for row in dict.fromkeys(rows)
        if row[0] not in duplicate_to_root and row != similar_rows[-1]
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated], expected_deduplicated
    )
    assert_columns_preserved(deduplicated)


def test_near_duplicate_join_shuffles_less_than_three_times_shingle_bytes(spark):
    def get_shuffle_write_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    texts = [
        prose(seed, 5000) + suffix for seed in range(40) for suffix in ("", " more")
    ]
    bytes_before = get_shuffle_write_bytes()
    actual = collect_records(
        near_duplicate_components(
            documents(spark, enumerate(texts)), SimilarityConfig(threshold=0.99)
        )
    )
    assert {row["doc_id"]: row["component_id"] for row in actual} == {
        i: i - i % 2 for i in range(80)
    }
    assert get_shuffle_write_bytes() - bytes_before < 3 * 8 * sum(
        row["n_shingles"] for row in actual
    )


def test_completed_steps_clean_up_shuffle_files_while_plans_are_still_referenced(
    spark, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def checkpoint_and_retain_plan(df):
        retained_plans.append(df)
        return original_checkpoint(df)

    texts = [
        prose(seed, 5000) + suffix for seed in range(40) for suffix in ("", " more")
    ]
    docs_df = documents(spark, enumerate(texts))
    retained_plans = []
    original_checkpoint = type(docs_df).checkpoint
    files_before = list_shuffle_files()
    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_and_retain_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = near_duplicate_components(
            docs_df, SimilarityConfig(threshold=0.99, ordered_shingles=0)
        )
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - files_before)
        < sum(map(len, texts)) / 10
    )
    assert {
        row["doc_id"]: row["component_id"] for row in collect_records(components_df)
    } == {i: i - i % 2 for i in range(80)}


@pytest.mark.parametrize(
    "operator", [near_duplicate_components, drop_near_duplicates, similar_pairs]
)
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chains = [nodes[:250], nodes[250:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (9999, leaf) for leaf in range(1000, 3000)
    ]
    expected = [
        (node, min(group))
        for group in [*chains, [*range(1000, 3000), 9999]]
        for node in sorted(group)[1:]
    ]
    assert_same_rows(
        connected_components(
            create_literal_table(spark, [*edges, (500, 500)], "a int, b int")
        ),
        expected,
    )
