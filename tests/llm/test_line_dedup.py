from collections import Counter

import numpy as np
import pytest

from tablewright.llm import queries, sql
from tablewright.llm.batches import SMALL_BATCH_CONF
from tablewright.llm.line_dedup import build_line_index, drop_common_lines
from tablewright.llm.perfect_hash import CountTable, build_count_table
from tablewright.llm.tables import DOCUMENTS
from tablewright.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_random_strings,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_records,
)

PARAMETRIZE_PROBE_OPTIONS = pytest.mark.parametrize(
    "probing", [{}, {"max_broadcast_bytes": -1, "probes_per_task": 100}], ids=str
)


def without_common_lines(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequency = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    filtered_lines = [
        [line for line in lines if doc_frequency[normalize_line(line)] < min_documents]
        for _, lines in doc_lines
    ]
    return [
        (i, "\n".join(retained), len(lines), len(lines) - len(retained))
        for (i, lines), retained in zip(doc_lines, filtered_lines)
    ]


def test_query_matches_sql(spark, supplied_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, supplied_dir),
        connect_duckdb(supplied_dir),
        sql.DEDUPLICATED_LINES,
    )


@PARAMETRIZE_PROBE_OPTIONS
def test_edge_cases_match_brute_force(spark, probing):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_random_strings([*"aAbÉé \t\r\n\n\u00a0"], 400, 16), 100),
        (99, "own\n" * 20),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    index = build_line_index(docs_df, keys_per_shard=500)
    actual = collect_records(drop_common_lines(docs_df, 2, index, **probing))
    assert index.shard_count > 3
    columns = ("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(
        [[row[name] for name in columns] for row in actual],
        without_common_lines(rows, 2),
    )
    assert_columns_preserved(actual, {"n_lines"})


@PARAMETRIZE_PROBE_OPTIONS
def test_drops_lines_using_index_from_another_corpus(spark, probing):
    index = build_line_index(
        documents(spark, [(i, "ten" + "\nnine" * (i > 0)) for i in range(10)]),
        keys_per_shard=1,
    )
    cleaned_df = drop_common_lines(
        documents(spark, [(1, "nine\n TEN\nnew\nnewer\nnewest")]),
        index=index,
        **probing,
    )
    assert_same_rows(cleaned_df, [(1, "nine\nnew\nnewer\nnewest", 5, 1)])


@PARAMETRIZE_PROBE_OPTIONS
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows, probing):
    assert_same_rows(
        drop_common_lines(documents(spark, rows), **probing),
        without_common_lines(rows, 10),
    )


def test_documents_are_neither_shuffled_nor_joined(spark, supplied_dir):
    plan = get_executed_plan(
        drop_common_lines(DOCUMENTS.load(spark, supplied_dir)).filter("n_dropped < 3")
    )
    assert "Exchange" not in plan and "Join" not in plan and plan.count("probe(") == 1


def test_probe_uses_small_batches_unless_session_overrides_limit(spark):
    ((conf_key, small_batch_limit),) = SMALL_BATCH_CONF.items()
    with session_settings(spark, {conf_key: "12345678"}):
        drop_common_lines(documents(spark, [(1, "line")]))
        assert spark.conf.get(conf_key) == "12345678"
        spark.conf.unset(conf_key)
        drop_common_lines(documents(spark, [(1, "line")]))
        assert spark.conf.get(conf_key) == small_batch_limit


@pytest.mark.parametrize("size", [1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect_and_counts_are_exact(size):
    rng = np.random.default_rng(size)
    keys, unknown_keys = rng.integers(0, 2**64, (2, size, 2), np.uint64)
    counts = rng.integers(1, 2 * size + 1, size)
    fields = build_count_table(keys, counts)
    table = CountTable(**fields)
    assert sorted(table.slots(keys)) == list(range(size))
    assert (table.counts(keys) == counts).all() and not table.counts(unknown_keys).any()
    assert 8 * len(fields["bits"]) <= 3.5 * size + 512
