import pytest

import corpus_pipeline
from tablewright.llm.jaccard_join import SimilarityConfig
from tablewright.llm.tables import DOCUMENTS, LABELS
from tablewright.sources.tables import write_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_line_dedup import without_common_lines
from tests.llm.test_packing import pieces, get_sequence_lengths
from tests.support import assert_same_rows, collect_records, store, read_stored_records


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    store(
        DOCUMENTS,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        DOCUMENTS.path_in(corpus_dir),
    )
    store(
        LABELS,
        [(None, 0, 1), (0, 0, None), (10, 1, 0), (10, 1, 0), (50, None, 0)],
        LABELS.path_in(corpus_dir),
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, supplied_dir, tmp_path):
    docs_df = DOCUMENTS.load(spark, supplied_dir)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == DOCUMENTS.load(spark, supplied_dir).dtypes
        docs_df = write_table(stage(spark, docs_df, supplied_dir), f"{tmp_path}/{name}")
        results.append(sorted(collect_records(docs_df), key=lambda row: row["doc_id"]))
    high_quality, non_toxic, cleaned, deduplicated = (
        [(row["doc_id"], row["text"]) for row in rows] for rows in results[:4]
    )

    labels = read_stored_records(LABELS, supplied_dir)
    assert (
        not {label["doc_id"] for label in labels if label["quality"] == 0}
        & dict(high_quality).keys()
    )
    retained_labels = [
        label for label in labels if label["doc_id"] in dict(high_quality)
    ]
    assert sum(
        (label["doc_id"] in dict(non_toxic)) == label["toxic"]
        for label in retained_labels
    ) < 0.02 * len(retained_labels)
    assert (
        cleaned
        == [row[:2] for row in without_common_lines(non_toxic, 10) if row[1].strip()]
        != non_toxic
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[2])
    _, components = brute_force_jaccard_join(
        [text for _, text in cleaned], SimilarityConfig()
    )
    assert (
        deduplicated
        == [cleaned[index] for index, _, root in components if index == root]
        != cleaned
    )
    assert_same_rows(
        [list(row.values())[:4] for row in results[4]],
        [piece[:4] for piece in pieces(deduplicated, 2048)],
    )
    assert max(get_sequence_lengths(results[4]).values()) <= 2048


@pytest.mark.parametrize(("number", "kept"), [(0, 3), (1, 15), (2, 15), (3, 13)])
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, odd_corpus, number, kept
):
    docs_df = with_conflicting_columns(DOCUMENTS.load(spark, odd_corpus))
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, odd_corpus)
    assert (
        result_df.dtypes == docs_df.dtypes
        and len(rows := collect_records(result_df)) == kept
    )
    assert_columns_preserved(rows)


def test_packing_stage_handles_edge_cases(spark, odd_corpus):
    packed_df = corpus_pipeline.pack_into_sequences(
        spark, with_conflicting_columns(DOCUMENTS.load(spark, odd_corpus)), ""
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length"),
        [row[:4] for row in pieces(EDGE_CASE_ROWS, 2048)],
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        store(table, [], table.path_in(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
