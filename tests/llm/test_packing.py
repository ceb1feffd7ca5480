import math
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tablewright.llm.packing_plan import (
    find_best_configuration,
    pack_best_fit,
    plan_packing,
)
from tablewright.llm.recipes import PACKING_TOKENIZER
from tablewright.llm.tables import DOCUMENTS
from tablewright.session import session_settings
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import get_reference_token_ids, load_tokenizer
from tests.support import assert_same_rows, collect_records, read_stored_records


def pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    piece_rows = []
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows])
    ):
        ids = array("I", [*ids, 0])
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_rows.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := ids[start : start + capacity]),
                    chunk.tobytes(),
                )
            )
    return piece_rows


def get_sequence_lengths(rows: list[dict]) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    return lengths


def test_query_matches_reference_token_ids_and_packs_near_optimally(
    spark, supplied_dir
):
    rows = collect_records(queries.packed_sequences(spark, supplied_dir))
    expected = pieces(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_stored_records(DOCUMENTS, supplied_dir)
        ],
        2048,
    )
    assert_same_rows(
        [list(row.values())[:5] for row in rows],
        [(*fields, zlib.crc32(ids)) for *fields, ids in expected],
    )
    lengths = get_sequence_lengths(rows)
    assert (
        max(lengths.values()) <= 2048
        and len(lengths) <= math.ceil(sum(lengths.values()) / 2048) + 1
    )


def test_edge_cases_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        load_tokenizer(PACKING_TOKENIZER),
        100,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df.drop("ids")), 100)
    assert_columns_preserved(collect_records(packed_df), {"sequence_id"})
    packed_df = pack_pieces(pieces_df, 100)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, pieces(EDGE_CASE_ROWS, 100))
    assert max(map(len, sequences.values())) == 400


def test_packing_ties_and_duplicates_is_independent_of_partitioning(spark):
    df = create_literal_table(
        spark, [(i // 2, 1 + i // 2 % 7) for i in range(400)], "id int, length int"
    )
    rows = collect_records(pack_pieces(df, 10))
    assert len(rows) == 400 and sorted(get_sequence_lengths(rows)) == list(
        range(len(get_sequence_lengths(rows)))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(pack_pieces(df.repartition(5), 10), rows)


def test_null_zero_and_oversized_lengths(spark):
    df = create_literal_table(spark, [(None,), (0,), (5,)], "length int")
    assert_same_rows(
        pack_pieces(df, 5), [(None, None, None), (0, None, None), (5, 0, 0)]
    )
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(df, 4)
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), load_tokenizer(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )


def test_pricing_matches_reference_knapsack_recurrence():
    rng = np.random.default_rng(0)
    for capacity in [*range(1, 80), 300] * 3:
        prices = (
            np.arange(capacity + 1)
            * rng.random(capacity + 1)
            * (rng.random(capacity + 1) < 0.4)
        )
        best_values = [0.0]
        for size in range(1, capacity + 1):
            best_values.append(
                max(
                    prices[length] + best_values[size - length]
                    for length in range(1, size + 1)
                )
            )
        configuration = find_best_configuration(prices)
        assert sum(configuration) <= capacity and prices[
            list(configuration)
        ].sum() == pytest.approx(best_values[-1], rel=1e-5)


def test_packing_plan_covers_length_histogram_exactly():
    rng = np.random.default_rng(0)
    for capacity in range(1, 60):
        demand = rng.integers(0, 10 ** rng.integers(1, 12), capacity + 1) * (
            rng.random(capacity + 1) < 0.5
        )
        demand[0], packed_counts = 0, np.zeros(capacity + 1, np.int64)
        for configuration, count in plan_packing(demand).items():
            assert 0 < sum(configuration) <= capacity and count > 0
            np.add.at(packed_counts, list(configuration), count)
        assert (packed_counts == demand).all()


def test_linear_program_finds_optimum_missed_by_best_fit():
    demand = np.zeros(2049, np.int64)
    demand[[1030, 530, 520, 490]] = 6000, 6000, 6000, 12_000
    assert (plan_packing(demand).total(), pack_best_fit(demand, Counter()).total()) == (
        9000,
        11_000,
    )
