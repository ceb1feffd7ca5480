import random
import struct
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.piece_coding import MAX_WORD_BYTES, decode_pieces, encode_pieces
from tablewright.llm.piece_lattice import segment_words
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.recipes import PIECE_MODEL
from tablewright.llm.tables import DOCUMENTS
from tablewright.llm.tokenizer import get_tokenizer_path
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
    assert_same_rows,
    get_executed_plan,
    collect_records,
    read_stored_records,
)


def make_unigram_model() -> PieceModel:
    """Build a synthetic SentencePiece model of short pieces with random scores.

    The model format's defaults make it a unigram model that removes extra whitespace.
    """
    rng, letters = random.Random(0), "aeiostnrlm"
    stems = [
        "".join(stem) for size in (1, 2, 3) for stem in product(letters, repeat=size)
    ]
    texts = ["▁", *stems, *("▁" + stem for stem in stems)]
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [
        (text, -rng.uniform(1, 9), 1)
        for text in texts
        if len(text) == 1 or rng.random() < 0.5
    ]
    entry_format = b"\n%c%s\x15%s\x18%c"
    entries = [
        entry_format % (len(t.encode()), t.encode(), struct.pack("<f", s), piece_type)
        for t, s, piece_type in pieces
    ]
    byte_fallback = b"\x12\x03\x98\x02\x01"
    return PieceModel(
        b"".join(b"\n%c%s" % (len(entry), entry) for entry in entries) + byte_fallback
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(get_tokenizer_path(PIECE_MODEL))


def test_query_matches_sentencepiece(spark, supplied_dir, model):
    ids_by_doc = {
        doc["doc_id"]: model.processor.encode(doc["text"] or "")
        for doc in read_stored_records(DOCUMENTS, supplied_dir)
    }
    assert_same_rows(
        queries.piece_encodings(spark, supplied_dir),
        [(i, ids, len(ids), True) for i, ids in ids_by_doc.items()],
    )


def test_random_pieces_and_repeated_characters_match_sentencepiece(spark, model):
    texts = generate_random_strings(
        random.Random(0).sample(sorted(model.pieces), 20_000), 2500, 5
    )
    texts += generate_random_strings([*"aab  \n=-.0é😀𐍈▁", "<s>", "<0x41>"], 2500, 30)
    texts += [
        character * count + suffix
        for character in " =-*ax"
        for count in range(1, 70)
        for suffix in ("", "a")
    ]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model)
    expected = [
        (i, ids, model.processor.decode(ids))
        for i, ids in enumerate(model.processor.encode(texts))
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode_pieces(F.col("ids"), model)), expected
    )


@pytest.mark.parametrize(
    "budget", [2**30, 200, 0], ids=["all words broadcast", "some", "none"]
)
def test_edge_cases_round_trip(spark, model, budget):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (60, "я" * 3000)])
    )
    rows = collect_records(
        encode_pieces(docs_df, model, budget).withColumn(
            "decoded", decode_pieces(F.col("ids"), model)
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row["decoded"] == (text := row["text"] or "")
        if max(map(len, text.encode().split()), default=0) < MAX_WORD_BYTES:
            assert row["ids"] == model.processor.encode(text)
    assert_columns_preserved(rows, {"ids"})


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, model, rows):
    assert_same_rows(
        encode_pieces(documents(spark, rows), model), [(*row, []) for row in rows]
    )


def test_unigram_model_with_normalizer_matches_sentencepiece(spark):
    unigram = make_unigram_model()
    texts = [prose(seed, 30) + "  the   𐍈 end " for seed in range(50)]
    assert not unigram.is_bpe and unigram.rewrites_text
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), unigram)
    # Compare sorted IDs: reordered pieces such as "aa a" and "a aa" tie, and rounding breaks the tie in SentencePiece.
    processor = unigram.processor
    expected = [
        (i, sorted(ids), processor.decode(ids))
        for i, ids in enumerate(processor.encode(texts))
    ]
    assert_same_rows(
        encoded_df.select(
            "doc_id", F.sort_array("ids"), decode_pieces(F.col("ids"), unigram)
        ),
        expected,
    )


def test_decode_handles_edge_case_ids(spark, model):
    word_ids = model.processor.encode("word")
    cases = [
        (None, None),
        ([], ""),
        ([1, *word_ids, None, -1, 10**6, 2], "word"),
        ([model.byte_ids[0xFF]], "\ufffd"),
    ]
    df = create_literal_table(spark, cases, "ids array<int>, text string")
    assert_same_rows(df.select("ids", decode_pieces(F.col("ids"), model)), cases)


def test_lattice_segmentation_adds_no_shuffle_or_python_udfs(spark, model):
    plan = get_executed_plan(
        segment_words(
            spark.range(99).selectExpr("hex(id) AS word").repartition(2, "word"), model
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )
