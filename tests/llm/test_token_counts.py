import json
from array import array

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.recipes import COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL
from tablewright.llm.tables import DOCUMENTS
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.tokenizer import Encoder, TokenizerFile, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_random_strings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, read_stored_records

EDGE_CASE_FRAGMENTS = [
    *"aZé1.,'!  \n\n\t\r\x0b\x00\x1c\x85\u00a0\u2003\u3000\u0301Σ😀中«"
]
EDGE_CASE_FRAGMENTS += ["'s", "'LL", "<|endoftext|>", "word"]


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def load_tokenizer(name: str = COUNTING_TOKENIZER) -> TokenizerFile:
    return TokenizerFile.read(get_tokenizer_path(name))


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL])
@pytest.mark.parametrize("more", [[], [" tofu"]], ids=["plain", "with the marker word"])
def test_word_cache_does_not_change_token_ids(name, more):
    texts = generate_random_strings(EDGE_CASE_FRAGMENTS + more, 10_000)
    encoder = Encoder(load_tokenizer(name).library, load_tokenizer(name).content)
    expected = [
        array("I", ids).tobytes() for ids in get_reference_token_ids(name, texts)
    ]
    assert encoder.word_by_word == name.endswith(".json")
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts[:300]
    ] == expected[:300]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_unrecognized_tokenizer_config_disables_per_word_encoding():
    config = json.loads(load_tokenizer().content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not Encoder("tokenizers", json.dumps(config).encode()).word_by_word


def test_query_matches_reference_tokenizer(spark, supplied_dir):
    docs = read_stored_records(DOCUMENTS, supplied_dir)
    token_counts = map(
        len, get_reference_token_ids(COUNTING_TOKENIZER, [doc["text"] for doc in docs])
    )
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), n, n > 512)
        for doc, n in zip(docs, token_counts)
    ]
    assert_same_rows(queries.document_token_counts(spark, supplied_dir), expected)


def test_counts_tokens_for_edge_case_rows(spark, tmp_path):
    rows = collect_records(
        count_tokens(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            load_tokenizer(),
            str(tmp_path),
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(
        doc_ids, map(len, get_reference_token_ids(COUNTING_TOKENIZER, texts))
    )
    assert_same_rows([(row["doc_id"], row["n_tokens"]) for row in rows], expected)
    assert_columns_preserved(rows, {"n_tokens"})
    assert (
        count_tokens(
            documents(spark, []).select("text"), load_tokenizer(), f"{tmp_path}/other"
        ).count()
        == 0
    )


def test_cache_appends_only_distinct_misses_and_isolates_tokenizer_versions(
    spark, tmp_path
):
    def count_with_cache(texts, name=COUNTING_TOKENIZER, **options):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)),
            load_tokenizer(name),
            str(tmp_path),
            **options,
        )
        cache_size = (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(tmp_path))
            .count()
        )
        return [row.cached for row in sorted(counts_df.collect())], cache_size

    assert count_with_cache(["a b", "a b", None, ""]) == ([False] * 4, 2)
    assert count_with_cache(["a b", "A B", "A B"]) == ([True, False, False], 3)
    assert count_with_cache(["a b", "A B"], PACKING_TOKENIZER, normalize=F.lower) == (
        [False, False],
        4,
    )
    assert count_with_cache(["A b"], PACKING_TOKENIZER, normalize=F.lower) == (
        [True],
        4,
    )
