import re
import struct
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.order_minhash import OrderMinHash, with_fingerprints
from tablewright.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_random_strings,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_records


def spark_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def fingerprint(text: str | None) -> str:
    """Compute the reference fingerprint by sorting all occurrence-indexed k-mers under each of the 32 permutations."""
    words = (text or "").encode().split()
    occurrences = Counter()
    indexed_kmers = []
    for pos in range(len(words)):
        kmer = struct.pack("<Q", spark_hash(*words[pos : pos + 5]))
        indexed_kmers.append(
            (spark_hash(kmer, struct.pack("<i", occurrences[kmer])) >> 31, pos, kmer)
        )
        occurrences[kmer] += 1
    signature = ""
    for permutation in range(32):
        smallest = (
            sorted(
                indexed_kmers,
                key=lambda entry: (entry[0] + 2**32 - permutation * 2**28) % 2**33,
            )
            * 2
        )[:2]
        signature += f"{spark_hash(*[kmer for _, _, kmer in sorted(smallest, key=lambda entry: entry[1])]) >> 32:08x}"
    return signature


def likeness(spark, sketch: OrderMinHash, pairs: list[tuple[str, str]]) -> list[float]:
    pairs_df = create_literal_table(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *[sketch.fingerprint(F.col(name)).alias(name) for name in "ab"]
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            sketch.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_edge_cases_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(generate_random_strings(["a ", "b "], 100, 60), 100),
    ]
    actual = collect_records(
        with_fingerprints(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [(row["doc_id"], row["fingerprint"]) for row in actual],
        [(i, fingerprint(t)) for i, t in rows],
    )
    assert_columns_preserved(actual, {"fingerprint"})
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_similarity_decreases_with_more_edits(spark):
    def replace_every_nth_word(text: str, step: int) -> str:
        return " ".join(
            "edit" if pos % step == step - 1 else word
            for pos, word in enumerate(text.split())
        )

    pairs = [
        (prose(seed, 600), replace_every_nth_word(prose(seed, 600), step))
        for step in (999, 200, 50, 15, 1)
        for seed in range(8)
    ]
    means = np.reshape(likeness(spark, OrderMinHash(), pairs), (5, 8)).mean(axis=1)
    assert means[0] == 1 and means[-1] == 0 and (np.diff(means) < 0).all()


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets(spark):
    words = [f"w{i}" for i in range(400)]
    variants = [words[::-1], words[200:] + words[:200], words * 4]
    reversed_score, swapped_score, repeated_score = likeness(
        spark, OrderMinHash(k=1), [(" ".join(words), " ".join(v)) for v in variants]
    )
    assert reversed_score == 0 and 0.25 < swapped_score < 0.75 and repeated_score < 0.25


def test_character_kmers_handle_text_without_spaces(spark):
    text = "".join(prose(0, 200).split())
    assert (
        likeness(spark, OrderMinHash(unit="character"), [(text, text + "😀")])[0] > 0.8
    )


def test_query_uses_no_python_udfs(spark, supplied_dir):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(queries.document_fingerprints(spark, supplied_dir)),
    )
