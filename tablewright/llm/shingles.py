"""Word shingles as 64-bit hashes, and corpus frequencies for ordering common shingles last."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import release_free_memory, iter_slices
from tablewright.llm.budget import compute_frequency_cutoff
from tablewright.llm.perfect_hash import mix64
from tablewright.workspace import checkpoint_and_release

_SHINGLES_PER_WINDOW = 2_500_000
# Shingling needs about 30 bytes of working memory per byte of text.
_BYTES_PER_BATCH = 2**19


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none.
    """
    for chunk in iter_slices(texts, _BYTES_PER_BATCH):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = (
            tokens.flatten().cast(pa.large_binary()).dictionary_encode().filter(is_word)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )

        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.zeros(len(words) + width * len(chunk), np.uint64)
        padded[np.arange(len(words)) + width * text_indices] = hashes[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = mix64(shingles + padded[offset : offset + len(shingles)])

        start = 0
        for n_words in np.bincount(text_indices, minlength=len(chunk)).tolist():
            text_shingles = np.sort(
                shingles[
                    start : start + max(n_words - width + 1, min(n_words, 1))
                ].view(np.int64)
            )
            yield np.concatenate(
                [
                    text_shingles[:1],
                    text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                ]
            )
            start += n_words + width
    release_free_memory()


def find_common_shingles(
    texts: DataFrame, width: int, max_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_shingles`` of the most frequent shingles, sorted by hash, and their approximate counts.

    The whole ``text`` column is scanned, but only shingles that repeat within a window of a few million are
    aggregated. This drops the long tail of unique shingles without missing any highly frequent one.
    """

    def count_duplicates(window: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(window)
        shingles.sort()
        duplicates, repeat_counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch({"shingle": duplicates, "uses": repeat_counts + 1})

    def count_duplicates_per_window(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window = []
        for batch in batches:
            window.append(
                np.concatenate(list(iter_shingle_sets(batch["text"].unique(), width)))
            )
            if sum(map(len, window)) >= _SHINGLES_PER_WINDOW:
                yield count_duplicates(window)
                window = []
        if window:
            yield count_duplicates(window)

    window_counts = texts.mapInArrow(
        count_duplicates_per_window, "shingle bigint, uses bigint"
    )
    counts = checkpoint_and_release(
        window_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    top = (
        counts.filter(F.col("uses") > compute_frequency_cutoff(counts, max_shingles))
        .toArrow()
        .sort_by("shingle")
    )
    return top["shingle"].to_numpy(), top["uses"].to_numpy()
