"""SentencePiece encoding and decoding for DataFrames.

Texts are split into words at boundaries that no piece can span. Each distinct word in the corpus is segmented once
by ``piece_lattice``, and the words' ids are concatenated in the partitions that hold the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablewright.functions.expressions import nested_literal
from tablewright.llm.batches import (
    Fragments,
    to_binary_array,
    get_bytes_and_offsets,
    iter_slices,
)
from tablewright.llm.budget import compute_frequency_cutoff
from tablewright.llm.columns import nest_columns, text_or_empty, unnest_columns
from tablewright.llm.piece_lattice import segment_words
from tablewright.llm.piece_model import SPACE_MARKER, PieceModel
from tablewright.operators.joins import salted_join
from tablewright.workspace import checkpoint

MAX_WORD_BYTES = 960

_WORDS_PER_TASK = 25_000
_SLICE_BYTES = 4 * 2**20
_SPARK_HASH_SEED = 42


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    max_broadcast_bytes: int = 192 * 2**20,
    text_column: str = "text",
) -> DataFrame:
    """Add the piece ``ids`` of each text, without truncation or BOS/EOS ids.

    The ids match the SentencePiece library's, with two exceptions that still decode to the same text. A span longer
    than ``MAX_WORD_BYTES`` with no safe boundary is split anyway, since the Viterbi pass is quadratic in word length;
    and in a model without byte fallback, consecutive unknown characters each get their own unknown id.

    The ids of the most frequent words are broadcast, up to ``max_broadcast_bytes``. Any remaining words are joined
    to their documents, which shuffles the texts once; the join is skipped if every word fits in the broadcast.

    Null and empty texts yield no ids. Duplicate rows are preserved, and empty input yields empty output. Other input
    columns are preserved, including nulls, except one named ``ids``.
    """
    pre_tokenizer = _PreTokenizer(model)
    nested = nest_columns(docs, text=pre_tokenizer.prepare(text_or_empty(text_column)))
    lexicon = checkpoint(
        segment_words(_count_distinct_words(nested, pre_tokenizer), model)
    )
    frequency_cutoff = compute_frequency_cutoff(
        lexicon, max_broadcast_bytes, size=12 + 4 * F.size("ids")
    )
    common_lexicon = _broadcast_lexicon(
        lexicon.filter(F.col("uses") > frequency_cutoff)
    )

    @F.arrow_udf("array<string>")
    def find_rare_words(texts: pa.Array) -> pa.Array:
        missing = [
            words.listed(
                _lookup_piece_ids(words.distinct, *common_lexicon.value).is_null()
            )
            for words in pre_tokenizer.cut(texts)
        ]
        return pa.concat_arrays(missing)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
        rare_lexicon = _build_lexicon_arrays(*rare_entries.flatten().flatten())
        encoded = []
        for words in pre_tokenizer.cut(texts):
            ids = _lookup_piece_ids(words.distinct, *common_lexicon.value)
            ids = (
                pc.coalesce(ids, _lookup_piece_ids(words.distinct, *rare_lexicon))
                if ids.null_count
                else ids
            )
            data, offsets = get_bytes_and_offsets(words.replaced(ids))
            encoded.append(pa.ListArray.from_arrays(offsets // 4, data.view(np.int32)))
        return pa.concat_arrays(encoded)

    entries = F.collect_list(F.struct(F.xxhash64("word").alias("key"), "ids")).alias(
        "rare"
    )
    if frequency_cutoff:
        nested = nested.withColumn("digest", F.unhex(F.sha2("text", 256)))
        rare_words = nested.select(
            "digest", F.explode(F.array_distinct(find_rare_words("text"))).alias("word")
        ).distinct()
        nested = salted_join(
            nested,
            rare_words.join(lexicon, "word").groupBy("digest").agg(entries),
            "digest",
            "left",
        )
    else:
        nested = nested.withColumn(
            "rare", F.array().cast("array<struct<key: bigint, ids: array<int>>>")
        )
    return unnest_columns(nested, ids=encode_texts("text", "rare"))


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Return a Spark expression that decodes piece ids to text.

    Null input yields null. Control ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. As in the library, a space marker (U+2581) in the original text decodes to a space.
    """
    hex_pieces = nested_literal(
        [piece_bytes.hex() for piece_bytes in model.spellings()], "array<string>"
    )
    text_bytes = F.unhex(
        F.array_join(F.transform(ids, lambda piece_id: F.get(hex_pieces, piece_id)), "")
    )
    text = F.make_valid_utf8(text_bytes.cast("string"))
    return F.regexp_replace(text, r"\A ", "") if model.adds_space else text


class _PreTokenizer:
    """Normalizes texts and splits them into words. Holds no piece table, to keep serialization cheap."""

    def __init__(self, model: PieceModel):
        self._separable = model.separable_bytes().ravel()
        self._adds_space = model.adds_space
        self._normalizing_model = model.content if model.rewrites_text else None

    def prepare(self, text: Column) -> Column:
        """Apply the normalization steps that can run as Spark expressions."""
        text = F.make_valid_utf8(text)
        if self._adds_space and not self._normalizing_model:
            return F.concat(F.when(text != "", " ").otherwise(""), text)
        return text

    def cut(self, texts: pa.Array) -> Iterator[Fragments]:
        """Split prepared texts into words, yielding one slice of texts at a time."""
        if self._normalizing_model:
            texts = pa.array(
                SentencePieceProcessor(model_proto=self._normalizing_model).normalize(
                    texts.to_pylist()
                )
            )
        for text_slice in iter_slices(texts, _SLICE_BYTES):
            data, offsets = get_bytes_and_offsets(
                pc.replace_substring(text_slice, SPACE_MARKER, " ")
            )
            split_mask = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
            split_mask[offsets[(offsets > 0) & (offsets < len(data))] - 1] = True
            starts = np.concatenate([[0], np.flatnonzero(split_mask) + 1, [len(data)]])
            for word_idx in np.flatnonzero(np.diff(starts) > MAX_WORD_BYTES):
                for pos in range(
                    starts[word_idx] + MAX_WORD_BYTES,
                    starts[word_idx + 1],
                    MAX_WORD_BYTES,
                ):
                    while data[pos] & 0xC0 == 0x80:
                        pos -= 1
                    split_mask[pos - 1] = True
            yield Fragments(data, offsets, split_mask)


def _count_distinct_words(df: DataFrame, pre_tokenizer: _PreTokenizer) -> DataFrame:
    """Count the slices containing each ``word`` as ``uses``, partitioned so each task's lattices fit in memory."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.chunked_array(
                [words.distinct for words in pre_tokenizer.cut(batch["text"])]
            ).value_counts()
            yield pa.record_batch(
                {
                    "word": counts.field("values").cast(pa.string()),
                    "uses": counts.field("counts"),
                }
            )

    partial_counts = df.select("text").mapInArrow(
        count_batch_words, "word string, uses bigint"
    )
    words = checkpoint(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return words.repartition(max(words.count() // _WORDS_PER_TASK, parallelism), "word")


def _broadcast_lexicon(lexicon: DataFrame) -> Broadcast:
    keys, ids = lexicon.select(F.xxhash64("word"), "ids").toArrow().columns
    return lexicon.sparkSession.sparkContext.broadcast(
        _build_lexicon_arrays(keys.combine_chunks(), ids.combine_chunks())
    )


def _build_lexicon_arrays(keys: pa.Array, ids: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted 64-bit word hashes and their piece ids, downcast to the smallest type that fits."""
    order = np.argsort(keys.to_numpy())
    id_type = pa.from_numpy_dtype(
        np.min_scalar_type(pc.max(ids.flatten()).as_py() or 0)
    )
    return keys.to_numpy()[order], ids.cast(pa.list_(id_type)).take(order)


def _lookup_piece_ids(words: pa.Array, keys: np.ndarray, ids: pa.Array) -> pa.Array:
    """Return each word's ids packed as int32 in one binary value, or null if the word is not in the lexicon."""
    hashes = (
        xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED)
        for word in words.to_numpy(zero_copy_only=False)
    )
    lookup_keys = np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
    if not len(keys):
        return pa.nulls(len(words), pa.large_binary())
    order = np.argsort(lookup_keys)
    indices = np.empty(len(words), np.int64)
    indices[order] = keys.searchsorted(lookup_keys[order]) % len(keys)
    candidates = ids.take(indices)
    packed = to_binary_array(
        candidates.flatten().to_numpy().astype(np.int32),
        4 * candidates.offsets.to_numpy().astype(np.int64),
    )
    return pc.if_else(keys[indices] == lookup_keys, packed, None)
