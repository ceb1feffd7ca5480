"""Lemmatization, vocabulary fitting and token id encoding. Text transformations keep one row per text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tablewright.operators.joins import fits_broadcast
from tablewright.operators.ordering import rank_top_k
from tablewright.workspace import checkpoint

PADDING_ID = 0
_TEXTS_PER_BLOCK = 2**14


def split_tokens(text_col: str) -> Column:
    """Split a text column on spaces, dropping empty tokens."""
    return F.array_remove(F.split(text_col, " "), "")


def translate_tokens(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Replace a text column by mapping its tokens through a ``(token, translation)`` lookup table.

    For string translations, ``translated`` is a string and unknown tokens are left unchanged;
    otherwise it is an array and unknown tokens are omitted. Tokens with a null translation are dropped.
    ``kept_tokens`` and ``dropped_tokens`` hold the counts per row.

    A small dictionary is broadcast to avoid shuffling the texts. With a larger one, each block
    of texts is cogrouped with only the entries for its own distinct tokens.
    """
    other_cols = [name for name in df.columns if name != text_col]
    is_text = dictionary.schema["translation"].dataType == StringType()
    if fits_broadcast(dictionary):
        return df.select(
            *other_cols, _lookup_tokens(text_col, dictionary, is_text).alias("_result")
        ).select(*other_cols, "_result.*")

    def translate_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        result = _translate_batch(block[text_col].combine_chunks(), entries, is_text)
        return pa.table(
            [*block.select(other_cols).columns, *result.flatten()],
            [*other_cols, *result.type.names],
        )

    blocks = checkpoint(
        df.withColumn(
            "_block", F.expr(f"monotonically_increasing_id() div {_TEXTS_PER_BLOCK}")
        )
    )
    block_tokens = blocks.select(
        F.col("_block").alias("_user"),
        F.explode_outer(split_tokens(text_col)).alias("token"),
    ).distinct()
    output_fields = [
        *df.drop(text_col).schema,
        *StructType.fromDDL(_result_schema(dictionary, is_text)),
    ]
    cogrouped = blocks.groupBy("_block").cogroup(
        block_tokens.join(dictionary, "token").groupBy("_user")
    )
    return cogrouped.applyInArrow(translate_block, StructType(output_fields))


def lemmatize(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Replace a text column by ``lemma_text``, without stop words, and count ``kept_tokens`` and ``dropped_tokens``.

    ``lexicon`` has ``word``, ``lemma`` and ``is_stop`` columns. Tokens missing from it are left unchanged. A
    token is dropped if it or its lemma is a stop word.
    """
    stop_words = lexicon.filter("is_stop").selectExpr(
        "word AS lemma", "true AS lemma_is_stop"
    )
    dictionary = lexicon.join(stop_words, "lemma", "left").selectExpr(
        "word AS token", "if(is_stop OR lemma_is_stop, NULL, lemma) AS translation"
    )
    return translate_tokens(df, text_col, dictionary).withColumnRenamed(
        "translated", "lemma_text"
    )


def fit_vocabulary(df: DataFrame, key: str, text_col: str, size: int) -> DataFrame:
    """Assign 1-based word ids by descending frequency, then first occurrence. ``size`` includes the padding id."""
    # Packing (key, position) into one number instead of a struct lets Spark use hash rather than sort aggregation.
    text_offset = F.expr(f"CAST({key} AS decimal(19, 0)) * {2**31}BD AS _start")
    word_counts = (
        df.select(text_offset, text_col)
        .select(
            "_start",
            F.posexplode_outer(split_tokens(text_col)).alias("_position", "word"),
        )
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("min(_start + _position) AS _first"),
        )
    )
    ranked = rank_top_k(
        word_counts, [F.desc("occurrences"), "_first"], size - 1, "word_id"
    )
    return ranked.select("word_id", "word", "occurrences")


def encode(df: DataFrame, text_col: str, vocabulary: DataFrame) -> DataFrame:
    """Replace a text column by an array of word ``ids``, dropping out-of-vocabulary words."""
    dictionary = vocabulary.selectExpr("word AS token", "word_id AS translation")
    encoded = translate_tokens(df, text_col, dictionary)
    return encoded.withColumnRenamed("translated", "ids").drop(
        "kept_tokens", "dropped_tokens"
    )


def padded(ids_col: str, length: int) -> Column:
    """Right-pad a sequence to ``length``. Longer sequences are not truncated."""
    return F.concat(
        ids_col, F.array_repeat(F.lit(PADDING_ID), length - F.size(ids_col))
    )


def _lookup_tokens(text_col: str, dictionary: DataFrame, is_text: bool) -> Column:
    """Translate tokens with a batched Arrow hash lookup, because Spark scans map literals linearly."""
    broadcast_dictionary = dictionary.sparkSession.sparkContext.broadcast(
        dictionary.toArrow()
    )

    @F.arrow_udf(_result_schema(dictionary, is_text))
    def translate(texts: pa.Array) -> pa.Array:
        return _translate_batch(texts, broadcast_dictionary.value, is_text)

    return translate(text_col)


def _result_schema(dictionary: DataFrame, is_text: bool) -> str:
    result_type = (
        "string" if is_text else f"array<{dict(dictionary.dtypes)['translation']}>"
    )
    return f"translated {result_type}, kept_tokens int, dropped_tokens int"


def _translate_batch(
    texts: pa.Array, dictionary: pa.Table, is_text: bool
) -> pa.StructArray:
    token_lists = pc.split_pattern(texts, " ")
    is_token = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_token)
    row_indices = pc.list_parent_indices(token_lists).filter(is_token)
    entry_indices = pc.index_in(tokens, dictionary["token"].combine_chunks())
    values = dictionary["translation"].combine_chunks().take(entry_indices)
    if is_text:
        values = pc.if_else(entry_indices.is_null(), tokens, values)
    total_counts = np.bincount(row_indices, minlength=len(texts)).astype(np.int32)
    kept_counts = np.bincount(
        row_indices.filter(values.is_valid()), minlength=len(texts)
    ).astype(np.int32)
    value_lists = pa.ListArray.from_arrays(
        np.append(0, kept_counts.cumsum()).astype(np.int32), values.drop_null()
    )
    columns = [
        pc.binary_join(value_lists, " ") if is_text else value_lists,
        kept_counts,
        total_counts - kept_counts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["translated", "kept_tokens", "dropped_tokens"]
    )
