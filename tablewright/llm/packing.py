"""Pack tokenized documents into training sequences without splitting documents that fit in one sequence.

Only the length histogram is collected to the driver. The packing plan built from it numbers the slots for each
length, and each piece is assigned the slot matching its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.llm.batches import (
    SMALL_BATCH_CONF,
    to_binary_array,
    get_bytes_and_offsets,
    release_free_memory,
    iter_slices,
)
from tablewright.llm.columns import nest_columns, text_or_empty, unnest_columns
from tablewright.llm.packing_plan import Configuration, plan_packing
from tablewright.llm.tokenizer import TokenizerFile
from tablewright.operators.ordering import with_preceding_count
from tablewright.operators.partitions import get_num_blocks
from tablewright.session import session_settings
from tablewright.sources.tables import create_literal_table
from tablewright.workspace import checkpoint

_PLACEMENT_SCHEMA = "place_length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split results longer than ``capacity`` into pieces of that size.

    Each row has the document id, zero-based ``piece`` index, ``start`` offset in the document, ``length``, and token
    ``ids`` as little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``. Rows with
    null ids and duplicate rows are tokenized normally. Empty input produces empty output, and other columns are ignored.
    """
    get_encoder = tokenizer.for_tasks(docs.sparkSession)

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        data, byte_offsets = get_bytes_and_offsets(get_encoder().encode(texts))
        token_ids = np.insert(data.view("<u4"), byte_offsets[1:] // 4, end_id)
        token_counts = np.diff(byte_offsets) // 4 + 1
        piece_counts = -(-token_counts // capacity)
        text_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = (
            np.arange(len(text_indices))
            - (piece_counts.cumsum() - piece_counts)[text_indices]
        )
        lengths = np.minimum(
            token_counts[text_indices] - piece_indices * capacity, capacity
        )
        token_bytes = to_binary_array(
            token_ids, 4 * np.append(0, lengths.cumsum())
        ).cast(pa.binary())
        columns = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": token_bytes,
        }
        return pa.record_batch({"id": doc_ids.take(text_indices), **columns})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"]):
                yield tokenize_and_split(batch["id"][row_offset:], texts)
                row_offset += len(texts)
        release_free_memory()

    texts = docs.select(
        F.col(quoted(id_column)).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = f"id {dict(texts.dtypes)['id']}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are numbered from 0 and have no gaps.

    Pieces of equal length are ranked by row hash, so the result does not depend on partitioning. Duplicate rows each
    get their own slot. Pieces with a null or non-positive length are left unassigned and get nulls; a piece longer
    than ``capacity`` raises ``ValueError``. Empty input produces empty output. All other columns are shuffled once and
    preserved, unless an output column has the same name.
    """
    rows = nest_columns(pieces, size=F.col(quoted(length_column)).cast("bigint"))
    with session_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        rows = checkpoint(rows.withColumn("draw", F.xxhash64(F.to_json("row"))))
    size, rank = F.col("size"), F.col("rank")

    length_counts = np.zeros(capacity + 2, np.int64)
    for length, count in (
        rows.filter(size > 0)
        .groupBy(F.least(size, F.lit(capacity + 1)))
        .count()
        .collect()
    ):
        length_counts[length] = count
    if length_counts[-1]:
        raise ValueError(
            f"{length_counts[-1]} pieces are longer than the capacity of {capacity}."
        )
    placements = create_literal_table(
        pieces.sparkSession,
        _iter_placements(plan_packing(length_counts[:-1])),
        _PLACEMENT_SCHEMA,
    )

    block = F.shiftright("draw", 64 - get_num_blocks(rows).bit_length())
    ranked = with_preceding_count(rows, ["size"], block, ["draw"], "rank")
    join_condition = (
        (size == F.col("place_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return unnest_columns(
        ranked.join(F.broadcast(placements), join_condition, "left"),
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * size"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with the start ``offsets`` of its pieces."""
    parts = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    parts = parts.agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
    )
    return parts.select(
        "sequence_id", F.col("parts.offset").alias("offsets"), token_ids.alias("ids")
    )


def _iter_placements(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_PLACEMENT_SCHEMA`` row per distinct length in each configuration.

    The upper bound on the row count depends only on the capacity.
    """
    first_sequence, next_rank = 0, Counter()
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * slots_per_sequence
            yield length, first_rank, next_rank[
                length
            ], slots_per_sequence, first_sequence, offset
            offset += length * slots_per_sequence
        first_sequence += num_sequences
