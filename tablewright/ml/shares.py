"""Vectorized computation of normalized term frequencies for padded token sequences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.tokens import PADDING_ID


def strip_padding(token_ids_col: str) -> Column:
    """Return a struct of a sequence's ``words`` and padded ``length``, so padding is neither stored nor shuffled."""
    return F.struct(
        F.array_remove(token_ids_col, PADDING_ID).alias("words"),
        F.array_size(token_ids_col).alias("length"),
    )


def id_shares(
    sequences: pa.StructArray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's distinct token count, then the token ids and their term frequencies in row-major order.

    Takes the output of ``strip_padding``. Padding counts like any other token; nulls and out-of-vocabulary ids are
    ignored.
    """
    words = sequences.field("words")
    lengths = words.value_lengths().to_numpy()
    ids = words.flatten().fill_null(-1).to_numpy()
    padding_counts = sequences.field("length").to_numpy() - lengths
    row_offsets = np.arange(len(sequences)) * vocabulary_size
    flat_indices = (row_offsets.repeat(lengths) + ids)[
        (ids >= 0) & (ids < vocabulary_size)
    ]
    flat_indices, counts = np.unique(
        np.concatenate([flat_indices, row_offsets[padding_counts > 0] + PADDING_ID]),
        return_counts=True,
    )
    rows, ids = np.divmod(flat_indices, vocabulary_size)
    counts = np.where(ids == PADDING_ID, padding_counts[rows], counts)
    return (
        np.bincount(rows, minlength=len(sequences)),
        ids,
        counts / np.bincount(rows, counts)[rows],
    )


def root_mean_square_shares(
    examples: DataFrame, sequence_col: str, vocabulary_size: int
) -> tuple[np.ndarray, int]:
    """Return each token's root mean square term frequency over a ``strip_padding`` column, and the row count."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sum_squares = np.zeros(vocabulary_size)
        num_rows = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            _, ids, frequencies = id_shares(batch[sequence_col], vocabulary_size)
            sum_squares += np.bincount(ids, frequencies**2, vocabulary_size)
            num_rows += len(batch)
        yield pa.record_batch(
            {"id": np.arange(vocabulary_size), "squares": sum_squares, "rows": num_rows}
        )

    partial_sums = examples.select(sequence_col).mapInArrow(
        aggregate_partition, "id bigint, squares double, rows bigint"
    )
    mean_squares, num_rows = np.zeros(vocabulary_size), 0
    for token_id, sum_squares, num_rows in (
        partial_sums.groupBy("id").sum("squares", "rows").collect()
    ):
        mean_squares[token_id] = sum_squares / max(num_rows, 1)
    return np.sqrt(mean_squares), num_rows
