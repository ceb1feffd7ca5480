"""Helpers for processing Arrow text columns in Python workers, in batches of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20
# Keep batches small because the JVM and the Python worker each hold several off-heap copies.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def set_default_batch_size(spark: SparkSession) -> None:
    """Default the session to small Arrow batches, for results the caller evaluates later. Keep any existing setting."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. A slice may exceed ``target_bytes`` by at most one text."""
    slice_ids = get_bytes_and_offsets(texts)[1][:-1] // target_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def release_free_memory() -> None:
    """Release unused Arrow pool memory, which an idle Python worker would otherwise hold through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Fragments:
    """Texts split into dictionary-encoded fragments, so that each ``distinct`` fragment is processed only once.

    ``split_mask`` indicates whether to split between each pair of adjacent bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray):
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, fragment_offsets).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self._codes = encoded.indices
        self._first_of_text = np.searchsorted(fragment_offsets, offsets)

    def listed(self, mask: pa.Array) -> pa.Array:
        """Return the list of selected fragments for each text. ``mask`` has one boolean per distinct fragment."""
        indices = np.flatnonzero(mask.take(self._codes))
        fragments = self.distinct.take(self._codes.take(indices)).cast(pa.string())
        return pa.ListArray.from_arrays(
            indices.searchsorted(self._first_of_text), fragments
        )

    def replaced(self, replacements: pa.Array) -> pa.Array:
        """Return each text with its fragments replaced. ``replacements`` has one byte string per distinct fragment."""
        data, offsets = get_bytes_and_offsets(replacements.take(self._codes))
        return to_binary_array(data, offsets[self._first_of_text])
