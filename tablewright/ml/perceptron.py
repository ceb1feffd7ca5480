"""Forward and backward passes of a sigmoid perceptron, run by each task on a block of examples.

Weights are laid out as in MLlib, whose own perceptron multiplies sparse inputs densely and without native BLAS.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

BLOCK_ROWS = 1024

Layers = list[tuple[np.ndarray, np.ndarray]]
SparseRows = tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def unpack_layers(weights: np.ndarray, layer_sizes: Sequence[int]) -> Layers:
    """Return each layer's weight matrix and bias as views of the flat weights."""
    ends = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes)]
    )
    parts = [
        part.reshape(-1, fan_out)
        for part, fan_out in zip(np.split(weights, ends[:-1]), layer_sizes[1:])
    ]
    return [(part[:-1], part[-1]) for part in parts]


def build_sparse_rows(
    counts: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Build a sparse matrix from row-major entries. Rows with similar entry counts share a zero-padded bucket."""
    offsets = counts.cumsum() - counts
    widths = 2 ** np.frexp(counts - 1)[1] * (counts > 0)
    buckets = []
    columns = columns.astype(np.min_scalar_type(columns.max(initial=0)))
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        positions = np.arange(width)
        is_entry = positions < counts[rows, None]
        entry_indices = offsets[rows, None] + positions * is_entry
        buckets.append(
            (
                rows.astype(np.int32),
                columns[entry_indices],
                values[entry_indices] * is_entry,
            )
        )
    return len(counts), buckets


class Perceptron:
    """A sigmoid network, evaluated in the given ``dtype`` as the equivalent tanh network.

    A sigmoid is ``(1 + tanh(x / 2)) / 2``. With the scaling and the offset folded into the weights, an activation takes
    one pass over a layer's outputs instead of four. Output buffers are reused across blocks.
    """

    def __init__(self, layers: Layers, dtype: type = np.float64):
        (matrix, bias), *rest = layers
        tanh_layers = [
            (matrix / 2, bias / 2),
            *[(matrix / 4, bias / 2 + matrix.sum(axis=0) / 4) for matrix, bias in rest],
        ]
        self._layers = [
            (matrix.astype(dtype), bias.astype(dtype)) for matrix, bias in tanh_layers
        ]
        self._buffers: dict[int, np.ndarray] = {}

    def probabilities(self, inputs: SparseRows, row_by_row: bool = False) -> np.ndarray:
        """Return each row's probability of class 1. ``row_by_row`` is slower, but bitwise independent of other rows."""
        return self._forward(inputs, row_by_row)[1].ravel()

    def add_gradient(
        self,
        gradients: Layers,
        inputs: SparseRows,
        labels: np.ndarray,
        transposed: SparseRows,
        sample_weights: np.ndarray,
    ) -> np.ndarray:
        """Accumulate the sample-weighted cross-entropy gradient into ``gradients``; return the class 1 probabilities.

        The gradient is that of the tanh network until ``to_sigmoid_gradient`` is applied to the final sums.
        """
        activations, probabilities = self._forward(inputs)
        deltas = np.outer((probabilities - labels) * sample_weights, [-2, 2]).astype(
            activations[0].dtype
        )
        ones = np.ones(len(labels), deltas.dtype)
        for layer_index in range(len(activations), 0, -1):
            (matrix_grad, bias_grad), activation = (
                gradients[layer_index],
                activations[layer_index - 1],
            )
            matrix_grad += activation.T @ deltas
            bias_grad += ones @ deltas
            deltas = self._multiply(
                deltas, self._layers[layer_index][0].T, buffer=-layer_index
            )
            deltas *= np.subtract(
                1, np.square(activation, out=activation), out=activation
            )
        matrix_grad, bias_grad = gradients[0]
        matrix_grad += _sparse_matmul(transposed, deltas)
        bias_grad += ones @ deltas
        return probabilities

    def _forward(
        self, inputs: SparseRows, row_by_row: bool = False
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the activations of all tanh layers and the probabilities of class 1."""
        x = _sparse_matmul(inputs, self._layers[0][0])
        activations = []
        x += self._layers[0][1]
        x = x[:, None] if row_by_row else x
        for layer_index, (matrix, bias) in enumerate(self._layers[1:], 1):
            activations.append(np.tanh(x, out=x))
            x = self._multiply(x, matrix, buffer=layer_index)
            x += bias
        return activations, (1 + np.tanh(x[..., 1].astype(np.float64) - x[..., 0])) / 2

    def _multiply(
        self, rows: np.ndarray, matrix: np.ndarray, buffer: int
    ) -> np.ndarray:
        shape = (*rows.shape[:-1], matrix.shape[1])
        if buffer not in self._buffers or self._buffers[buffer].shape != shape:
            self._buffers[buffer] = np.empty(shape, matrix.dtype)
        return np.matmul(rows, matrix, out=self._buffers[buffer])


def to_sigmoid_gradient(gradients: Layers) -> None:
    """Convert gradients from the tanh parameterization to the sigmoid parameterization, in place."""
    gradients[0][0][:] /= 2
    for matrix_grad, bias_grad in gradients[1:]:
        matrix_grad += bias_grad
        matrix_grad /= 4
    for _, bias_grad in gradients:
        bias_grad /= 2


def _sparse_matmul(sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
    num_rows, buckets = sparse
    result = np.zeros((num_rows, dense.shape[1]), dense.dtype)
    for rows, columns, values in buckets:
        result[rows] = (values[:, None] @ dense.take(columns, axis=0))[:, 0]
    return result
