"""Text classifiers in the form of MLlib's multilayer perceptron.

Mean-pooling a sequence's embeddings is equivalent to a linear layer over its normalized term frequencies, so the
perceptron's first layer is the embedding table. An epoch is one step of full-batch gradient descent: each task sums
the gradients of its blocks, and Spark aggregates the partial sums. No hyperparameter depends on the size of the data
or of the cluster.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.metrics import binary_metric_sums
from tablewright.ml.perceptron import (
    BLOCK_ROWS,
    Layers,
    Perceptron,
    unpack_layers,
    build_sparse_rows,
    to_sigmoid_gradient,
)
from tablewright.ml.shares import id_shares, root_mean_square_shares, strip_padding
from tablewright.operators.sampling import TRAIN, assign_shuffled_batches
from tablewright.workspace import checkpoint

VALIDATION = "validation"

# Inputs are scaled to this root mean square (RMS), except rare tokens whose RMS is below a tenth of the combined RMS
# of all non-padding tokens.
_INPUT_SIZE = 12.0
_RARE_SHARE = 0.1
# Every task returns a full gradient in every epoch, so its input should be much larger to amortize that cost.
_EXAMPLES_PER_TASK = 500_000
_MIN_EXAMPLES_PER_TASK = 4000


@dataclass(frozen=True)
class NetworkConfig:
    """Mean-pooled embeddings of ``vocabulary_size`` tokens, followed by sigmoid layers of the ``hidden`` sizes."""

    hidden: tuple[int, ...]
    vocabulary_size: int
    embedding_width: int = 64

    @property
    def layers(self) -> list[int]:
        """All layer sizes, from the input to the two output classes."""
        return [self.vocabulary_size, self.embedding_width, *self.hidden, 2]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return zero embeddings and orthogonal layers that compensate for a sigmoid's 1/2 offset and 1/4 slope.

        This keeps activations from vanishing or exploding across layers, so one learning rate suits any depth.
        """
        rng = np.random.default_rng(seed)
        parts = [np.zeros((self.vocabulary_size + 1) * self.embedding_width)]
        for fan_in, fan_out in pairwise(self.layers[1:]):
            u, _, vt = np.linalg.svd(
                rng.normal(size=(fan_in, fan_out)), full_matrices=False
            )
            matrix = 4 * u @ vt
            parts += [matrix.ravel(), -matrix.sum(axis=0) / 2]
        return np.concatenate(parts)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters."""

    epochs: int = 50
    batch_size: int = 64
    learning_rate: float = 0.005
    seed: int = 0


class EpochScore(NamedTuple):
    """A model's metrics on a full split after an epoch."""

    model: str
    epoch: int
    split: str
    rows: int
    loss: float
    accuracy: float


def predict(classifier: PipelineModel, sequences: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and the ``predicted`` class to rows with padded ``token_ids``."""
    *_, scaler, perceptron = classifier.stages
    layers = unpack_layers(perceptron.weights.toArray(), perceptron.getLayers())
    scales = scaler.getScalingVec().toArray()
    scored_df = sequences.select(
        "*",
        F.round(_predict_probability(sequences.sparkSession, scales, layers), 9).alias(
            "probability"
        ),
    )
    return scored_df.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def train_classifiers(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    networks: Mapping[str, NetworkConfig],
    config: TrainingConfig,
    eval_epochs: Sequence[int] = (),
    tasks: int | None = None,
) -> tuple[dict[str, PipelineModel], list[EpochScore]]:
    """Train several networks in shared passes over rows with padded ``token_ids``, a 0/1 label and a ``split``.

    Also returns the metrics of both splits after each of the ``eval_epochs``; validation rows are used only for
    evaluation. The number of ``tasks`` affects speed, but changes the weights only by rounding error. Without training
    rows, the classifiers predict a probability of 0.5 for every text.
    """
    spark = examples.sparkSession
    is_training = F.col("split") == TRAIN
    (vocabulary_size,) = {network.vocabulary_size for network in networks.values()}
    input_df = examples if eval_epochs else examples.filter(is_training)
    sequences = checkpoint(
        input_df.select(
            key_col, "split", label_col, strip_padding("token_ids").alias("sequence")
        )
    )
    scales, training_rows = _fit_scales(sequences.filter(is_training), vocabulary_size)
    layer_sizes = {name: network.layers for name, network in networks.items()}
    weights = {
        name: network.initial_weights(config.seed) for name, network in networks.items()
    }
    batches = assign_shuffled_batches(
        sequences, ["split"], key_col, config.batch_size, config.seed
    )
    blocks = _checkpoint_blocks(
        batches,
        label_col,
        config.batch_size,
        scales,
        tasks or _get_num_tasks(spark, sequences.count()),
    )

    history = []
    try:
        # Each epoch starts from the previous epoch's weights, so the same pass also evaluates the previous epoch.
        for epoch in range(config.epochs + 1):
            do_train, do_eval = (
                training_rows > 0 and epoch < config.epochs,
                epoch > 0 and epoch in eval_epochs,
            )
            gradients, metric_sums = (
                _run_pass(blocks, weights, layer_sizes, do_train, do_eval)
                if do_train or do_eval
                else ({}, {})
            )
            for (name, split), (num_rows, loss, num_correct) in metric_sums.items():
                history.append(
                    EpochScore(
                        name,
                        epoch,
                        split,
                        int(num_rows),
                        float(loss / num_rows),
                        float(num_correct / num_rows),
                    )
                )
            for name, gradient in gradients.items():
                weights[name] -= (
                    config.learning_rate
                    * gradient
                    / math.ceil(training_rows / config.batch_size)
                )
    finally:
        blocks.unpersist()
    classifiers = {
        name: _to_pipeline_model(
            spark, scales, weights[name], layer_sizes[name], label_col
        )
        for name in networks
    }
    return classifiers, [
        score for name in networks for score in sorted(history) if score.model == name
    ]


def _get_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Choose a task count that fills whole waves if there is enough data, since every epoch waits for its last task."""
    cores = spark.sparkContext.defaultParallelism
    num_rows = max(num_rows, 1)
    return min(
        cores * math.ceil(num_rows / (cores * _EXAMPLES_PER_TASK)),
        math.ceil(num_rows / _MIN_EXAMPLES_PER_TASK),
    )


def _checkpoint_blocks(
    batches: DataFrame, label_col: str, batch_size: int, scales: np.ndarray, tasks: int
) -> RDD:
    """Pack consecutive batches into blocks reused by all epochs. Block contents do not depend on the task count.

    Executors cache their blocks and reread the checkpoint only to recover lost ones.
    """

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("batch_no", "ascending"), ("slot", "ascending")])
        counts, ids, frequencies = id_shares(
            block["sequence"].combine_chunks(), len(scales)
        )
        values = (frequencies * scales[ids]).astype(np.float32)
        split = block["split"][0].as_py()
        backprop_args = None
        if split == TRAIN:
            rows = np.repeat(np.arange(len(block)), counts)
            id_order = ids.argsort(kind="stable")
            transposed = build_sparse_rows(
                np.bincount(ids, minlength=len(scales)),
                rows[id_order],
                values[id_order],
            )
            _, batch_indices, batch_sizes = np.unique(
                block["batch_no"].to_numpy(), return_inverse=True, return_counts=True
            )
            backprop_args = transposed, 1 / batch_sizes[batch_indices]
        arrays = (
            split,
            build_sparse_rows(counts, ids, values),
            block["label"].to_numpy(),
            backprop_args,
        )
        return pa.table({"block": block["block"][:1], "arrays": [pickle.dumps(arrays)]})

    block_id = F.expr(
        f"int(batch_no div {math.ceil(BLOCK_ROWS / batch_size)}) AS block"
    )
    with_block_id = batches.select(
        "split",
        block_id,
        "batch_no",
        "slot",
        F.col(label_col).alias("label"),
        "sequence",
    )
    serialized_df = with_block_id.groupBy("split", "block").applyInArrow(
        serialize_block, "block int, arrays binary"
    )
    checkpointed_df = checkpoint(
        serialized_df.repartitionById(tasks, F.col("block") % tasks)
    )
    return checkpointed_df.rdd.map(lambda row: pickle.loads(row.arrays)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _run_pass(
    blocks: RDD,
    weights: Mapping[str, np.ndarray],
    layer_sizes: Mapping[str, list[int]],
    do_train: bool,
    do_eval: bool,
) -> list[dict]:
    """Compute gradients and metric sums in one pass over the blocks; either is empty if not requested.

    With ``do_train``, each network gets the sum of the mean gradients of all training batches. With ``do_eval``, each
    (network, split) pair gets the ``binary_metric_sums`` of all its rows.
    """
    broadcast_networks = blocks.context.broadcast(
        _to_single_precision(weights, layer_sizes)
    )
    gradient_sizes = {
        name: len(flat_weights) for name, flat_weights in weights.items() if do_train
    }

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[list[dict]]:
        gradients = {name: np.zeros(size) for name, size in gradient_sizes.items()}
        metric_sums = defaultdict(float)
        layer_gradients = {
            name: unpack_layers(gradient, layer_sizes[name])
            for name, gradient in gradients.items()
        }
        for split, inputs, labels, backprop_args in partition:
            for name, network in broadcast_networks.value.items():
                if do_train and backprop_args:
                    probabilities = network.add_gradient(
                        layer_gradients[name], inputs, labels, *backprop_args
                    )
                elif do_eval:
                    probabilities = network.probabilities(inputs)
                if do_eval:
                    metric_sums[name, split] += binary_metric_sums(
                        probabilities, labels
                    )
        for layers in layer_gradients.values():
            to_sigmoid_gradient(layers)
        yield [gradients, metric_sums]

    def merge_sums(left: list[dict], right: list[dict]) -> list[dict]:
        return [
            {key: a.get(key, 0) + b.get(key, 0) for key in a | b}
            for a, b in zip(left, right)
        ]

    depth = max(1, math.ceil(math.log(max(blocks.getNumPartitions(), 1), 32)))
    try:
        return blocks.mapPartitions(aggregate_partition).treeAggregate(
            [{}, {}], merge_sums, merge_sums, depth
        )
    finally:
        broadcast_networks.destroy()


def _predict_probability(
    spark: SparkSession, scales: np.ndarray, layers: Layers
) -> Column:
    """Return the network's probability of class 1 for the ``token_ids`` column."""
    broadcast_network = spark.sparkContext.broadcast(Perceptron(layers))

    @F.arrow_udf("double")
    def probability_udf(sequences: pa.Array) -> pa.Array:
        probabilities = np.empty(len(sequences))
        for start in range(0, len(sequences), BLOCK_ROWS):
            counts, ids, frequencies = id_shares(
                sequences[start : start + BLOCK_ROWS], len(scales)
            )
            inputs = build_sparse_rows(counts, ids, frequencies * scales[ids])
            probabilities[start : start + BLOCK_ROWS] = (
                broadcast_network.value.probabilities(inputs, row_by_row=True)
            )
        return pa.array(probabilities)

    return probability_udf(strip_padding("token_ids"))


def _to_single_precision(
    weights: Mapping[str, np.ndarray], layer_sizes: Mapping[str, list[int]]
) -> dict[str, Perceptron]:
    """Build float32 networks, which multiply blocks twice as fast. Cross-block sums and master weights stay float64."""
    return {
        name: Perceptron(unpack_layers(flat_weights, layer_sizes[name]), np.float32)
        for name, flat_weights in weights.items()
    }


def _to_pipeline_model(
    spark: SparkSession,
    scales: np.ndarray,
    weights: np.ndarray,
    layer_sizes: list[int],
    label_col: str,
) -> PipelineModel:
    """Build a plain MLlib pipeline with these weights. A zero-iteration fit is MLlib's only public way to set them."""
    stages = [
        SQLTransformer(
            statement="SELECT *, CAST(token_ids AS array<string>) AS id_texts FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(
            [str(token_id) for token_id in range(len(scales))], "id_texts", "id_counts"
        ),
        Normalizer(p=1.0, inputCol="id_counts", outputCol="id_shares"),
        ElementwiseProduct(
            scalingVec=Vectors.dense(scales), inputCol="id_shares", outputCol="features"
        ),
    ]
    estimator = MultilayerPerceptronClassifier(
        layers=layer_sizes,
        solver="gd",
        maxIter=0,
        labelCol=label_col,
        probabilityCol="chances",
    ).setInitialWeights(Vectors.dense(weights))
    dummy_df = spark.range(0, 2, 1, 1).selectExpr(
        f"id AS {label_col}", "array(0) AS token_ids"
    )
    return PipelineModel(
        [*stages, estimator.fit(PipelineModel(stages).transform(dummy_df))]
    )


def _fit_scales(train_df: DataFrame, vocabulary_size: int) -> tuple[np.ndarray, int]:
    """Return the scale factor for each token's term frequency, and the number of training rows.

    Scaling an input only changes the unit of its embedding. It lets rare tokens train as fast as the padding token.
    """
    rms, num_rows = root_mean_square_shares(train_df, "sequence", vocabulary_size)
    if not num_rows:
        return np.ones(vocabulary_size), 0
    return (
        _INPUT_SIZE / np.maximum(rms, _RARE_SHARE * np.linalg.norm(rms[1:]) or 1.0),
        num_rows,
    )
