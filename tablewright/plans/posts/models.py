"""Training, comparison and persistence for the two disaster classifiers."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.classifier import (
    VALIDATION,
    EpochScore,
    NetworkConfig,
    TrainingConfig,
    train_classifiers,
)
from tablewright.plans.posts.preparation import VOCABULARY_SIZE
from tablewright.session import run_concurrently
from tablewright.sources.tables import create_literal_table, write_tables

NETWORKS = {
    "small": NetworkConfig(hidden=(32, 16), vocabulary_size=VOCABULARY_SIZE),
    "deep": NetworkConfig(
        hidden=(256, 128, 64, 32, 16), vocabulary_size=VOCABULARY_SIZE
    ),
}
HISTORY_SCHEMA = (
    "model string, epoch int, split string, posts bigint, loss double, accuracy double"
)
COMPARISON_SCHEMA = "model string, split string, posts bigint, majority_share double, loss double, accuracy double, is_best boolean"
MODEL_SCHEMA = "model string, padded_length int, folder string"


def train(
    examples: DataFrame,
    model_names: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    scored_epochs: Sequence[int] = (),
) -> tuple[dict[str, PipelineModel], list[EpochScore]]:
    """Train the named networks on the same train/validation split."""
    networks = {name: NETWORKS[name] for name in model_names}
    return train_classifiers(
        examples, "post_id", "target", networks, config, scored_epochs
    )


def build_history_table(
    spark: SparkSession, history: Sequence[EpochScore]
) -> DataFrame:
    """Return loss and accuracy per model, epoch and split."""
    return create_literal_table(spark, history, HISTORY_SCHEMA)


def build_comparison_table(
    examples: DataFrame, history: Sequence[EpochScore]
) -> DataFrame:
    """Compare final-epoch metrics with the majority-class baseline and flag the model with the lowest validation loss."""
    majority_count = F.greatest(
        F.count_if(F.col("target") == 1), F.count_if(F.col("target") == 0)
    )
    majority_shares = dict(
        examples.groupBy("split").agg(majority_count / F.count("*")).collect()
    )
    final_scores = [score for score in history if score.epoch == history[-1].epoch]
    validation_scores = [score for score in final_scores if score.split == VALIDATION]
    best = (
        min(validation_scores, key=lambda score: score.loss)
        if validation_scores
        else next(iter(final_scores), None)
    )
    rows = [
        (
            s.model,
            s.split,
            s.rows,
            majority_shares[s.split],
            s.loss,
            s.accuracy,
            s.model == best.model,
        )
        for s in final_scores
    ]
    return create_literal_table(examples.sparkSession, rows, COMPARISON_SCHEMA)


def save_classifiers(
    classifiers: Mapping[str, PipelineModel],
    vocabulary: DataFrame,
    padded_length: int,
    output_dir: str,
) -> DataFrame:
    """Save each classifier to a new directory, then write the ``vocabulary`` table and the ``models`` manifest."""
    spark = vocabulary.sparkSession
    run_dir = f"pipelines/{uuid.uuid4().hex}"
    run_concurrently(
        spark,
        *[
            partial(model.save, f"{output_dir}/{run_dir}/{name}")
            for name, model in classifiers.items()
        ],
    )
    manifest = create_literal_table(
        spark,
        [(name, padded_length, f"{run_dir}/{name}") for name in classifiers],
        MODEL_SCHEMA,
    )
    return write_tables({"models": manifest, "vocabulary": vocabulary}, output_dir)[
        "models"
    ]


def load_classifier(
    spark: SparkSession, model_dir: str, name: str
) -> tuple[PipelineModel, DataFrame, int]:
    """Load a saved classifier with its vocabulary and padded length."""
    row = (
        spark.read.parquet(f"{model_dir}/models").filter(F.col("model") == name).first()
    )
    if row is None:
        raise LookupError(f"No stored classifier is called {name!r}.")
    return (
        PipelineModel.load(f"{model_dir}/{row.folder}"),
        spark.read.parquet(f"{model_dir}/vocabulary"),
        row.padded_length,
    )
