"""Preprocess raw posts into token ID sequences and training batches."""

from pyspark.sql import DataFrame

from tablewright.functions.text import clean_text
from tablewright.ml.classifier import VALIDATION
from tablewright.operators import tokens
from tablewright.operators.partitions import repartition_small_scan
from tablewright.operators.sampling import assign_shuffled_batches, with_split
from tablewright.plans.posts.tables import IS_LABELLED

VOCABULARY_SIZE = 1000
VALIDATION_FRACTION = 0.3
SPLIT_SEED = 0


def clean_posts(posts: DataFrame) -> DataFrame:
    """Drop posts with null text and replace the ``text`` column with ``clean_text``."""
    return (
        posts.filter("text IS NOT NULL")
        .withColumn("clean_text", clean_text("text"))
        .drop("text")
    )


def lemmatize_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean and lemmatize each post, removing stop words."""
    return tokens.lemmatize(
        clean_posts(repartition_small_scan(posts, "post_id")), "clean_text", lexicon
    )


def get_max_sequence_length(sequences: DataFrame) -> int:
    """Return the maximum sequence length to pad to, or 0 if there are no sequences."""
    return sequences.selectExpr("ifnull(max(size(ids)), 0)").first()[0]


def split_posts(posts: DataFrame) -> DataFrame:
    """Filter to posts with a target of 0 or 1 and add a 70/30 train/validation ``split`` column."""
    return with_split(
        posts.filter(IS_LABELLED),
        "post_id",
        VALIDATION_FRACTION,
        SPLIT_SEED,
        held_out=VALIDATION,
    )


def build_labelled_examples(sequences: DataFrame, padded_length: int) -> DataFrame:
    """Return labelled posts with their split and ``token_ids`` padded to ``padded_length``."""
    return split_posts(sequences).select(
        "post_id",
        "split",
        "target",
        tokens.padded("ids", padded_length).alias("token_ids"),
    )


def build_training_batches(
    sequences: DataFrame, padded_length: int, batch_size: int, seed: int
) -> DataFrame:
    """Shuffle each split's padded sequences and labels into numbered batches."""
    batched = assign_shuffled_batches(
        split_posts(sequences), ["split"], "post_id", batch_size, seed
    )
    token_ids = tokens.padded("ids", padded_length).alias("token_ids")
    return batched.select("post_id", "split", "batch_no", "slot", "target", token_ids)
