"""Exploratory analysis comparing the raw text of disaster and non-disaster posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import mean_word_length, word_count
from tablewright.operators.columns import stack_measures, with_column_once
from tablewright.operators.counts import value_counts, value_shares
from tablewright.operators.distributions import density_histogram, histogram
from tablewright.plans.posts.tables import IS_LABELLED
from tablewright.workspace import checkpoint


def compute_class_balance(posts: DataFrame) -> DataFrame:
    """Return the count and percentage of posts per target class."""
    return value_shares(posts, "target", name="posts")


def compute_length_histograms(posts: DataFrame, bins: int = 10) -> DataFrame:
    """Compute histograms of character and word counts, binned over each class's own range."""
    measures = {
        "chars": {"length": F.length("text")},
        "words": {"length": word_count("text")},
    }
    lengths = stack_measures(posts.filter(IS_LABELLED), "measure", measures, "target")
    group_cols = ["measure", "target"]
    return histogram(
        value_counts(lengths, "length", group_cols),
        "length",
        bins,
        group_cols,
        keep_empty=True,
    ).withColumnRenamed("n", "posts")


def count_by_mean_word_length(posts: DataFrame) -> DataFrame:
    """Count posts by class and mean word length, checkpointing the result for reuse across charts."""
    lengths = with_column_once(
        posts.filter(IS_LABELLED), "word_length", mean_word_length("text")
    )
    return checkpoint(value_counts(lengths, "word_length", ["target"]))


def word_length_histogram(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a density histogram per class from the output of ``count_by_mean_word_length``."""
    return density_histogram(counts, "word_length", bins, ["target"]).withColumnRenamed(
        "n", "posts"
    )
