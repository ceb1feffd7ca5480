"""Named short-post queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import join_with_spaces
from tablewright.ml.classifier import TrainingConfig, predict
from tablewright.operators.counts import value_counts
from tablewright.operators.frequent import frequent_values
from tablewright.operators.partitions import repartition_small_scan
from tablewright.operators.profile import describe
from tablewright.operators.sampling import TRAIN
from tablewright.operators.tokens import split_tokens
from tablewright.plans.posts import exploration, jobs, models, preparation
from tablewright.plans.posts.tables import SHORT_POSTS, WORD_LEXICON
from tablewright.sources.tables import write_table
from tablewright.sources.text_files import write_csv
from tablewright.workspace import new_scratch_path


def _get_input_args(data_dir: str) -> dict[str, str]:
    paths = {
        "source": SHORT_POSTS.path_in(data_dir),
        "lexicon": WORD_LEXICON.path_in(data_dir),
    }
    return {**paths, "source_format": "parquet"}


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    _, sequences = jobs.encode_posts(spark, **_get_input_args(data_dir))
    return preparation.build_labelled_examples(
        sequences, preparation.get_max_sequence_length(sequences)
    )


def _train_and_score(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    examples = _load_examples(spark, data_dir)
    classifiers, _ = models.train(examples, [model_name])
    return predict(classifiers[model_name], examples).select(
        "post_id", "split", "target", "probability", "predicted"
    )


def post_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts as CSV and load them into a typed table."""
    scratch_dir = new_scratch_path(spark, "post-csv")
    write_csv(
        repartition_small_scan(SHORT_POSTS.load(spark, data_dir)),
        f"{scratch_dir}/export",
    )
    return jobs.ingest_export(spark, f"{scratch_dir}/export", scratch_dir).drop(
        "errors"
    )


def post_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the posts, including the distinct text count and the most frequent text."""
    return describe(SHORT_POSTS.load(spark, data_dir))


def post_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of disaster and non-disaster posts."""
    return exploration.compute_class_balance(SHORT_POSTS.load(spark, data_dir))


def post_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of post length in characters and in words."""
    return exploration.compute_length_histograms(SHORT_POSTS.load(spark, data_dir))


def post_word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of mean word length per class."""
    return exploration.word_length_histogram(
        exploration.count_by_mean_word_length(SHORT_POSTS.load(spark, data_dir))
    )


def post_word_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of mean word length per class."""
    scratch_dir = new_scratch_path(spark, "word-lengths")
    return jobs.chart_word_lengths(
        spark, SHORT_POSTS.path_in(data_dir), scratch_dir, "parquet"
    )


def post_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the posts and strip punctuation and URLs."""
    return preparation.clean_posts(SHORT_POSTS.load(spark, data_dir)).select(
        "post_id", "clean_text"
    )


def post_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and lemmatize the posts, removing stop words."""
    posts = SHORT_POSTS.load(spark, data_dir).drop("target")
    return preparation.lemmatize_posts(posts, WORD_LEXICON.load(spark, data_dir))


def post_text_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each lemmatized text as a sanity check on preprocessing."""
    return value_counts(post_lemmas(spark, data_dir), "lemma_text", name="posts")


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 999 most frequent lemmas with their IDs."""
    return jobs.build_vocabulary(
        spark,
        output=new_scratch_path(spark, "post-vocabulary"),
        **_get_input_args(data_dir),
    )


def post_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lemmas that account for at least 0.1% of all tokens, without counting rare lemmas."""
    words = post_lemmas(spark, data_dir).select(
        F.explode_outer(split_tokens("lemma_text")).alias("word")
    )
    frequent_words = frequent_values(words, "word", share=0.001)
    return frequent_words.withColumnsRenamed(
        {"n": "occurrences", "total": "total_words"}
    )


def post_padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as a fixed-length sequence of token IDs."""
    sequences = jobs.build_sequences(
        spark,
        output=new_scratch_path(spark, "post-sequences"),
        **_get_input_args(data_dir),
    )
    return sequences.withColumn("token_ids", join_with_spaces("token_ids"))


def post_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled posts 70/30 into training and validation sets and shuffle each into batches of 64."""
    batches = jobs.build_batches(
        spark,
        output=new_scratch_path(spark, "post-batches"),
        **_get_input_args(data_dir),
    )
    return batches.withColumn("token_ids", join_with_spaces("token_ids"))


def post_classifier_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier with two hidden layers and score every labelled post."""
    return _train_and_score(spark, data_dir, "small")


def post_classifier_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier with five hidden layers and score every labelled post."""
    return _train_and_score(spark, data_dir, "deep")


def post_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch loss and accuracy for both classifiers to help detect overfitting."""
    all_epochs = range(1, TrainingConfig.epochs + 1)
    _, history = models.train(
        _load_examples(spark, data_dir), list(models.NETWORKS), scored_epochs=all_epochs
    )
    return models.build_history_table(spark, history)


def post_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers from the raw posts and compare their loss and accuracy."""
    return jobs.compare_classifiers(
        spark,
        output=new_scratch_path(spark, "post-classifiers"),
        **_get_input_args(data_dir),
    )


def post_stored_classifier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training split only, save and reload it, then score all remaining posts."""
    posts = SHORT_POSTS.load(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stored-classifier")
    train_posts = (
        preparation.split_posts(posts)
        .filter(F.col("split") == TRAIN)
        .dropna(subset="text")
        .drop("split")
    )
    train_posts = write_table(train_posts, f"{scratch_dir}/seen")
    write_table(
        posts.join(train_posts, "post_id", "left_anti"), f"{scratch_dir}/unseen"
    )
    common_kwargs = {
        "lexicon": WORD_LEXICON.path_in(data_dir),
        "output": scratch_dir,
        "source_format": "parquet",
    }
    jobs.fit_classifier(spark, f"{scratch_dir}/seen", **common_kwargs)
    predictions = jobs.classify_posts(
        spark, f"{scratch_dir}/unseen", trained=scratch_dir, **common_kwargs
    )
    return predictions.withColumn("token_ids", join_with_spaces("token_ids")).filter(
        F.lit(not train_posts.isEmpty())
    )
