"""Entry points for preprocessing posts, training classifiers and running inference.

``lexicon`` is always the path to a Parquet table of words, lemmas and stop word flags. For CSV sources,
``names`` maps CSV headers to table columns, and ``line_breaks`` indicates whether text values can be multiline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.classifier import TrainingConfig, predict
from tablewright.ml.metrics import binary_metrics
from tablewright.operators import tokens
from tablewright.operators.distributions import density_curve
from tablewright.operators.sampling import TRAIN
from tablewright.plans.posts import exploration, models, preparation
from tablewright.plans.posts.tables import IS_LABELLED, SHORT_POSTS, WORD_LEXICON
from tablewright.sources.exports import CsvExport, ColumnMapping
from tablewright.sources.tables import read_source, write_table, write_tables
from tablewright.workspace import new_scratch_path

CSV_EXPORT = CsvExport(
    SHORT_POSTS, names={"id": "post_id"}, line_number="post_id", optional=("target",)
)


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest the CSV export into a typed table at ``<output>/short_posts`` and count its ``rejected_values``."""
    return CSV_EXPORT.adapted(names, line_breaks).ingest(spark, source, output)


def chart_word_lengths(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write a histogram and density curve of mean word length per class, and return the curves."""
    counts = exploration.count_by_mean_word_length(
        _read_posts(spark, source, source_format, names, line_breaks)
    )
    tables = {
        "word_length_histogram": exploration.word_length_histogram(counts),
        "word_length_density": density_curve(counts, "word_length", ["target"]),
    }
    return write_tables(tables, output)["word_length_density"]


def build_vocabulary(
    spark: SparkSession,
    source: str,
    lexicon: str,
    output: str,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write the most frequent lemmas across all posts, labelled or not, and their IDs to ``<output>/vocabulary``."""
    return _write_vocabulary(
        _load_lemmatized_texts(
            spark, source, lexicon, source_format, names, line_breaks
        ),
        output,
    )


def encode_posts(
    spark: SparkSession,
    source: str,
    lexicon: str,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and each post's unpadded ``ids``, both materialized in shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "encoded-posts")
    texts = write_table(
        _load_lemmatized_texts(
            spark, source, lexicon, source_format, names, line_breaks
        ),
        f"{scratch_dir}/lemmas",
    )
    vocabulary = _write_vocabulary(texts, scratch_dir)
    return vocabulary, write_table(
        tokens.encode(texts, "lemma_text", vocabulary), f"{scratch_dir}/sequences"
    )


def build_sequences(
    spark: SparkSession,
    source: str,
    lexicon: str,
    output: str,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write each post's padded token IDs to ``<output>/sequences`` and save the vocabulary with the padded length."""
    vocabulary, sequences = encode_posts(
        spark, source, lexicon, source_format, names, line_breaks
    )
    max_length = preparation.get_max_sequence_length(sequences)
    padded_length = F.lit(max_length).alias("padded_length")
    token_ids = tokens.padded("ids", max_length).alias("token_ids")
    tables = {
        "vocabulary": vocabulary.select("*", padded_length),
        "sequences": sequences.select(
            "post_id", F.size("ids").alias("known_tokens"), padded_length, token_ids
        ),
    }
    return write_tables(tables, output)["sequences"]


def build_batches(
    spark: SparkSession,
    source: str,
    lexicon: str,
    output: str,
    batch_size: int = 64,
    seed: int = 0,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Write shuffled batches of padded sequences and labels to ``<output>/batches``, partitioned by split."""
    _, sequences = encode_posts(
        spark, source, lexicon, source_format, names, line_breaks
    )
    batches = preparation.build_training_batches(
        sequences, preparation.get_max_sequence_length(sequences), batch_size, seed
    )
    return write_table(
        batches.sortWithinPartitions("split", "batch_no", "slot"),
        f"{output}/batches",
        ["split"],
    )


def compare_classifiers(
    spark: SparkSession,
    source: str,
    lexicon: str,
    output: str,
    epochs: int = TrainingConfig.epochs,
    history_step: int = 10,
    seed: int = 0,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Train and save both classifiers, and write the ``comparison`` and ``history`` tables.

    The history records metrics for both splits every ``history_step`` epochs, counting back from the final epoch.
    """
    vocabulary, sequences = encode_posts(
        spark, source, lexicon, source_format, names, line_breaks
    )
    max_length = preparation.get_max_sequence_length(sequences)
    examples = preparation.build_labelled_examples(sequences, max_length)
    scored_epochs = range(epochs, 0, -history_step)
    classifiers, history = models.train(
        examples,
        list(models.NETWORKS),
        TrainingConfig(epochs, seed=seed),
        scored_epochs,
    )
    models.save_classifiers(classifiers, vocabulary, max_length, output)
    tables = {
        "comparison": models.build_comparison_table(examples, history),
        "history": models.build_history_table(spark, history),
    }
    return write_tables(tables, output)["comparison"]


def fit_classifier(
    spark: SparkSession,
    source: str,
    lexicon: str,
    output: str,
    model: str = "small",
    epochs: int = TrainingConfig.epochs,
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Train one classifier on all labelled posts and save it to ``output`` with its vocabulary and padded length."""
    vocabulary, sequences = encode_posts(
        spark, source, lexicon, source_format, names, line_breaks
    )
    max_length = preparation.get_max_sequence_length(sequences)
    examples = preparation.build_labelled_examples(sequences, max_length).withColumn(
        "split", F.lit(TRAIN)
    )
    classifiers, _ = models.train(examples, [model], TrainingConfig(epochs))
    return models.save_classifiers(classifiers, vocabulary, max_length, output)


def classify_posts(
    spark: SparkSession,
    source: str,
    lexicon: str,
    trained: str,
    output: str,
    model: str = "small",
    source_format: str = "csv",
    names: ColumnMapping | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Score posts with a classifier saved in ``trained``, without refitting, and write ``<output>/predictions``.

    Labels are optional. Loss and accuracy for the labelled posts are written to ``<output>/metrics``.
    """
    classifier, vocabulary, padded_length = models.load_classifier(
        spark, trained, model
    )
    texts = _load_lemmatized_texts(
        spark, source, lexicon, source_format, names, line_breaks
    )
    encoded = tokens.encode(texts, "lemma_text", vocabulary)
    sequences = encoded.withColumns(
        {
            "known_tokens": F.size("ids"),
            "token_ids": tokens.padded("ids", padded_length),
        }
    )
    predictions = write_table(
        predict(classifier, sequences.drop("ids")), f"{output}/predictions"
    )
    write_table(
        binary_metrics(predictions.filter(IS_LABELLED), "target", []),
        f"{output}/metrics",
    )
    return predictions


def _read_posts(
    spark: SparkSession,
    source: str,
    source_format: str,
    names: ColumnMapping | None,
    line_breaks: bool,
) -> DataFrame:
    return read_source(
        spark,
        SHORT_POSTS,
        source,
        source_format,
        csv=CSV_EXPORT.adapted(names, line_breaks).read,
    )


def _load_lemmatized_texts(
    spark: SparkSession,
    source: str,
    lexicon: str,
    source_format: str,
    names: ColumnMapping | None,
    line_breaks: bool,
) -> DataFrame:
    posts = _read_posts(spark, source, source_format, names, line_breaks)
    lemmatized = preparation.lemmatize_posts(posts, WORD_LEXICON.read(spark, lexicon))
    return lemmatized.select("post_id", "target", "lemma_text")


def _write_vocabulary(texts: DataFrame, output_dir: str) -> DataFrame:
    vocabulary = tokens.fit_vocabulary(
        texts, "post_id", "lemma_text", preparation.VOCABULARY_SIZE
    )
    return write_table(vocabulary, f"{output_dir}/vocabulary")
