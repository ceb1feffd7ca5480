"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns, regardless of column names.

Every row is treated as a document, including duplicate rows and rows with a null id, and text is never truncated.
Null text is treated as empty: the first stage drops it, while later stages would keep it. If several rows tie for a
group's smallest id, only one is kept. An empty table passes through all stages and produces no sequences.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import recipes
from tablewright.llm.columns import WHITESPACE_CHARS, nest_columns, unnest_columns
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.line_dedup import drop_common_lines
from tablewright.llm.tables import DOCUMENTS, LABELS, load_repartitioned
from tablewright.sources.tables import write_table
from tablewright.workspace import new_scratch_path, trim_native_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage so that it first releases native memory the driver JVM retained from earlier stages."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trim_native_memory(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_memory_release
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by the rules learned from the labels."""
    return unnest_columns(
        recipes.with_quality_predictions(
            _nest_input_columns(docs), LABELS.load(spark, sf_dir)
        ).filter("kept")
    )


@_with_memory_release
def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier chain trained on the labelled subset."""
    return unnest_columns(
        recipes.with_toxicity_predictions(
            _nest_input_columns(docs), LABELS.load(spark, sf_dir)
        ).filter("NOT toxic")
    )


@_with_memory_release
def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Drop a document only if this removes all of its words."""
    became_empty = (F.col("n_dropped") > 0) & ~F.col("text").rlike(
        f"[^{WHITESPACE_CHARS}]"
    )
    return unnest_columns(
        drop_common_lines(_nest_input_columns(docs)).filter(~became_empty),
        "text",
        n_chars=F.length("text").cast("bigint"),
    )


@_with_memory_release
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


@_with_memory_release
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return recipes.build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load_repartitioned(spark, DOCUMENTS, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them."""
    return nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
