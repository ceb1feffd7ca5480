"""Corpus table definitions."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.folders import Location
from tablewright.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")

_SINGLE_TASK_MAX_BYTES = 128 * 2**20


def load_repartitioned(spark: SparkSession, table: Table, data_dir: str) -> DataFrame:
    """Load a table, repartitioning it across all cores if it has a few small files that a single task would read."""
    df = table.load(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and Location(spark, table.path_in(data_dir)).size() < _SINGLE_TASK_MAX_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
