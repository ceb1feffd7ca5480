"""Approximate frequent values (heavy hitters) for high-cardinality columns."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = pa.schema([("value", pa.string()), ("n", pa.int64())])


def frequent_values(df: DataFrame, value_col: str, share: float) -> DataFrame:
    """Return strings that make up at least ``share`` of a column, with estimated count ``n`` and exact ``total``.

    Values below ``share / 2`` are never reported, and estimates are off by at most ``total * share / 2``.
    Each task keeps a fixed-size Misra-Gries summary, and the summaries are merged by adding their counts
    (Agarwal et al., 2012), so the column is scanned once and its long tail is never shuffled.
    """
    capacity = math.ceil(2 / share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total = _SUMMARY_SCHEMA.empty_table(), 0
        for batch in batches:
            total += batch.num_rows
            updates = pa.table(
                [batch[0], np.ones(batch.num_rows, np.int64)], schema=_SUMMARY_SCHEMA
            )
            merged = (
                pa.concat_tables([summary, updates])
                .group_by("value", use_threads=False)
                .aggregate([("n", "sum")])
            )
            counts = merged["n_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            summary = pa.table(
                [merged["value"], counts], schema=_SUMMARY_SCHEMA
            ).filter(counts > 0)
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=_SUMMARY_SCHEMA)

    # A null sentinel row holds the total, which is the largest count. Fewer than ``capacity`` values can qualify.
    return (
        df.select(value_col)
        .dropna()
        .mapInArrow(summarize_partition, "value string, n bigint")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "value")
        .limit(capacity + 1)
        .withColumn("total", F.expr("max(n) OVER ()"))
        .filter(F.col("value").isNotNull() & (F.col("n") >= F.col("total") * share / 2))
        .withColumnRenamed("value", value_col)
    )
