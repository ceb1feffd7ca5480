"""Partition sizing based on cluster parallelism."""

from pyspark.sql import DataFrame

BLOCKS_PER_TASK = 4


def get_num_blocks(df: DataFrame) -> int:
    """Return the number of blocks to split a large group into: a few per shuffle task, to balance the load."""
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return BLOCKS_PER_TASK * num_tasks


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of only a few files across all cores before expensive per-row work.

    Input that already has enough parallelism is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism, *keys)
