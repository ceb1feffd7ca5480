"""Read directories as file streams and process them in micro-batches."""

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import session_settings
from tablewright.sources.folders import Location
from tablewright.sources.tables import Table

BATCH_BYTES_PER_CORE = 512 * 2**20
_SMALL_FILE_BYTES = 128 * 2**20

# Keep unbounded state off-heap in RocksDB; changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and state partitioning settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops. Batches
    are limited by ``files_per_batch`` if set, or by a byte limit that scales with the cluster. ``state_partitions``
    is fixed on the first run and defaults to the session's shuffle partition count.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    table: Table,
    path: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    spread: bool = False,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the table's schema.

    With ``spread``, a single small file is repartitioned across all cores to parallelize expensive per-row work.
    """
    # The default maxFileAge silently skips files more than a week older than the newest file.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    num_cores = spark.sparkContext.defaultParallelism
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
    source = Location(spark, path)
    if not source.is_file():
        return reader.parquet(path)
    # The file source requires a directory or a glob pattern.
    parent, name = posixpath.split(path)
    stream_df = reader.parquet(posixpath.join(parent, "{" + name + "}"))
    return (
        stream_df.repartition(num_cores)
        if spread and source.size() < _SMALL_FILE_BYTES
        else stream_df
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    large_state: bool = False,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows, resuming from ``checkpoint_path``.

    An interrupted batch is replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    settings = (
        {"spark.sql.shuffle.partitions": str(trigger_config.state_partitions)}
        if trigger_config.state_partitions
        else {}
    )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with session_settings(
        spark, settings | (LARGE_STATE_SETTINGS if large_state else {})
    ):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key in the batch where it first appears, dropping duplicates however late they arrive.

    The state store holds only the keys. Streaming ``dropDuplicates`` does no map-side deduplication,
    so each task deduplicates its Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
