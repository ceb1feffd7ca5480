"""Parquet tables updated incrementally by streaming queries.

Each batch writes a new data directory, then commits a manifest listing the directories that make up the table.
Replaying a batch is therefore idempotent, and the last committed version stays readable after any interruption.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.joins import prefix_columns, semi_join
from tablewright.sources.folders import Location
from tablewright.sources.tables import create_overwrite_writer, create_literal_table
from tablewright.workspace import checkpoint

DELETED = "_deleted"
BUCKET_BYTES = 32 * 2**20
_UNMERGED_PARTS = 4


def stage_batch(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write a micro-batch to ``folder`` and return a DataFrame backed by the written files.

    The result has size statistics and is bound to ``spark`` rather than the streaming query's session, so
    joins against it use adaptive query execution.
    """
    create_overwrite_writer(rows, folder).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class Part(NamedTuple):
    """A directory of changes from one or more consecutive batches. The number of ``buckets`` is a power of two."""

    folder: str
    size: int
    buckets: int = 1


class ChangeTable:
    """A merge-on-read table that applies each batch's changes in order.

    A batch replaces all existing rows for the keys it contains, and a row marked ``_deleted`` is a tombstone for
    its key. With ``append_only``, batches only add rows. Every batch of a stream must be merged, even if empty.

    Newer parts are compacted once their total size reaches that of the preceding part, so the part count grows
    logarithmically with the history. Compacted parts are bucketed by key, and lookups scan only the matching buckets.
    Each run deletes the obsolete parts that it wrote. Parts from earlier runs can be cleaned up externally once
    neither of the last two versions references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        append_only: bool = False,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.append_only = append_only
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, {DELETED} boolean, _batch bigint"
        self._root = Location(spark, path)
        self._written_here = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``."""
        if before is None:
            versions = self._root.matching("versions/[0-9]*")
            before = (
                max(
                    (int(posixpath.basename(version)) for version in versions),
                    default=-1,
                )
                + 1
            )
        return self._live(
            self._resolve([[self._path(part)] for part in self._parts(before)])
        )

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, from the snapshot preceding batch ``before``."""
        parts, keys_df, bucket_ids = (
            self._parts(before),
            keys_df.select(*self.keys).dropna(),
            [],
        )
        max_buckets = max((part.buckets for part in parts), default=0)
        if max_buckets > 1:
            keys_df = checkpoint(keys_df)
            bucket_ids = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        rows = self._live(
            self._resolve([self._bucket_paths(part, bucket_ids) for part in parts])
        )
        return semi_join(rows, keys_df) if parts else rows

    def merge(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit one batch of upserts and deletes, and return the upserted rows as written."""
        is_deleted = F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        rows = rows.select(
            *self.columns,
            is_deleted.alias(DELETED),
            F.lit(batch_id).cast("bigint").alias("_batch"),
        )
        folder = self._new_folder(batch_id)
        previous_parts = self._parts(batch_id)
        stage_batch(self.spark, rows, (self._root / folder).path)
        if not self._version(batch_id).exists():
            parts = [
                *self._compacted(previous_parts, batch_id),
                Part(folder, (self._root / folder).size()),
            ]
            self._version(batch_id).publish_text(json.dumps(parts))
            self._written_here.add(f"versions/{batch_id}")
        current_parts = self._parts(batch_id + 1)
        retained_versions = {f"versions/{batch_id - 1}", f"versions/{batch_id}"}
        for obsolete_path in (
            self._written_here
            - {part.folder for part in previous_parts + current_parts}
            - retained_versions
        ):
            (self._root / obsolete_path).remove()
            self._written_here.remove(obsolete_path)
        return self._live(self._scan([self._path(current_parts[-1])]))

    def merge_newer(
        self, rows: DataFrame, order: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Merge ``rows``, skipping any whose key already exists with equal or greater ``order`` values."""
        existing_df = self.matching(rows, batch_id)
        stored_order_df = prefix_columns(
            existing_df.select(*self.keys, F.struct(*order).alias("order")), "_stored_"
        )
        key_conditions = [F.col(key) == F.col(f"_stored_{key}") for key in self.keys]
        newer_df = rows.join(
            stored_order_df,
            [*key_conditions, F.struct(*order) <= F.col("_stored_order")],
            "left_anti",
        )
        return self.merge(newer_df, batch_id)

    def _compacted(self, parts: list[Part], batch_id: int) -> list[Part]:
        """Compact the trailing parts into one if needed, and return the resulting list of parts.

        Candidates start at the first part that is no larger than all newer parts combined. They are
        rewritten only if they reach the part count threshold or are too large for a single bucket.
        """
        sizes = [part.size for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 1,
        )
        num_buckets = 2 ** (sum(sizes[start:]) // BUCKET_BYTES).bit_length()
        if len(parts) - start < _UNMERGED_PARTS and num_buckets == 1:
            return parts
        rows = self._resolve([[self._path(part)] for part in parts[start:]])
        rows = rows.filter(~F.col(DELETED) | F.lit(start > 0)).withColumn(
            "_bucket", self._bucket(num_buckets)
        )
        folder = self._new_folder(batch_id)
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            (self._root / folder).path
        )
        return [*parts[:start], Part(folder, (self._root / folder).size(), num_buckets)]

    def _resolve(self, paths_by_part: list[list[str]]) -> DataFrame:
        """Return the rows from each key's latest batch. The oldest and largest part is only filtered, never sorted."""
        base_paths, *newer_parts = paths_by_part or [[]]
        rows = self._scan(base_paths)
        changes_df = self._scan([path for paths in newer_parts for path in paths])
        if newer_parts and not self.append_only:
            rows = rows.join(changes_df.select(*self.keys), self.keys, "left_anti")
            latest_batch = F.max("_batch").over(Window.partitionBy(*self.keys))
            changes_df = (
                changes_df.withColumn("_last", latest_batch)
                .filter("_batch = _last")
                .drop("_last")
            )
        return rows.unionByName(changes_df)

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col(DELETED)).select(*self.columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_table(self.spark, [], self._stored_schema)
        return (
            self.spark.read.schema(self._stored_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _bucket_paths(self, part: Part, bucket_ids: list[int]) -> list[str]:
        if part.buckets == 1:
            return [self._path(part)]
        bucket_dirs = {f"_bucket={bucket % part.buckets}" for bucket in bucket_ids}
        return [
            location.path
            for name in bucket_dirs
            if (location := self._root / part.folder / name).exists()
        ]

    def _parts(self, before: int) -> list[Part]:
        return (
            [
                Part(*fields)
                for fields in json.loads(self._version(before - 1).read_text())
            ]
            if before
            else []
        )

    def _version(self, batch_id: int) -> Location:
        return self._root / f"versions/{batch_id}"

    def _path(self, part: Part) -> str:
        return (self._root / part.folder).path

    def _new_folder(self, batch_id: int) -> str:
        folder = f"parts/{uuid.uuid4().hex}-batch-{batch_id}"
        self._written_here.add(folder)
        return folder
