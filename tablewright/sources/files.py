"""Read and write whole files on the executors as ``(path, content)`` rows.

Spark has no sink for individual files, and its ``binaryFile`` source skips names that start with
an underscore, so these tasks use Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.folders import Location
from tablewright.sources.tables import create_literal_table
from tablewright.workspace import checkpoint

BLOCK_BYTES = 8 * 2**20
_NAMES_PER_BATCH = 10_000


class Folder:
    """A directory handle usable on executors. Paths are relative to its root and must not escape it."""

    def __init__(self, spark: SparkSession, path: str):
        uri = Location(spark, path).qualified()
        if uri.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
            )

    def read(self, path: str) -> Iterator[bytes]:
        """Yield a file's raw bytes in chunks of up to ``BLOCK_BYTES``."""
        with self._files.open_input_file(self._resolve(path)) as stream:
            size = stream.size()
            for offset in range(0, size, BLOCK_BYTES):
                yield stream.read(min(BLOCK_BYTES, size - offset))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file, then rename it, so a failed task cannot leave a partial target file."""
        target_path = self._resolve(path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self._files.move(temp_path, target_path)

    def visible(
        self, file_type: fs.FileType, subfolder: str | None = None
    ) -> Iterator[str]:
        """List the names of ``file_type`` entries in the root or ``subfolder``, unordered, skipping dot-prefixed names.

        Local and mounted directories are listed lazily. For other stores, Arrow loads the full listing at once.
        """
        folder = self._resolve(subfolder) if subfolder else self._root
        if isinstance(self._files, fs.LocalFileSystem) and os.path.isdir(folder):
            matches_type = (
                os.DirEntry.is_file
                if file_type == fs.FileType.File
                else os.DirEntry.is_dir
            )
            names = (entry.name for entry in os.scandir(folder) if matches_type(entry))
        else:
            entries = self._files.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            names = (entry.base_name for entry in entries if entry.type == file_type)
        return (name for name in names if name[0] != ".")

    def _resolve(self, path: str) -> str:
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            raise ValueError(f"Not a plain relative path: {path!r}")
        return f"{self._root}/{path}"


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Eagerly write each ``content`` to its relative ``path`` and return a DataFrame of the written paths.

    Consecutive rows in a partition with the same path are streamed as chunks of one file, without buffering it in full.
    """
    Location(files_df.sparkSession, folder).make_folder()
    target = Folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        written_paths = []
        for path, chunk_rows in groupby(rows, key=itemgetter(0)):
            target.write(path, (content.as_py() for _, content in chunk_rows))
            written_paths.append(path)
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    return checkpoint(
        files_df.select("path", "content").mapInArrow(write_partition, "path string")
    )


def list_subfolder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-hidden files in immediate subfolders as ``subfolder/name`` paths, repartitioned across all cores."""
    source = Folder(spark, folder)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subfolder in batch["subfolder"].to_pylist():
                for names in batched(
                    source.visible(fs.FileType.File, subfolder), _NAMES_PER_BATCH
                ):
                    yield pa.record_batch(
                        {"path": [f"{subfolder}/{name}" for name in names]}
                    )

    subfolders_df = create_literal_table(
        spark,
        [(name,) for name in source.visible(fs.FileType.Directory)],
        "subfolder string",
    )
    return subfolders_df.mapInArrow(list_files, "path string").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )


def read_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of each relative ``path``."""
    return map_files(
        paths_df, folder, lambda chunks: {"content": b"".join(chunks)}, "content binary"
    )


def map_files(
    paths_df: DataFrame,
    folder: str,
    map_fn: Callable[[Iterator[bytes]], dict],
    schema: str,
) -> DataFrame:
    """Stream the file at each relative ``path`` through ``map_fn``, which returns column values matching ``schema``."""
    source = Folder(paths_df.sparkSession, folder)
    output_schema = StructType.fromDDL(f"path string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows.append({"path": path, **map_fn(source.read(path))})
            buffered_bytes += sum(map(sys.getsizeof, rows[-1].values()))
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return paths_df.select("path").mapInArrow(read_partition, output_schema)
