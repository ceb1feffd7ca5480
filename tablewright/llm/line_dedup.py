"""Remove lines shared by many documents by probing sharded perfect-hash tables of line counts.

Lines are normalized into keys by trimming ASCII whitespace and lowercasing A-Z. Keys are compared by a 128-bit
hash, so individual lines are never shuffled or joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    SMALL_BATCH_CONF,
    set_default_batch_size,
    release_free_memory,
    iter_slices,
)
from tablewright.llm.columns import (
    index_range,
    let,
    nest_columns,
    text_or_empty,
    unnest_columns,
    with_struct_fields,
)
from tablewright.llm.perfect_hash import SCHEMA, CountTable, build_count_table
from tablewright.operators.joins import salted_join
from tablewright.session import session_settings
from tablewright.workspace import checkpoint


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the document frequency of each distinct line key, using five to eight bytes per key.

    ``shards`` has one row per shard: its id, its arrays, and ``uses``, the sum of its counts.
    """

    shards: DataFrame
    shard_count: int
    size_bytes: int


def build_line_index(
    docs: DataFrame, keys_per_shard: int = 250_000, text_column: str = "text"
) -> LineIndex:
    """Count the documents containing each line key and store the counts in shards of about ``keys_per_shard`` keys."""

    def extract_distinct_keys_per_doc(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                lines = (
                    _hash_lines(texts)
                    .group_by(["text_no", "high", "low"], use_threads=False)
                    .aggregate([])
                )
                yield from lines.select(["high", "low"]).to_batches()

    def build_shard(shard_key: tuple, lines: pa.Table) -> pa.Table:
        counts = lines["count"].to_numpy()
        fields = build_count_table(_get_line_keys(lines), counts)
        fields["level_words"] = np.array(fields["level_words"], np.int32)
        return pa.Table.from_pylist(
            [{"shard": shard_key[0].as_py(), "uses": counts.sum(), **fields}]
        )

    keys = docs.select(text_or_empty(text_column).alias("text")).mapInArrow(
        extract_distinct_keys_per_doc, "high bigint, low bigint"
    )
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
        key_counts = checkpoint(keys.groupBy("high", "low").count())
    shard_count = key_counts.count() // keys_per_shard + 1
    by_shard = key_counts.withColumn(
        "shard", F.pmod("high", F.lit(shard_count))
    ).groupBy("shard")
    shards = checkpoint(
        by_shard.applyInArrow(build_shard, f"shard bigint, uses bigint, {SCHEMA}")
    )
    (size_bytes,) = shards.agg(
        F.sum(F.length("bits") + F.length("fingerprints") + F.length("counts"))
    ).first()
    return LineIndex(shards, shard_count, size_bytes or 0)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = 64 * 2**20,
    probes_per_task: int = 1_000_000,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents, and add ``n_lines`` and ``n_dropped``.

    Counts come from ``docs`` unless an ``index`` of another corpus is given. An index of up to ``max_broadcast_bytes``
    is broadcast, which avoids shuffling the documents. Otherwise line hashes are shuffled to their shards, with the
    same result. Each shard gets one replica per ``probes_per_task`` probes so that common lines do not cause skew.

    Blank lines are always kept. A null or empty text counts as one empty line and is returned as an empty string,
    as is a text whose lines are all removed. Texts are not truncated. Duplicate rows are preserved and counted as
    separate documents. Empty input produces empty output. Other input columns pass through, including nulls, unless
    an output column has the same name.

    If the session has no Arrow batch byte limit configured, a small one is set and remains in effect afterwards.
    """
    set_default_batch_size(docs.sparkSession)
    index = index or build_line_index(docs, text_column=text_column)
    rows = nest_columns(docs.withColumn(text_column, text_or_empty(text_column)))
    text = F.col("row").getField(text_column)
    dropped = F.col("dropped")
    if index.size_bytes <= max_broadcast_bytes:
        probed = _probe_with_broadcast(rows, text, index, min_documents)
    else:
        probed = _probe_with_shuffle(rows, text, index, min_documents, probes_per_task)

    def join_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(lines)), dropped), lambda i: lines[i]
            ),
            "\n",
        )

    lines = F.split(text, "\n")
    return unnest_columns(
        probed,
        **{
            text_column: F.when(F.size(dropped) == 0, text).otherwise(
                let(lines, join_remaining_lines)
            )
        },
        n_lines=F.size(lines).cast("bigint"),
        n_dropped=F.size(dropped).cast("bigint"),
    )


def _hash_lines(texts: pa.Array) -> pa.Table:
    """Return one row per non-blank line with its text index, line index, and the high and low 64 bits of its hash."""
    text_indices = []
    line_indices = []
    digests = bytearray()
    for text_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for line_index, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                text_indices.append(text_index)
                line_indices.append(line_index)
                digests += xxhash.xxh3_128_digest(key)
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    index_columns = {
        "text_no": pa.array(text_indices, pa.int32()),
        "line_no": pa.array(line_indices, pa.int32()),
    }
    return pa.table({**index_columns, "high": high, "low": low})


def _get_line_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _load_count_table(shard: dict) -> CountTable:
    return CountTable(
        shard["level_words"], shard["bits"], shard["fingerprints"], shard["counts"]
    )


def _probe_with_broadcast(
    rows: DataFrame, text: Column, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = rows.sparkSession.sparkContext.broadcast(
        [shard.asDict() for shard in index.shards.collect()]
    )
    shard_count = index.shard_count

    def find_common_lines(texts: pa.Array, tables: dict[int, CountTable]) -> pa.Array:
        lines = _hash_lines(texts)
        keys = _get_line_keys(lines)
        shard_ids = lines["high"].to_numpy() % shard_count
        is_common = np.zeros(len(lines), bool)
        for shard_id, table in tables.items():
            in_shard = shard_ids == shard_id
            is_common[in_shard] = table.counts(keys[in_shard]) >= min_documents
        offsets = np.searchsorted(
            lines["text_no"].to_numpy()[is_common], np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(offsets, lines["line_no"].to_numpy()[is_common])

    @F.arrow_udf("array<int>")
    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = {shard["shard"]: _load_count_table(shard) for shard in shards.value}
        for batch in batches:
            yield pa.concat_arrays(
                [find_common_lines(texts, tables) for texts in iter_slices(batch)]
            )
        release_free_memory()

    return with_struct_fields(rows, F.struct(probe(text).alias("dropped")))


def _probe_with_shuffle(
    rows: DataFrame,
    text: Column,
    index: LineIndex,
    min_documents: int,
    probes_per_task: int,
) -> DataFrame:
    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _hash_lines(batch["text"])
            yield from lines.set_column(
                0, "digest", batch["digest"].take(lines["text_no"])
            ).to_batches()

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_common = (
            _load_count_table(shard.to_pylist()[0]).counts(_get_line_keys(probes))
            >= min_documents
        )
        return probes.select(["digest", "line_no"]).filter(is_common)

    rows = rows.withColumn("digest", F.unhex(F.sha2(text, 256)))
    shards = index.shards.withColumn(
        "replicas", F.ceil(F.col("uses") / probes_per_task)
    )
    probes = (
        rows.select("digest", text.alias("text"))
        .mapInArrow(
            generate_probes, "digest binary, line_no int, high bigint, low bigint"
        )
        .distinct()
        .withColumn("home", F.pmod("high", F.lit(index.shard_count)))
    )
    probes = salted_join(
        checkpoint(probes),
        shards.select(F.col("shard").alias("home"), "replicas"),
        "home",
    )
    probes = probes.withColumn(
        "replica", F.pmod(F.xxhash64("digest", "line_no"), "replicas")
    )
    replicas = shards.withColumn(
        "replica", F.explode(index_range(F.col("replicas")))
    ).drop("replicas")
    cogrouped = probes.groupBy("home", "replica").cogroup(
        replicas.groupBy("shard", "replica")
    )
    common_lines = cogrouped.applyInArrow(probe_shard, "digest binary, line_no int")
    lines_to_drop = common_lines.groupBy("digest").agg(
        F.collect_list("line_no").alias("dropped")
    )
    return salted_join(rows, lines_to_drop, "digest", "left").withColumn(
        "dropped", F.coalesce("dropped", F.array())
    )
