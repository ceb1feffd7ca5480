"""Token counting with a cache keyed by content digest and tokenizer version digest."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import iter_slices
from tablewright.llm.columns import nest_columns, text_or_empty, unnest_columns
from tablewright.llm.tokenizer import TokenizerFile
from tablewright.operators.joins import apply_bloom_filter, salted_join
from tablewright.sources.folders import Location
from tablewright.workspace import checkpoint

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_path: str,
    normalize: Callable[[Column], Column] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with ``n_bytes``, ``n_tokens`` and ``cached`` (whether the count was a cache hit).

    Only distinct texts missing from the cache are tokenized, and their counts are appended to it. The cache is
    append-only and can be shared by any number of tokenizers and concurrent runs. Tokens are counted on the
    normalized text. By default, normalization only maps null to the empty string, because a byte-level tokenizer
    distinguishes all other texts. Pass ``normalize`` to share a cache entry between texts that differ only in ways
    the tokenizer ignores.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows are preserved but tokenized
    once. Empty input produces empty output. Other input columns, including their nulls, are preserved unless an output
    column has the same name.
    """
    text = text_or_empty(text_column)
    normalized_text = F.coalesce(normalize(text), F.lit("")) if normalize else text
    digest = F.unhex(F.sha2(normalized_text, 256))
    keyed_docs = checkpoint(
        nest_columns(
            docs,
            without=text_column,
            digest=digest,
            n_bytes=F.octet_length(text).cast("bigint"),
        )
    )

    cache = (
        Location(docs.sparkSession, cache_path)
        / f"tokenizer={tokenizer.version_digest()}"
    )
    cache.make_folder()
    reader = docs.sparkSession.read.schema(_CACHE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    digests = keyed_docs.select("digest").distinct()
    cache_entries = apply_bloom_filter(
        reader.parquet(cache.path), digests
    ).dropDuplicates(["digest"])
    lookup_results = checkpoint(digests.join(cache_entries, "digest", "left"))
    misses = lookup_results.filter(F.isnull("n_tokens")).select("digest")
    counts = lookup_results.dropna().withColumn("cached", F.lit(True))
    if not misses.isEmpty():
        texts = apply_bloom_filter(
            docs.select(digest.alias("digest"), normalized_text.alias("text")), misses
        )
        run_path = (cache / f"run-{uuid.uuid4().hex}").path
        _encode(
            texts.dropDuplicates(["digest"]).join(misses, "digest"), tokenizer
        ).write.parquet(run_path)
        counts = counts.unionByName(
            reader.parquet(run_path).withColumn("cached", F.lit(False))
        )
    return unnest_columns(
        salted_join(keyed_docs, counts, "digest", "left"),
        "n_bytes",
        "n_tokens",
        "cached",
    )


def _encode(misses: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = tokenizer.for_tasks(misses.sparkSession)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_lengths = pa.concat_arrays(
                [
                    pc.binary_length(get_encoder().encode(texts))
                    for texts in iter_slices(batch["text"])
                ]
            )
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": pc.divide(byte_lengths, 4)}
            )

    return misses.mapInArrow(count_batch_tokens, _CACHE_SCHEMA)
