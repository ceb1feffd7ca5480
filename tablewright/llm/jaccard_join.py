"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis 2012).

When all sets are sorted in the same global order, two similar sets must share a shingle in their prefixes. Texts with
the same prefix and set size form a group, and all groups whose prefix contains a given shingle form its bucket. Group
pairs within a bucket are filtered, and only the remaining ones are expanded into text pairs and verified on full sets.

Identical texts are treated as a single node. Shingles are compared as 64-bit hashes and texts as 128-bit digests.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.llm.batches import SMALL_BATCH_CONF
from tablewright.llm.columns import nest_columns, text_or_empty, unnest_columns
from tablewright.llm.components import connected_components
from tablewright.llm.shingles import find_common_shingles, iter_shingle_sets
from tablewright.operators.joins import (
    apply_bloom_filter,
    salt_hot_keys,
    salted_join,
    with_bloom_filter_match,
)
from tablewright.session import session_settings
from tablewright.workspace import checkpoint_and_release, release_finished_shuffles

_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Up to ``ordered_shingles`` common shingles are broadcast and sorted last. This affects performance, not results.
    """

    width: int = 5
    threshold: float = 0.8
    ordered_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1.")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that borderline pairs are compared using integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes with ``overlap`` shared shingles meet the threshold."""
        return self.ratio.denominator * overlap >= self.ratio.numerator * (
            size + other_size - overlap
        )


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated. The threshold is
    inclusive. Duplicate rows are preserved. Rows with null ids are matched normally, but ``component_id`` is null only
    if every id in the component is null. Empty input produces empty output, and other input columns are ignored.
    """
    members = _PrefixJoin(docs, similarity, id_column, text_column).classes()
    component_ids = (
        members.filter("size > 0").groupBy("root").agg(F.min("id").alias("first"))
    )
    return salted_join(members, component_ids, "root", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id (nulls last) in each connected component.

    Duplicate rows are reduced to one. Rows without words belong to no component and are all preserved, as in
    ``near_duplicate_components``. Only candidate duplicates are shuffled.
    """
    members = (
        _PrefixJoin(docs, similarity, id_column, text_column)
        .classes()
        .filter("size > 0")
    )
    duplicate_components = (
        members.groupBy("root").count().filter("count > 1").select("root")
    )
    roots = checkpoint_and_release(
        salted_join(members, duplicate_components, "root")
        .select("digest", "root")
        .distinct()
    )
    rank = F.struct(
        F.isnull(quoted(id_column)),
        quoted(id_column),
        _digest(text_or_empty(text_column)),
    )
    rows = nest_columns(docs, digest=_digest(text_or_empty(text_column)), rank=rank)
    rows = with_bloom_filter_match(rows, roots.select("digest"), "suspect")
    candidates = checkpoint_and_release(
        salted_join(rows.filter("suspect"), roots, "digest", "left")
    )
    deduplicated = (
        candidates.dropna(subset="root")
        .groupBy("root")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    unmatched = (
        rows.filter("NOT suspect")
        .select("row")
        .union(candidates.filter(F.isnull("root")).select("row"))
    )
    return unnest_columns(unmatched.union(deduplicated.select("row")))


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

    Each text is identified by the smallest id among its exact duplicates. The output is quadratic in the size of a
    near-duplicate cluster, so prefer ``near_duplicate_components`` when only cluster membership is needed.
    """
    join = _PrefixJoin(docs, similarity, id_column, text_column)
    matches = join.all_links()
    for side in ("left", "right"):
        canonical_ids = join.rows.groupBy(F.col("digest").alias(side)).agg(
            F.min("id").alias(f"{side}_id")
        )
        matches = salted_join(checkpoint_and_release(matches), canonical_ids, side)
    ids = F.sort_array(F.array("left_id", "right_id"))
    return matches.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard")


class _PrefixJoin:
    """Checkpointed intermediate DataFrames for one similarity join.

    ``rows`` holds per-document metadata. ``entries`` has one row per group in each bucket with multiple texts.
    ``members`` lists the distinct texts in these groups.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
    ):
        self.similarity = similarity
        texts = docs.select(
            F.col(quoted(id_column)).alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        self.texts = texts.withColumn("digest", _digest(F.col("text")))
        with session_settings(docs.sparkSession, SMALL_BATCH_CONF):
            features = checkpoint_and_release(_with_prefixes(self.texts, similarity))
        self.entries = checkpoint_and_release(_build_bucket_entries(features))
        # Drop the prefixes: they dominate the checkpoint size and are no longer needed.
        self.rows = checkpoint_and_release(features.select("id", "size", "digest"))
        distinct_texts = features.select("group", "digest", "bitmap").dropDuplicates(
            ["digest"]
        )
        self.members = checkpoint_and_release(
            distinct_texts.join(self.entries.select("group").distinct(), "group")
        )
        release_finished_shuffles(docs.sparkSession)

    def classes(self) -> DataFrame:
        """Return each document's ``id``, ``size`` and ``digest``, and the ``root`` digest of its connected component.

        This takes far fewer comparisons than finding all matches. The first pass compares each text with one pivot per
        bucket, which connects entire near-duplicate clusters. The second checks only pairs from different components.
        """
        initial_components = connected_components(
            self._links(self._pivot_pairs()).drop("jaccard")
        )
        release_finished_shuffles(initial_components.sparkSession)
        cross_edges = self._links(
            self._pairs_across(self._members_with_root(initial_components))
        ).drop("jaccard")
        roots = connected_components(initial_components.union(cross_edges)).toDF(
            "digest", "root"
        )
        release_finished_shuffles(roots.sparkSession)
        with_roots = salted_join(self.rows, roots, "digest", "left")
        return checkpoint_and_release(
            with_roots.withColumn("root", F.coalesce("root", "digest"))
        )

    def all_links(self) -> DataFrame:
        """Return all matching digest pairs as ``left``, ``right`` and ``jaccard``."""
        return self._links(
            self._pairs_across(self.members.withColumn("root", F.col("digest")))
        )

    def _members_with_root(self, components: DataFrame) -> DataFrame:
        with_roots = self.members.join(
            components.toDF("digest", "root"), "digest", "left"
        )
        return checkpoint_and_release(
            with_roots.withColumn("root", F.coalesce("root", "digest"))
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each bucket's texts with a pivot text from its most typical group (fewest rare shingles)."""
        pivots = self.entries.groupBy("shingle").agg(
            F.min_by(_entry_struct(), F.struct("rare", "group")).alias("other")
        )
        groups = salted_join(
            self.entries.select("shingle", _entry_struct().alias("one")),
            pivots,
            "shingle",
        )
        groups = groups.filter(self._may_link()).select(
            "one.group", F.col("other.group").alias("pivot")
        )
        representatives = self.members.groupBy(F.col("group").alias("pivot")).agg(
            F.min("digest").alias("right")
        )
        groups = salted_join(
            checkpoint_and_release(groups.distinct()), representatives, "pivot"
        )
        return salted_join(self.members, groups, "group").select(
            F.col("digest").alias("left"), "right"
        )

    def _pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all candidate text pairs with different roots, without self-joining a bucket's largest component."""
        entries = self.entries.join(members.select("group", "root").distinct(), "group")
        root_counts = entries.groupBy("shingle", "root").count().groupBy("shingle")
        bucket_stats = root_counts.agg(
            F.max(F.struct("count", "root")).root.alias("main"),
            F.count("*").alias("roots"),
        )
        entries = salted_join(entries, bucket_stats.filter("roots > 1"), "shingle")
        entries = entries.select(
            "shingle",
            _entry_struct("root").alias("one"),
            F.expr("root = main AS in_main"),
        )
        entries = checkpoint_and_release(entries)

        # In the smaller of two matching sets, the first shared shingle must fall within the indexing prefix:
        # the prefix needed to match a set of the same size.
        size = F.col("one.size")
        in_index_prefix = self.similarity.reached(
            size - F.col("one.position"), size, size
        )
        in_main = F.col("in_main")
        other_sides = entries.filter(in_index_prefix & ~in_main), entries.filter(
            ~in_main
        )
        indexed_non_main, non_main = (
            side.select("shingle", F.col("one").alias("other")) for side in other_sides
        )
        pairs = salted_join(entries, indexed_non_main, "shingle")
        pairs = pairs.union(
            salted_join(entries.filter(in_index_prefix & in_main), non_main, "shingle")
        )
        pairs = pairs.filter(
            (F.col("one.root") != F.col("other.root")) & self._may_link()
        )
        join_keys = [
            F.struct(f"{side}.group", f"{side}.root") for side in ("one", "other")
        ]
        pairs = pairs.select(
            F.least(*join_keys).alias("one"), F.greatest(*join_keys).alias("other")
        )
        pairs = checkpoint_and_release(pairs.distinct())
        for side, name in (("one", "left"), ("other", "right")):
            pairs = pairs.join(
                members.select(
                    F.struct("group", "root").alias(side), F.col("digest").alias(name)
                ),
                side,
            )
        return pairs.select("left", "right")

    def _may_link(self) -> Column:
        """Build the size, positional (Xiao 2008) and bitmap (Sandes 2020) filter for group pairs in a bucket."""
        left, right = F.col("one"), F.col("other")
        hamming_distance = sum(
            F.bit_count(left.bitmap[word].bitwiseXOR(right.bitmap[word]))
            for word in range(_BITMAP_WORDS)
        )
        max_overlap = F.least(
            left["size"] - left.position,
            right["size"] - right.position,
            (left["size"] + right["size"] - hamming_distance) / 2,
        )
        return self.similarity.reached(max_overlap, left["size"], right["size"])

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate digest pairs against their full shingle sets.

        Hashed shingles are larger than the source text and do not compress. Each join side therefore shuffles only
        the raw texts it needs, and the shingle sets are recomputed after the join.
        """
        pairs = checkpoint_and_release(pairs.filter("left != right"))
        release_finished_shuffles(pairs.sparkSession)
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", F.lit(1.0))
        texts = {}
        for side in ("left", "right"):
            side_texts = self.texts.select(
                F.col("digest").alias(side), F.col("text").alias(f"{side}_text")
            )
            candidate_texts = apply_bloom_filter(
                side_texts, pairs.select(side)
            ).dropDuplicates([side])
            pairs, texts[side] = salt_hot_keys(
                pairs, [side], candidate_texts, [side], f"{side}_salt"
            )
        text_pairs = pairs.join(texts["left"], ["left", "left_salt"]).join(
            texts["right"], ["right", "right_salt"]
        )
        compared = text_pairs.select(
            "left", "right", _set_sizes(self.similarity.width).alias("sizes")
        )
        with session_settings(pairs.sparkSession, SMALL_BATCH_CONF):
            sizes = checkpoint_and_release(compared.select("left", "right", "sizes.*"))
        overlap, left_size, right_size = map(
            F.col, ("overlap", "left_size", "right_size")
        )
        matches = sizes.filter(self.similarity.reached(overlap, left_size, right_size))
        return matches.select(
            "left",
            "right",
            (overlap / (left_size + right_size - overlap)).alias("jaccard"),
        )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _entry_struct(*extra_columns: str) -> Column:
    return F.struct("group", "size", "position", "bitmap", *extra_columns)


def _set_sizes(width: int) -> Column:
    """Return the intersection size and individual sizes of the ``left_text`` and ``right_text`` shingle sets."""

    @F.arrow_udf("overlap bigint, left_size bigint, right_size bigint")
    def compute_set_sizes(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = list(iter_shingle_sets(texts.dictionary, width))
        pairs = [
            (sets[left], sets[right])
            for left, right in texts.indices.to_numpy().reshape(2, -1).T
        ]
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
        return pa.array(
            sizes,
            pa.struct(
                dict.fromkeys(("overlap", "left_size", "right_size"), pa.int64())
            ),
        )

    return compute_set_sizes("left_text", "right_text")


def _with_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle set's ``size``, ``rare`` shingle count, ``prefix``, ``bitmap`` and ``group``."""
    width, ratio = similarity.width, similarity.ratio
    # Append a zero-frequency sentinel so that searchsorted always returns a valid index.
    with_sentinels = zip(
        find_common_shingles(texts.select("text"), width, similarity.ordered_shingles),
        (np.iinfo(np.int64).max, 0),
    )
    frequency_table = texts.sparkSession.sparkContext.broadcast(
        [np.append(values, sentinel) for values, sentinel in with_sentinels]
    )

    @F.arrow_udf("size bigint, rare bigint, prefix array<bigint>, bitmap array<bigint>")
    def compute_features(batch: pa.Array) -> pa.Array:
        common_shingles, frequencies = frequency_table.value
        sizes = []
        rare_counts = []
        prefixes = []
        bitmaps = []
        for shingles in iter_shingle_sets(batch, width):
            indices = common_shingles.searchsorted(shingles)
            weights = frequencies[indices] * (common_shingles[indices] == shingles)
            sizes.append(len(shingles))
            rare_counts.append(len(shingles) - np.count_nonzero(weights))
            prefix_length = len(shingles) - math.ceil(ratio * len(shingles)) + 1
            prefixes.append(shingles[weights.argsort(kind="stable")[:prefix_length]])
            parities = (
                np.bincount(
                    shingles % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS
                )
                & 1
            )
            bitmaps.append(np.packbits(parities).view(np.int64))
        count_arrays = [pa.array(values, pa.int64()) for values in (sizes, rare_counts)]
        list_arrays = [
            pa.array(values, pa.list_(pa.int64())) for values in (prefixes, bitmaps)
        ]
        return pa.StructArray.from_arrays(
            count_arrays + list_arrays, ["size", "rare", "prefix", "bitmap"]
        )

    features = texts.select(
        "id", "digest", compute_features("text").alias("set")
    ).select("id", "digest", "set.*")
    return features.withColumn("group", F.xxhash64("size", "prefix"))


def _build_bucket_entries(features: DataFrame) -> DataFrame:
    """Return one row per group in each bucket with multiple texts.

    Buckets with the same documents are deduplicated, keeping the one with the lowest prefix position. A group's
    bitmap is null unless all of its members share the same bitmap.
    """
    postings = features.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")
    shared_shingles = checkpoint_and_release(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    release_finished_shuffles(features.sparkSession)
    members = apply_bloom_filter(postings, shared_shingles).withColumn(
        "member", F.xxhash64("digest")
    )
    buckets = (
        members.select("shingle", "member", "position").distinct().groupBy("shingle")
    )
    buckets = buckets.agg(
        F.struct(
            F.count("*").alias("texts"), F.min("member"), F.bit_xor("member")
        ).alias("roster"),
        F.min("position").alias("position"),
    )
    unique_buckets = (
        buckets.filter("roster.texts > 1")
        .groupBy("roster")
        .agg(F.min_by("shingle", "position").alias("shingle"))
    )
    bucket_keys = checkpoint_and_release(unique_buckets.select("shingle"))
    entries = (
        apply_bloom_filter(postings, bucket_keys)
        .groupBy("shingle", "group", "size", "position")
        .agg(
            F.min("rare").alias("rare"),
            F.when(F.min("bitmap") == F.max("bitmap"), F.min("bitmap")).alias("bitmap"),
        )
    )
    return entries.join(bucket_keys, "shingle")
