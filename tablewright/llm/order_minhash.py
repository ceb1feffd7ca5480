"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford 2019) as Spark expressions, without a shuffle.

Each k-mer is tagged with its occurrence index. For each of several random permutations, the smallest few tagged
k-mers are listed in text order and hashed as a tuple. Two texts match on a tuple only if they share those k-mers in
the same order, so unlike plain MinHash the signature is sensitive to reordered and repeated passages.

The permutations are rotations of one hash: permutation j starts at the j-th of a set of evenly spaced points on the
hash ring. Each is uniformly random on its own, and all of them share a single sort.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import (
    count_leading,
    index_range,
    let,
    text_or_empty,
    split_words,
)

_DIGITS = 8
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``k`` words or characters."""

    k: int = 5
    tuple_size: int = 2
    tuples: int = 32
    unit: Literal["word", "character"] = "word"

    def fingerprint(self, text: Column) -> Column:
        """Return the signature of the full text, as eight hexadecimal digits per tuple.

        A k-mer starts at every token and trailing k-mers are shorter, so even a single token has a signature. Null
        texts and texts without tokens get an all-zero signature.
        """
        tokens = (
            split_words(text)
            if self.unit == "word"
            else F.regexp_extract_all(text, F.lit("(?s)."), 0)
        )
        zero_signature = F.lit("0" * _DIGITS * self.tuples)

        def compute_signature(kmers: Column) -> Column:
            return F.when(
                F.size(kmers) > 0,
                let(_build_hash_ring(kmers), lambda ring: self._sign(kmers, ring)),
            ).otherwise(zero_signature)

        return let(let(tokens, self._kmers), compute_signature)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching tuples in two fingerprints: 1 for identical texts, lower with more edits."""
        starts = range(1, _DIGITS * self.tuples, _DIGITS)
        matches = F.array(
            *[
                F.substring(left, start, _DIGITS) == F.substring(right, start, _DIGITS)
                for start in starts
            ]
        )
        return F.when(
            left.isNotNull() & right.isNotNull(),
            F.size(F.array_remove(matches, False)) / self.tuples,
        )

    def _kmers(self, tokens: Column) -> Column:
        def hash_kmer(token: Column, position: Column) -> Column:
            return F.xxhash64(
                token,
                *[F.get(tokens, position + offset) for offset in range(1, self.k)]
            )

        return F.transform(tokens, hash_kmer)

    def _sign(self, kmers: Column, ring: Column) -> Column:
        def hash_tuple(start_index: Column) -> Column:
            smallest = [
                ring[(start_index + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            ]
            positions = F.array(
                *[entry.bitwiseAND(_POSITION_MASK).cast("int") for entry in smallest]
            )
            digest = F.xxhash64(
                F.transform(F.sort_array(positions), lambda i: kmers[i])
            )
            return F.lpad(
                F.hex(F.shiftrightunsigned(digest, 64 - 4 * _DIGITS)), _DIGITS, "0"
            )

        def hash_tuple_at_origin(origin: Column) -> Column:
            return let(count_leading(ring, lambda entry: entry < origin), hash_tuple)

        origins = F.array(
            *[
                F.lit(2**64 * rotation // self.tuples - 2**63).cast("bigint")
                for rotation in range(self.tuples)
            ]
        )
        return F.lower(F.array_join(F.transform(origins, hash_tuple_at_origin), ""))


def with_fingerprints(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash(), text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column with that name.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value. Null, empty
    and blank texts get all zeros. The cost is O(n log n) for a text of n tokens. Empty input produces empty output.
    """
    return docs.withColumn(
        "fingerprint", sketch.fingerprint(text_or_empty(text_column))
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return k-mer occurrences sorted by hash, each packed into one integer: hash in the high bits, position in the low."""

    def pack_entry(kmer: Column, occurrence: Column, position: Column) -> Column:
        return (
            F.xxhash64(kmer, occurrence).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)
        )

    def encode_occurrences(sorted_kmers: Column) -> Column:
        def is_run_boundary(i: Column) -> Column:
            return ~F.get(sorted_kmers, i).kmer.eqNullSafe(
                F.get(sorted_kmers, i - 1).kmer
            )

        def encode_runs(boundaries: Column) -> Column:
            def encode_run(run_index: Column) -> Column:
                indices = F.sequence(
                    boundaries[run_index], boundaries[run_index + 1] - 1
                )
                return F.transform(
                    indices,
                    lambda i, occurrence: pack_entry(
                        sorted_kmers[i].kmer, occurrence, sorted_kmers[i].at
                    ),
                )

            return F.flatten(
                F.transform(index_range(F.size(boundaries) - 1), encode_run)
            )

        return let(
            F.filter(index_range(F.size(kmers) + 1), is_run_boundary), encode_runs
        )

    indexed_kmers = F.transform(
        kmers, lambda kmer, i: F.struct(kmer.alias("kmer"), i.alias("at"))
    )
    first_occurrences = F.transform(
        kmers, lambda kmer, i: pack_entry(kmer, F.lit(0), i)
    )
    all_distinct = F.size(F.array_distinct(kmers)) == F.size(kmers)
    return F.sort_array(
        F.when(all_distinct, first_occurrences).otherwise(
            let(F.sort_array(indexed_kmers), encode_occurrences)
        )
    )
