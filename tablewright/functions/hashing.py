"""Seeded pseudo-random values that depend on a row's keys alone.

Unlike ``rand()``, they are the same after a repartition or a retried task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import ColumnOrName, column

PORTABLE_HASH_RANGE = 2**32


def portable_hash(seed: int, key: ColumnOrName) -> Column:
    """The first 32 bits of the MD5 of ``<seed>:<key>``, which any other tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """A 64-bit hash of the keys; different purposes give independent values."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def seeded_uniform(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """A uniform number strictly between 0 and 1."""
    return (F.shiftrightunsigned(seeded_hash(seed, purpose, *keys), 12) + 0.5) / float(
        2**52
    )
