"""Select the most frequent entries of an arbitrarily large table to fit a fixed broadcast size budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 4


def compute_frequency_cutoff(
    counts_df: DataFrame, budget: int, size: Column | int = 1
) -> int:
    """Return a ``uses`` cutoff such that the rows above it have a total size within ``budget``, or 0 if all rows fit.

    Only a histogram of a few hundred buckets is collected. A sort with a limit would instead send up to the limit's
    row count from every partition to a single task.
    """
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2("uses"))
    for _, max_uses, bucket_size in sorted(
        counts_df.groupBy(bucket).agg(F.max("uses"), F.sum(F.lit(size))).collect(),
        reverse=True,
    ):
        budget -= bucket_size
        if budget < 0:
            return max_uses
    return 0
