"""Top-k selection of the most frequent keys, with a driver cost independent of the number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

_HASH_RANGE = 2**40
# Keys tied at the cutoff are sampled. The expected sample size is twice the remaining slots plus this margin.
_TIE_MARGIN = 100


def most_frequent(counts: DataFrame, k: int) -> list:
    """Return the top `k` keys of `counts(key, count)` by descending count, breaking ties by key hash.

    A plain top-k would fetch `k` rows from every partition. Instead, the cutoff is derived from a
    histogram of the counts and used to prefilter the keys. This scans `counts` twice.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*")).orderBy(desc("count")).limit(k)
    )
    tiebreaker = pmod(xxhash64("key"), lit(_HASH_RANGE)) / _HASH_RANGE
    remaining = k
    for count, num_keys in histogram.collect():
        if num_keys >= remaining:
            is_sampled = (col("count") == count) & (
                tiebreaker < (2 * remaining + _TIE_MARGIN) / num_keys
            )
            counts = counts.filter((col("count") > count) | is_sampled)
            break
        remaining -= num_keys
    return [
        row.key
        for row in counts.orderBy(desc("count"), tiebreaker, "key").limit(k).collect()
    ]
