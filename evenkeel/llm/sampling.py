"""Size-limited stratified sampling and fold assignment for train/test splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, map_from_arrays, pmod, xxhash64

from evenkeel.errors import InvalidParameter

_HASH_RANGE = 2**40
# Class sizes include duplicates but the sample is deduplicated, so oversample before applying the quota.
_OVERSAMPLING_FACTOR = 3


@dataclass(frozen=True)
class Sample:
    """The sampled rows and the per-class row counts of the full input."""

    rows: DataFrame
    class_sizes: dict[object, int]


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` equals `fold`. A null id is in no fold."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> Sample:
    """Sample at most `max_rows` distinct labelled rows, with an equal quota for each class.

    Rows are selected by content hash, so the sample is independent of row order and partitioning.
    Only a small multiple of the quota is shuffled.
    """
    labelled = df.filter(col(label_col).isNotNull())
    class_sizes = dict(
        sorted(labelled.groupBy(label_col).count().limit(max_rows + 1).collect())
    )
    if len(class_sizes) > max_rows:
        raise InvalidParameter(
            f"{label_col} has more classes than the {max_rows} rows of the sample"
        )
    if not class_sizes:
        return Sample(labelled, class_sizes)
    quota = max_rows // len(class_sizes)
    fractions = [
        min(1.0, _OVERSAMPLING_FACTOR * quota / size) for size in class_sizes.values()
    ]
    fraction = map_from_arrays(lit(list(class_sizes)), lit(fractions))[col(label_col)]
    sample_key = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy(sample_key))
    sampled = (
        labelled.filter(sample_key < fraction)
        .distinct()
        .withColumn("_place", row_number)
    )
    return Sample(sampled.filter(col("_place") <= quota).drop("_place"), class_sizes)
