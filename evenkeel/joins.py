"""Join utilities: null-safe joins, salted joins for skewed keys, and Bloom-filtered semi and anti joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from evenkeel.frames import unique_column_name
from evenkeel.functions.columns import all_of, column, columns, single_bit_mask
from evenkeel.twin import is_comparable_type

# Maximum number of hot keys reported by the top-k sketch. Any other key accounts for under 0.5% of the rows.
_HOT_KEYS = 200
_SKETCH_SIZE = 1000

# Salt buckets are assigned to tasks at random, so they must be much smaller than a partition to balance the load.
_PIECES_PER_TASK = 32

# Maximum Bloom filter size in 64-bit words. Keeps the false positive rate low for up to about ten million keys.
_BLOOM_WORDS = 1 << 20


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on columns of the same name (inner, left, semi or anti), preserving the column order of `left`."""
    right_aliases = {
        name: unique_column_name(left, f"_right_{i}") for i, name in enumerate(on)
    }
    key_pairs = [(column(name), column(alias)) for name, alias in right_aliases.items()]
    condition = all_of(x.eqNullSafe(y) if null_safe else x == y for x, y in key_pairs)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with few rows per key (inner, left, semi or anti).

    If the lookup is under the session's broadcast threshold, Spark broadcasts it and does not shuffle
    `df`. Otherwise one extra pass detects the hot keys, unless `salts` is provided. Each hot key is
    salted in proportion to its frequency, and only the lookup rows for hot keys are replicated.
    """
    if salts is None and not fits_broadcast(lookup):
        salts = compute_hot_key_salts(df, on)
    if not salts:
        return join_on(df, lookup, on, how, null_safe)

    key_hash = _key_hash(df, on)
    salt_col = unique_column_name(df, "_salt")
    salt_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salts.items())})"
    )
    salt_count = when(key_hash.isin(list(salts)), salt_map[key_hash]).otherwise(1)
    hashable_cols = columns(
        field.name for field in df.schema if is_comparable_type(field.dataType)
    )
    # Use a deterministic salt so that a retried task sends each row to the same partition as before.
    # Including the partition ID also spreads out exact duplicates.
    salted = df.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *hashable_cols), salt_count)
    )
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1)))
    return join_on(salted, replicated, [*on, salt_col], how, null_safe).drop(salt_col)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because a broadcast join would collect one side on the driver."""
    return df.hint("merge")


def compute_hot_key_salts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return salt counts by key hash for keys that would fill at least half an average shuffle partition."""
    hashes = df.select(xxhash64(*columns(on)).alias("key"))
    row_count, top_keys = hashes.selectExpr(
        "count(*)", f"approx_top_k(key, {_HOT_KEYS}, {_SKETCH_SIZE})"
    ).first()
    rows_per_task = row_count / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    load_by_key = {key: count / rows_per_task for key, count in top_keys or []}
    return {
        key: math.ceil(load * _PIECES_PER_TASK)
        for key, load in load_by_key.items()
        if load >= 0.5
    }


def semi_join_keys(df: DataFrame, keys: DataFrame, null_safe: bool = True) -> DataFrame:
    """Return the rows that match `keys` on all its columns, shuffling almost none of the unmatched rows."""
    candidates = df if fits_broadcast(keys) else apply_bloom_filter(df, keys)
    return join_on(candidates, keys, keys.columns, "left_semi", null_safe)


def anti_join_keys(df: DataFrame, keys: DataFrame, null_safe: bool = True) -> DataFrame:
    """Return the rows with no match in `keys`. For large key sets, scan `df` twice to avoid a full shuffle."""
    if fits_broadcast(keys):
        return join_on(df, keys, keys.columns, "left_anti", null_safe)
    return apply_bloom_filter(df, keys, "left_anti").union(
        join_on(
            apply_bloom_filter(df, keys), keys, keys.columns, "left_anti", null_safe
        )
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return all rows that match `keys` plus some false positives, or the remaining rows with `left_anti`.

    The keys are aggregated into a blocked Bloom filter of bounded size, so it can always be broadcast and
    `df` is never shuffled. Too many keys saturate it and add false positives, which only affects performance.
    """
    key_hash = _key_hash(df, keys.columns)
    word_index = pmod(shiftright(key_hash, 12), lit(_BLOOM_WORDS))
    mask = single_bit_mask(key_hash).bitwiseOR(single_bit_mask(shiftright(key_hash, 6)))
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom = broadcast(
        keys.groupBy(word_index).agg(bit_or(mask)).toDF(word_col, bits_col)
    )
    return df.join(
        bloom,
        (word_index == col(word_col)) & (mask.bitwiseAND(col(bits_col)) == mask),
        how,
    )


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key. Hashes depend on the data type, so both sides of a join are cast to the types in `df`."""
    fields = df.select(*columns(on)).schema.toNullable()
    return xxhash64(*(column(field.name).try_cast(field.dataType) for field in fields))


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total input size since it multiplies sizes for joins."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_bytes)
