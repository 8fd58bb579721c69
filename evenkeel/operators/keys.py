"""Key uniqueness checks, needed because data files do not enforce constraints. Null counts as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, struct, when

from evenkeel.codes import Side
from evenkeel.frames import aggregate_to_rows
from evenkeel.functions.columns import (
    any_of,
    column,
    columns,
    literal_columns,
    sum_or_zero,
)
from evenkeel.operators.compare import side_counts, union_sides
from evenkeel.twin import Twin


def key_profile(twin: Twin) -> DataFrame:
    """Return one row per side with exact `row_count`, `distinct_keys`, `null_key_rows` and `is_unique` values."""
    has_null_key = any_of(col.isNull() for col in columns(twin.key))

    def build_side_profile(side: Side) -> Column:
        row_count = F.col(f"rows_{side.lower()}")
        return struct(
            *literal_columns(side=side),
            sum_or_zero(row_count).alias("row_count"),
            count_if(row_count > 0).alias("distinct_keys"),
            sum_or_zero(when(has_null_key, row_count)).alias("null_key_rows"),
        )

    profiles = aggregate_to_rows(
        _count_rows_per_key(twin), map(build_side_profile, Side)
    )
    return profiles.withColumn(
        "is_unique", F.col("row_count") == F.col("distinct_keys")
    )


def repeated_keys(twin: Twin) -> DataFrame:
    """Return the keys that are duplicated on either side."""
    return (
        _count_rows_per_key(twin)
        .filter(greatest("rows_a", "rows_b") > 1)
        .select(*columns(twin.key))
    )


def describe_duplicate_keys(
    rows: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    received_column: str,
) -> DataFrame:
    """Return each duplicate key with its number of `versions`: 1 for exact duplicates, more for conflicting values."""
    versions = rows.groupBy(*columns([*key, *value_columns])).agg(
        count("*").alias("_rows"),
        F.min(column(received_column)).alias("_first"),
        F.max(column(received_column)).alias("_last"),
    )
    key_stats = versions.groupBy(*columns(key)).agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return key_stats.filter("row_count > 1")


def _count_rows_per_key(twin: Twin) -> DataFrame:
    return union_sides(twin, twin.key).groupBy(*columns(twin.key)).agg(*side_counts())
