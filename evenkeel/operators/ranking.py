"""Row numbering and latest-row deduplication that never move a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from evenkeel.frames import from_records
from evenkeel.functions.columns import columns
from evenkeel.joins import join_on
from evenkeel.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which must have no ties."""
    sorted_df = _sort_into_partitions(df, order_by)
    offsets, preceding_rows = [], 0
    for extent in sorted(_get_partition_extents(sorted_df, []).collect()):
        offsets.append(
            {
                "_slice": extent["_slice"],
                "_shift": preceding_rows + 1 - extent["_first"],
            }
        )
        preceding_rows += extent["_size"]
    partition_offsets_df = broadcast(
        from_records(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    return _apply_row_offsets(
        sorted_df.join(partition_offsets_df, "_slice"), df.columns, output_col
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. A large group can span several partitions."""
    sorted_df = _sort_into_partitions(df, [*group_cols, *order_by])
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offset = running_count - col("_size") + 1 - col("_first")
    offsets_df = _get_partition_extents(sorted_df, group_cols).select(
        *group_cols, "_slice", offset.alias("_shift")
    )
    return _apply_row_offsets(
        join_on(
            sorted_df, offsets_df, [*group_cols, "_slice"], "inner", null_safe=True
        ),
        df.columns,
        output_col,
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Unlike a window, this pre-aggregates hot keys before the shuffle."""
    latest_row = max_by(struct(*columns(df.columns)), struct(*columns(order_by)))
    return (
        df.groupBy(*columns(key_cols))
        .agg(latest_row.alias("_latest"))
        .select("_latest.*")
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions, adding the partition ID and a row ID that is consecutive within each.

    The result is materialized because the range boundaries are sampled and could change on recomputation.
    """
    id_cols = {"_slice": spark_partition_id(), "_tick": monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def _get_partition_extents(
    sorted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return sorted_df.groupBy("_slice", *group_cols).agg(
        F.min("_tick").alias("_first"), count("*").alias("_size")
    )


def _apply_row_offsets(
    df: DataFrame, column_names: Sequence[str], output_col: str
) -> DataFrame:
    return df.select(
        *columns(column_names), (col("_tick") + col("_shift")).alias(output_col)
    )
