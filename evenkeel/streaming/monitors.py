"""Streaming monitors for drift between the two sides.

No monitor sets a watermark, because late rows must still be counted. Where this makes state grow with the
number of keys, it is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from evenkeel.codes import IssueType, Side
from evenkeel.functions.columns import column, columns
from evenkeel.functions.gaps import gap_columns
from evenkeel.functions.times import truncate_to_hour, seconds_between
from evenkeel.history.conflicts import (
    DAILY_KEY,
    count_conflicts_by_day,
    sum_daily_counts,
)
from evenkeel.operators.compare import side_counts
from evenkeel.operators.ranking import get_latest_per_key
from evenkeel.sources.warehouse import Transaction, Snapshot, Warehouse
from evenkeel.streaming.sink import ensure_table, start_stream, state_on_disk

_BATCHES_PER_COMPACTION = 64


def match_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    key: Sequence[str],
    value_col: str,
    arrival_time: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track whether each key exists on both sides (column `side`) and has the same latest `value_col`.

    Each batch appends only the changed states; `get_current_matches` returns the latest state per key.
    Periodic compaction drops superseded states so that reads do not slow down over time.
    """
    stream_df = stream_df.withColumnRenamed("side", "_side")

    def get_latest_value(side: Side) -> Column:
        versions = when(
            col("_side") == side,
            struct(column(arrival_time), column(value_col).alias("value")),
        )
        return F.max(versions)["value"].alias(f"{value_col}_{side.lower()}")

    state = (
        when(col("rows_a") == 0, IssueType.MISSING_IN_A)
        .when(col("rows_b") == 0, IssueType.MISSING_IN_B)
        .when(
            column(f"{value_col}_a").eqNullSafe(column(f"{value_col}_b")), "IDENTICAL"
        )
        .otherwise("DIVERGENT")
    )
    states_df = stream_df.groupBy(*columns(key)).agg(
        *map(get_latest_value, Side), *side_counts()
    )
    states_df = states_df.select(
        *columns(key), state.alias("state"), *columns(states_df.columns[len(key) :])
    )

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    def append_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        txn.append(target, add_batch_id(batch_df, batch_id))
        if len(txn.files(target).paths) > _BATCHES_PER_COMPACTION:
            txn.replace(target, get_latest_per_key(txn.read(target), key, ["batch_id"]))

    ensure_table(warehouse, target, add_batch_id(states_df, 0).schema)
    with state_on_disk(warehouse.spark):
        return start_stream(
            states_df, warehouse, target, append_batch, trigger_interval
        )


def get_current_matches(tables: Snapshot, target: str, key: Sequence[str]) -> DataFrame:
    return get_latest_per_key(tables.read(target), key, ["batch_id"]).drop("batch_id")


def hourly_gap_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    event_time: str,
    arrival_time: str,
    late_threshold: timedelta = timedelta(hours=1),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain both sides' row counts, their difference and the late row count per event-time hour."""
    is_late = (
        seconds_between(column(event_time), column(arrival_time))
        > late_threshold.total_seconds()
    )
    counts_df = (
        stream_df.withColumnRenamed("side", "_side")
        .groupBy(truncate_to_hour(column(event_time)).alias("hour_start"))
        .agg(*side_counts(), count_if(is_late).alias("late_rows"))
    )
    gaps_df = counts_df.withColumns(gap_columns("rows_a", "rows_b"))
    gaps_df = gaps_df.select(
        "hour_start", "rows_a", "rows_b", "diff", "diff_pct", "late_rows"
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = txn.stage(batch_df).read(txn.spark)
        txn.upsert(target, hourly_df, hourly_df.select("hour_start"))

    ensure_table(warehouse, target, gaps_df.schema)
    return start_stream(gaps_df, warehouse, target, upsert_batch, trigger_interval)


def conflict_count_stream(
    conflicts_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    load_run_headers: Callable[[], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of logged conflicts per table, excluding dry runs.

    `load_run_headers` is called for every batch to pick up new runs. Each batch is aggregated per run before
    joining to the headers; a stream-static join would send all rows of a large run to one task.
    """

    def update_counts(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = txn.stage(
            count_conflicts_by_day(batch_df, load_run_headers())
        ).read(txn.spark)
        keys_df = increments_df.select(*DAILY_KEY)
        existing_df = txn.read(target).join(keys_df, list(DAILY_KEY), "left_semi")
        txn.upsert(
            target,
            sum_daily_counts(increments_df.unionByName(existing_df)),
            keys_df,
            primary_key=True,
        )

    schema = "logged_day date, table_name string, unresolved bigint, resolved bigint, forced bigint"
    ensure_table(warehouse, target, schema)
    return start_stream(
        conflicts_df, warehouse, target, update_counts, trigger_interval
    )
