"""Keep a warehouse table in sync with a stream of rows from side A."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, lit, struct
from pyspark.sql.streaming import StreamingQuery

from evenkeel.codes import DiffType, Direction, Side
from evenkeel.frames import conform_to_schema
from evenkeel.functions.columns import column, columns
from evenkeel.functions.digests import fast_hash
from evenkeel.functions.times import utc_now
from evenkeel.history.trail import ControlTable
from evenkeel.joins import join_on, semi_join_keys
from evenkeel.model import Policy
from evenkeel.operators import compare, resolve
from evenkeel.operators.merge import filter_new_rows
from evenkeel.operators.ranking import get_latest_per_key
from evenkeel.sources.warehouse import Transaction, Warehouse
from evenkeel.streaming.sink import ensure_table, start_stream
from evenkeel.twin import Twin


def get_batch_log_table(target: str) -> ControlTable:
    """Return the control table that logs insert and update counts for each batch applied to `target`."""
    schema = (
        "batch_id bigint, applied_at timestamp_ntz, inserted bigint, updated bigint"
    )
    return ControlTable(f"batch_log/{target}", schema)


def upsert_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    key: Sequence[str],
    sequence_by: Sequence[str],
    excluded: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert new keys and update changed rows; `excluded` columns keep the target's values.

    The latest row per key by `sequence_by` is applied, regardless of arrival order, with a row hash as the
    tiebreaker. The version applied to each key is tracked in the table `versions/<target>`.
    Each batch scans both tables without shuffling them and writes only the changes.
    """
    policy = Policy(Direction.A_TO_B)
    versions_table = f"versions/{target}"
    version = struct(
        *columns(sequence_by), fast_hash(stream_df.schema.fields).alias("_tie")
    )
    versioned_df = stream_df.withColumn("_version", version)

    def upsert_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = _advance_versions(txn, versions_table, batch_df, key)
        existing_df = semi_join_keys(txn.read(target), updates_df.select(*columns(key)))
        twin = Twin(target, updates_df, existing_df, tuple(key), tuple(excluded))
        diff_files, diff_counts = txn.stage_measured(
            compare.differences(twin), **compare.diff_type_counts()
        )
        diff_df = diff_files.read(txn.spark)
        inserted = diff_counts[DiffType.INSERT_TO_B]
        updated = diff_counts[DiffType.CONFLICT_CANDIDATE]
        changes_df = resolve.get_rows_to_write(twin, diff_df, policy, Side.B)
        if updated:
            txn.upsert(target, changes_df, resolve.differing_keys(twin, diff_df))
        elif inserted:
            txn.append(target, changes_df)
        _log_batch(txn, target, batch_id, inserted, updated)

    ensure_table(
        warehouse, versions_table, versioned_df.select(*columns(key), "_version").schema
    )
    return start_stream(versioned_df, warehouse, target, upsert_batch, trigger_interval)


def append_new_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: str,
    dedup_cols: Sequence[str],
    trigger_interval: str | None = None,
    event_time: str | None = None,
) -> StreamingQuery:
    """Append each distinct combination of `dedup_cols` that is not already in the target.

    Rows are deduplicated against the target itself, so no watermark limits how late a duplicate may arrive.
    If `event_time` names one of the columns, each batch reads only the target's row groups in its date range.
    """

    def append_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = txn.read(target)
        if event_time:
            existing_df = existing_df.filter(
                _build_event_date_filter(batch_df, event_time)
            )
        new_df = filter_new_rows(
            batch_df.select(*columns(dedup_cols)).distinct(), existing_df, dedup_cols
        )
        files, metrics = txn.stage_measured(
            conform_to_schema(new_df, existing_df.schema), rows=count("*")
        )
        if metrics["rows"]:
            txn.add(target, files)
        _log_batch(txn, target, batch_id, metrics["rows"], 0)

    return start_stream(stream_df, warehouse, target, append_batch, trigger_interval)


def _advance_versions(
    txn: Transaction, versions_table: str, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch's latest row per key where it is newer than the applied version, and record its version."""
    applied_df = semi_join_keys(
        txn.read(versions_table), batch_df.select(*columns(key))
    ).withColumnRenamed("_version", "_applied")
    latest_df = join_on(
        get_latest_per_key(batch_df, key, ["_version"]),
        applied_df,
        key,
        "left",
        null_safe=True,
    )
    newer_df = latest_df.filter("_applied IS NULL OR _applied < _version")
    files, metrics = txn.stage_measured(newer_df, before=count("_applied"))
    updates_df = files.read(txn.spark)
    if metrics["before"]:
        txn.upsert(
            versions_table,
            updates_df,
            updates_df.filter("_applied IS NOT NULL").select(*columns(key)),
        )
    else:
        txn.add(versions_table, files)
    return updates_df.drop("_version", "_applied")


def _build_event_date_filter(batch_df: DataFrame, event_time: str) -> Column:
    """Build a filter on the batch's date range that supports Parquet predicate pushdown.

    Null event times always pass, since no date range covers them.
    """
    time_col = column(event_time)
    min_date, max_date = batch_df.agg(
        F.min(time_col.cast("date")), F.max(time_col.cast("date"))
    ).first()
    dtype = batch_df.select(time_col).schema[0].dataType
    return time_col.isNull() | time_col.between(
        lit(min_date).cast(dtype), date_add(lit(max_date), 1).cast(dtype)
    )


def _log_batch(
    txn: Transaction, target: str, batch_id: int, inserted: int, updated: int
) -> None:
    record = {
        "batch_id": batch_id,
        "applied_at": utc_now(),
        "inserted": inserted,
        "updated": updated,
    }
    get_batch_log_table(target).append(txn, [record])
