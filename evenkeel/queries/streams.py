"""Streaming queries that replay a table in batches, restarting from the checkpoint between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.queries import shop
from evenkeel.sources.warehouse import TableFiles, Warehouse
from evenkeel.streaming import mirror, monitors
from evenkeel.streaming.replay import replay


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of side A's purchases into side B and return the final table."""
    purchases = shop.twin(spark, data_dir, shop.PURCHASE)
    warehouse = Warehouse.temporary(spark)
    with warehouse.draft() as draft:
        draft.put(
            "purchases",
            TableFiles(purchases.b.schema, (shop.path(data_dir, "purchase_b"),)),
        )
    replay(
        purchases.a,
        lambda stream_df: mirror.upsert_stream(
            stream_df,
            warehouse,
            "purchases",
            purchases.key,
            ["updated_date"],
            shop.AUDIT_TIMESTAMP_COLUMNS,
        ),
    )
    return warehouse.read("purchases")


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append side A's journal entries to side B exactly once, even if redelivered, and return the new rows."""
    journal = shop.twin(spark, data_dir, shop.EVENT_JOURNAL)
    warehouse = Warehouse.temporary(spark)
    with warehouse.draft() as draft:
        initial_files = draft.append("journal", journal.b)
    replay(
        journal.a,
        lambda stream_df: mirror.append_new_stream(
            stream_df, warehouse, "journal", journal.synced, event_time="logged_at"
        ),
    )
    return (
        warehouse.files("journal")
        .without(initial_files)
        .read(spark)
        .select(*journal.synced)
    )


def stream_two_sided_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both journals, tracking whether each key has arrived on both sides and whether its values match."""
    warehouse = Warehouse.temporary(spark)
    replay(
        shop.read(spark, data_dir, "event_journal"),
        lambda stream_df: monitors.match_stream(
            stream_df, warehouse, "matches", shop.JOURNAL_KEY, "caption", "received_at"
        ),
    )
    return monitors.get_current_matches(warehouse, "matches", shop.JOURNAL_KEY)


def stream_hourly_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the journal's row count gap per hour of event time, updating it as late data arrives."""
    warehouse = Warehouse.temporary(spark)
    replay(
        shop.read(spark, data_dir, "event_journal"),
        lambda stream_df: monitors.hourly_gap_stream(
            stream_df, warehouse, "hourly_gap", "logged_at", "received_at"
        ),
    )
    return warehouse.read("hourly_gap")


def stream_conflict_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the conflict log and count resolved and unresolved conflicts per table and day, excluding dry runs."""
    conflicts_df, run_headers_df = shop.read_all(
        spark, data_dir, "conflict_log", "run_header"
    )
    warehouse = Warehouse.temporary(spark)
    replay(
        conflicts_df.drop("pk_display", "value_a", "value_b"),
        lambda stream_df: monitors.conflict_count_stream(
            stream_df, warehouse, "daily_conflicts", lambda: run_headers_df
        ),
    )
    return warehouse.read("daily_conflicts")
