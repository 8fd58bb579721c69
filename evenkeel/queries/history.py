"""Reporting and maintenance jobs for the run history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from evenkeel.codes import RunType
from evenkeel.frames import conform_to_schema
from evenkeel.functions.times import timestamp_literal
from evenkeel.history import conflicts, forecast, retention, runs
from evenkeel.history.trail import CONFLICT_LOG, RUN_HEADER, RUN_LOG, SYNC_CONFIG
from evenkeel.operators.resolve import WRITE_COUNTERS
from evenkeel.plans.dictionary import get_foreign_key_links
from evenkeel.queries import shop
from evenkeel.sources.warehouse import Warehouse

_FORECAST_FROM = datetime(2025, 10, 1)

_RUN_STATUS = """log_id bigint, run_id bigint, run_start timestamp_ntz, dry_run string, list_order bigint,
    table_name string, status string, inserted_a_to_b bigint, inserted_b_to_a bigint, updated_a_to_b bigint,
    updated_b_to_a bigint, error_message string"""


def purge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention to a stored copy of the history and report what was purged."""
    warehouse = shop.create_seeded_warehouse(
        spark, data_dir, RUN_HEADER, RUN_LOG, CONFLICT_LOG
    )
    return retention.purge(warehouse, keep_days=90, as_of=shop.EXTRACT_TIME)


def reset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a stored copy of the configuration and history tables, reporting row counts before and after."""
    return retention.reset_control_tables(
        shop.create_seeded_warehouse(
            spark, data_dir, SYNC_CONFIG, RUN_HEADER, RUN_LOG, CONFLICT_LOG
        )
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and processing order of each table in the latest SYNC_ALL run."""
    headers_df, log_df = _read_headers_and_log(spark, data_dir)
    run_id = (
        headers_df.filter(col("run_type") == RunType.SYNC_ALL)
        .agg(F.max("run_id"))
        .first()[0]
    )
    if run_id is None:
        return conform_to_schema(log_df.filter(lit(False)), _RUN_STATUS)
    header, tables_df = runs.get_run_details(headers_df, log_df, run_id)
    header_columns = {
        "run_start": timestamp_literal(header.start_date),
        "dry_run": lit(header.dry_run),
    }
    return conform_to_schema(tables_df.withColumns(header_columns), _RUN_STATUS)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten runs with their counts of successful and failed tables."""
    latest_runs_df = runs.get_latest_runs(*_read_headers_and_log(spark, data_dir))
    return latest_runs_df.select(
        "run_id",
        "run_type",
        "start_date",
        "total_tables",
        "tables_success",
        "tables_failed",
    )


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's final status and total writes from its per-table log entries."""
    totals_df = runs.summarize_runs(*_read_headers_and_log(spark, data_dir))
    return totals_df.select(
        "run_id",
        "tables_success",
        "tables_conflict",
        "tables_failed",
        "total_writes",
        "status",
    )


def conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's logged differences by table and strategy, highest count first."""
    return conflicts.count_conflicts_by_run(shop.read(spark, data_dir, "conflict_log"))


def last_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest non-dry-run status and failures since its last success, to identify tables to rerun."""
    return runs.get_table_states(*_read_headers_and_log(spark, data_dir))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that never finished, with their progress and where they stalled."""
    return runs.get_unfinished_runs(*_read_headers_and_log(spark, data_dir))


def parent_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table was written after its parent tables in all past runs."""
    log_df, dictionary = shop.read_all(spark, data_dir, "run_log", "dict_tables")
    return runs.audit_write_order(log_df, get_foreign_key_links(dictionary))


def dry_versus_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where actual runs differed from the immediately preceding dry run."""
    return runs.measure_dry_run_accuracy(*_read_headers_and_log(spark, data_dir))


def open_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved conflicts with their age and latest row images."""
    return conflicts.get_unresolved_conflicts(
        *shop.read_all(spark, data_dir, "conflict_log", "run_log")
    )


def recurring_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts that recur after resolution, which suggests another writer is reverting each sync."""
    return conflicts.get_recurring_conflicts(
        *shop.read_all(spark, data_dir, "conflict_log", "run_header")
    )


def conflict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the columns that caused each table's conflicts, based on the logged row images."""
    return conflicts.count_conflict_causes(shop.read(spark, data_dir, "conflict_log"))


def table_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's p50 and p95 duration, for sizing maintenance windows."""
    return runs.duration_quantiles(
        shop.read(spark, data_dir, "run_log"), {"p50_seconds": 0.5, "p95_seconds": 0.95}
    )


def predict_table_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on the first nine months of the log and predict durations for the last quarter."""
    log_df, headers_df, dictionary = shop.read_all(
        spark, data_dir, "run_log", "run_header", "dict_tables"
    )
    durations_df = runs.get_successful_durations(log_df).select(
        "log_id", "run_id", "table_name", "start_date", "seconds", *WRITE_COUNTERS
    )
    workloads_df = forecast.with_workload(durations_df, headers_df, dictionary)
    in_training_period = col("start_date") < timestamp_literal(_FORECAST_FROM)
    warehouse = Warehouse.temporary(spark)
    forecast.train_duration_model(warehouse, workloads_df.filter(in_training_period))
    predictions_df = forecast.predict_durations(
        warehouse, workloads_df.filter(~in_training_period)
    )
    return predictions_df.selectExpr(
        "log_id", "table_name", "seconds AS actual_seconds", "predicted_seconds"
    )


def _read_headers_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return shop.read_all(spark, data_dir, "run_header", "run_log")
