"""Run history reports built from the run headers and the per-table run log."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from evenkeel.codes import RunType, Status
from evenkeel.errors import NotFound
from evenkeel.functions.times import seconds_between
from evenkeel.joins import lookup_join
from evenkeel.operators.ranking import with_row_number
from evenkeel.operators.resolve import WRITE_COUNTERS


def is_successful() -> Column:
    return col("status").isin(Status.SUCCESS, Status.SUCCESS_WITH_CONFLICTS)


def total_write_count() -> Column:
    """Sum a log row's applied or planned write counts across both directions."""
    return reduce(operator.add, map(col, WRITE_COUNTERS))


def exclude_dry_runs(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep the rows whose `run_id` matches a header that is not marked as a dry run."""
    return lookup_join(
        df, headers.filter("dry_run = 'N'").select("run_id"), ["run_id"], "left_semi"
    )


def get_run_details(
    headers: DataFrame, run_log: DataFrame, run_id: int
) -> tuple[Row, DataFrame]:
    """Return a run's header and its log rows, numbered in processing order by `list_order`."""
    header = headers.filter(col("run_id") == run_id).first()
    if header is None:
        raise NotFound(f"there is no run {run_id}")
    order_by = [
        asc_nulls_first("cluster_no"),
        asc_nulls_last("cluster_order"),
        "log_id",
    ]
    return header, with_row_number(
        run_log.filter(col("run_id") == run_id), order_by, "list_order"
    )


def summarize_runs(headers: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each run header with its table counts by status, total writes and derived run status."""
    status = col("status")
    aggregations = {
        "tables_success": count_if(status == Status.SUCCESS),
        "tables_conflict": count_if(status == Status.SUCCESS_WITH_CONFLICTS),
        "tables_failed": count_if(status == Status.FAILED),
        "total_writes": F.sum(total_write_count()),
    }
    run_totals = run_log.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    failed = col("tables_failed")
    excluded = col("tables_excluded")
    final_status = (
        when(isnull("end_date"), Status.IN_PROGRESS)
        .when((col("run_type") == RunType.SYNC_TABLE) & (excluded > 0), Status.FAILED)
        .when(
            (failed > 0) & (failed == col("total_tables").cast("long") - excluded),
            Status.FAILED,
        )
        .when(failed > 0, Status.PARTIAL)
        .when(col("tables_conflict") > 0, Status.SUCCESS_WITH_CONFLICTS)
        .otherwise(Status.SUCCESS)
    )
    runs = headers.drop(*aggregations).join(run_totals, "run_id", "left")
    return runs.fillna(0, list(aggregations)).withColumn("status", final_status)


def get_latest_runs(
    headers: DataFrame, run_log: DataFrame, count: int = 10
) -> DataFrame:
    """Return `summarize_runs` for the highest run ids, filtering the log to those runs before aggregating."""
    latest_headers = headers.orderBy(desc("run_id")).limit(count)
    return summarize_runs(
        latest_headers, run_log.join(latest_headers, "run_id", "left_semi")
    )


def get_unfinished_runs(headers: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the finished table count, in-progress table and last activity time of each run with no end date."""
    is_running = col("status") == Status.IN_PROGRESS
    progress = run_log.groupBy("run_id").agg(
        count_if(~is_running).alias("done"),
        F.max(when(is_running, struct("start_date", "log_id", "table_name"))).alias(
            "stuck"
        ),
        F.max(greatest("start_date", "end_date")).alias("logged"),
    )
    return (
        headers.filter("end_date IS NULL")
        .join(progress, "run_id", "left")
        .selectExpr(
            "run_id",
            "coalesce(done, 0) AS tables_done",
            "stuck.table_name AS stuck_table",
            "greatest(start_date, logged) AS last_activity",
        )
    )


def get_table_states(headers: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each table's latest outcome, last success, failures since then and rerun flag, ignoring dry runs."""
    attempts = run_log.select(
        "table_name",
        "run_id",
        "status",
        "error_message",
        struct("start_date", "log_id").alias("at"),
    )
    attempts = exclude_dry_runs(attempts, headers)
    states = attempts.groupBy("table_name").agg(
        max_by(struct("run_id", "status", "error_message"), "at").alias("last"),
        F.max(when(is_successful(), col("at"))).alias("success"),
    )
    failures = attempts.filter(col("status") == Status.FAILED).select(
        "table_name", "at"
    )
    recent_failures = (
        lookup_join(failures, states.select("table_name", "success"), ["table_name"])
        .filter("success IS NULL OR at > success")
        .groupBy("table_name")
        .count()
    )
    return states.join(recent_failures, "table_name", "left").select(
        "table_name",
        col("last.run_id").alias("last_run_id"),
        col("last.status").alias("last_status"),
        col("last.error_message").alias("last_error"),
        col("success.start_date").alias("last_success"),
        coalesce("count", lit(0)).alias("failures_since"),
        col("last.status").isin(Status.FAILED, Status.IN_PROGRESS).alias("needs_rerun"),
    )


def audit_write_order(run_log: DataFrame, fk_edges: DataFrame) -> DataFrame:
    """For each table with parents in the same run, report whether it was written after all of them."""
    positions = (
        run_log.filter("cluster_order IS NOT NULL")
        .groupBy("run_id", "table_name")
        .agg(
            F.min("cluster_order").alias("child_order"),
            F.max("cluster_order").alias("parent_order"),
        )
    )
    parents = (
        fk_edges.filter("child != parent")
        .selectExpr("child AS table_name", "parent")
        .distinct()
    )
    child_positions = lookup_join(
        positions.drop("parent_order"), parents, ["table_name"]
    )
    parent_positions = positions.selectExpr(
        "run_id", "table_name AS parent", "parent_order"
    )
    joined = lookup_join(child_positions, parent_positions, ["run_id", "parent"])
    write_order = joined.groupBy("run_id", "table_name", "child_order").agg(
        F.max("parent_order").alias("last_parent_order")
    )
    return write_order.withColumn(
        "in_order", col("last_parent_order") < col("child_order")
    )


def measure_dry_run_accuracy(headers: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compare planned and applied writes for real runs that directly follow a dry run of the same table list.

    Consecutive runs are paired by a distributed row number to avoid skew, since one scheduled
    table list may account for most runs.
    """
    runs = headers.filter("requested_tables IS NOT NULL").select(
        "requested_tables", "start_date", "run_id", "dry_run"
    )
    runs = with_row_number(runs, ["requested_tables", "start_date", "run_id"], "place")
    real_runs = runs.filter("dry_run = 'N'").selectExpr(
        "requested_tables", "place", "run_id AS real_run_id"
    )
    dry_runs = runs.filter("dry_run = 'Y'").selectExpr(
        "requested_tables", "place + 1 AS place", "run_id AS dry_run_id"
    )
    run_pairs = real_runs.join(dry_runs, ["requested_tables", "place"]).select(
        "real_run_id", "dry_run_id"
    )
    exploded_pairs = run_pairs.withColumn(
        "run_id", explode(array("real_run_id", "dry_run_id"))
    )
    write_counts = lookup_join(
        run_log.select("run_id", "table_name", total_write_count().alias("writes")),
        exploded_pairs,
        ["run_id"],
    )
    comparison = write_counts.groupBy("real_run_id", "table_name", "dry_run_id").agg(
        F.expr("sum(writes) FILTER (WHERE run_id = dry_run_id) AS planned_writes"),
        F.expr("sum(writes) FILTER (WHERE run_id = real_run_id) AS applied_writes"),
    )
    return comparison.withColumn(
        "as_planned", F.expr("(planned_writes = applied_writes) IS TRUE")
    )


def get_successful_durations(run_log: DataFrame) -> DataFrame:
    """Return the successful log rows with a positive duration, added as the `seconds` column."""
    successful = run_log.filter(is_successful() & (col("end_date") > col("start_date")))
    return successful.withColumn(
        "seconds", seconds_between(col("start_date"), col("end_date"))
    )


def duration_quantiles(
    run_log: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Return `run_count` and the named duration quantiles per table, with relative rank error at most 1 / accuracy."""
    percentiles = percentile_approx("seconds", list(quantiles.values()), accuracy)
    quantile_columns = [
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        get_successful_durations(run_log)
        .groupBy("table_name")
        .agg(F.count("*").alias("run_count"), *quantile_columns)
    )
