"""Reports on the conflict log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    isnull,
    map_filter,
    map_keys,
    map_zip_with,
    max_by,
    struct,
    when,
)

from evenkeel.codes import DIRECTION_FORCED, Strategy
from evenkeel.functions.images import parse_image
from evenkeel.history.runs import exclude_dry_runs, is_successful
from evenkeel.joins import lookup_join
from evenkeel.operators.ranking import with_group_row_number

DAILY_KEY = ("logged_day", "table_name")
DAILY_COUNTS = ("unresolved", "resolved", "forced")


def count_conflicts_by_run(conflicts_df: DataFrame) -> DataFrame:
    """Count logged rows by run, table and strategy, ranked within each run.

    Forced overwrites are excluded from `real_conflicts`.
    """
    counts_df = conflicts_df.groupBy("run_id", "table_name", "resolution_strategy").agg(
        count("*").alias("logged_rows"),
        count_if(col("resolution_strategy") != DIRECTION_FORCED).alias(
            "real_conflicts"
        ),
    )
    order_by = [desc("logged_rows"), "table_name", "resolution_strategy"]
    return with_group_row_number(counts_df, ["run_id"], order_by, "rank_in_run")


def count_conflicts_by_day(conflicts_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Count unresolved, resolved and forced differences by day and table, excluding dry runs."""
    strategy = col("resolution_strategy")
    per_run_df = conflicts_df.groupBy(
        "run_id", col("resolved_date").cast("date").alias("logged_day"), "table_name"
    ).agg(
        count_if(strategy == Strategy.ERROR_ON_CONFLICT).alias("unresolved"),
        count_if(strategy.isin(Strategy.SOURCE_A_WINS, Strategy.SOURCE_B_WINS)).alias(
            "resolved"
        ),
        count_if(strategy == DIRECTION_FORCED).alias("forced"),
    )
    return sum_daily_counts(exclude_dry_runs(per_run_df, headers_df))


def sum_daily_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*DAILY_KEY).agg(
        *(F.sum(name).alias(name) for name in DAILY_COUNTS)
    )


def get_unresolved_conflicts(conflicts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return keys left unresolved by each table's latest successful run, with first-seen time and latest row images."""
    latest_run = max_by("run_id", struct("start_date", "log_id")).alias("latest_run")
    latest_runs_df = (
        log_df.filter(is_successful()).groupBy("table_name").agg(latest_run)
    )
    unresolved_df = conflicts_df.filter(
        col("resolution_strategy") == Strategy.ERROR_ON_CONFLICT
    )
    images = struct("conflict_id", "pk_display", "value_a", "value_b")
    per_key_df = (
        lookup_join(unresolved_df, latest_runs_df, ["table_name"])
        .groupBy(*_row_key_columns(conflicts_df))
        .agg(
            F.max(when(col("run_id") == col("latest_run"), images)).alias("open"),
            F.min("resolved_date").alias("first_seen"),
            count("*").alias("times_logged"),
        )
    )
    return per_key_df.filter("open IS NOT NULL").select(
        "table_name",
        "pk_hash_key",
        "open.pk_display",
        "open.value_a",
        "open.value_b",
        "first_seen",
        "times_logged",
    )


def get_recurring_conflicts(
    conflicts_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Return keys resolved in two or more runs, excluding dry runs.

    A recurring conflict indicates that another process keeps overwriting the resolved value.
    """
    resolved_df = conflicts_df.filter("resolved_side IS NOT NULL").select(
        *_row_key_columns(conflicts_df),
        "run_id",
        struct("resolved_date", "conflict_id", "resolved_side").alias("event"),
    )
    per_key_df = (
        exclude_dry_runs(resolved_df, headers_df)
        .groupBy(*_row_key_columns(conflicts_df))
        .agg(
            count_distinct("run_id").alias("run_count"),
            F.min("event.resolved_date").alias("first_seen"),
            F.max("event")["resolved_date"].alias("last_seen"),
            F.max("event")["resolved_side"].alias("last_winner"),
        )
    )
    return per_key_df.filter("run_count >= 2")


def count_conflict_causes(conflicts_df: DataFrame) -> DataFrame:
    """Count conflicts by table and differing column, based on the row images.

    `cause` is COLUMN, NOT_IN_IMAGE if the images match (so a large column must differ), or UNREADABLE.
    """
    images = [parse_image(col(name)) for name in ("value_a", "value_b")]
    compared_df = conflicts_df.select(
        "table_name",
        map_zip_with(*images, lambda _, a, b: a.eqNullSafe(b)).alias("same"),
    )
    differing_columns = map_keys(map_filter("same", lambda _, is_equal: ~is_equal))
    diffs_df = compared_df.select(
        "table_name",
        isnull("same").alias("unreadable"),
        explode_outer(differing_columns).alias("column_name"),
    )
    cause = (
        when(col("unreadable"), "UNREADABLE")
        .when(isnull("column_name"), "NOT_IN_IMAGE")
        .otherwise("COLUMN")
    )
    return diffs_df.groupBy("table_name", cause.alias("cause"), "column_name").agg(
        count("*").alias("conflict_rows")
    )


def _row_key_columns(conflicts_df: DataFrame) -> list[str]:
    """Return the available row key columns. Logs written by other systems have no `key_digest`."""
    return [
        name
        for name in ("table_name", "pk_hash_key", "key_digest")
        if name in conflicts_df.columns
    ]
