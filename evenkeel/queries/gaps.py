"""Detect drift between the sides from row count gaps, fingerprints and estimates, without a full row comparison."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from evenkeel.codes import Side
from evenkeel.jobs import statistics
from evenkeel.operators import volumes
from evenkeel.operators.compare import estimate_differences
from evenkeel.plans.dictionary import filter_side
from evenkeel.plans.gaps import (
    GapFilter,
    compute_gap_details,
    summarise_gaps,
    select_largest_gaps,
)
from evenkeel.queries import shop
from evenkeel.sources.warehouse import Warehouse


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a report of the shared tables whose estimated row counts differ or are missing, largest gap first."""
    dictionary = shop.read(spark, data_dir, "dict_tables")
    report = statistics.report_gaps(
        Warehouse.temporary(spark),
        filter_side(dictionary, Side.A),
        filter_side(dictionary, Side.B),
    )
    return report.details.drop("gap_id", "collect_date")


def gap_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count gaps and flag whether each side's latest statistics were at most 12 hours old at extraction."""
    return summarise_gaps(
        shop.read(spark, data_dir, "dict_tables"),
        shop.EXTRACT_TIME - timedelta(hours=12),
    )


def top_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 largest row count gaps of at least 5 percent, excluding log-like and very large tables."""
    gap_filter = GapFilter(
        "AUTHO%,TRANSACTION%,%LOG%",
        max_table_rows=500_000,
        min_diff_pct=5,
        max_tables=50,
    )
    return select_largest_gaps(
        compute_gap_details(shop.read(spark, data_dir, "dict_tables")), gap_filter
    )


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exact row counts for every table pair as statistics, and flag tables where side A has more rows."""
    twins = list(shop.twins(spark, data_dir, shop.ALL_TABLES).values())
    return volumes.volumes(
        statistics.collect_row_counts(Warehouse.temporary(spark), twins)
    )


def gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the purchase row count gap by month and status."""
    group_columns = {
        "month_start": trunc(col("placed_at").cast("date"), "month"),
        "status": col("status"),
    }
    return volumes.gap_by_group(
        shop.twin(spark, data_dir, shop.PURCHASE), group_columns
    )


def gap_versus_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's row count gap with its row-level differences to detect drift hidden by equal counts."""
    return volumes.compare_gap_to_differences(
        shop.twin(spark, data_dir, shop.PURCHASE_LINE), "article_id"
    )


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily purchase fingerprints to find the days that need a row-level comparison."""
    group_columns = {"placed_day": col("placed_at").cast("date")}
    return volumes.compute_group_fingerprints(
        shop.twin(spark, data_dir, shop.PURCHASE), group_columns
    )


def estimate_diff_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many purchase lines a sync would insert or update, shuffling far less data than a full comparison."""
    return estimate_differences(shop.twin(spark, data_dir, shop.PURCHASE_LINE))


def estimate_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store low-cost column statistics for purchase lines on both sides, including approximate distinct counts."""
    lines = shop.twin(spark, data_dir, shop.PURCHASE_LINE)
    return statistics.collect_column_statistics(Warehouse.temporary(spark), lines).drop(
        "table_name", "last_analyzed"
    )
