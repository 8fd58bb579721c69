"""Row count gaps between the sides, computed from `statistics(table_name, side, num_rows, last_analyzed)`.

A data dictionary is also valid input. If `table_kind` is present, temporary tables are excluded from the comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when

from evenkeel.errors import InvalidParameter
from evenkeel.functions.gaps import gap_columns
from evenkeel.functions.names import matches_mask
from evenkeel.functions.times import timestamp_literal
from evenkeel.operators.ranking import with_row_number
from evenkeel.plans.dictionary import join_dictionary_sides


@dataclass(frozen=True)
class GapFilter:
    """Criteria for selecting gaps to repair. `exclude` is a comma-separated list of name patterns with `%` and `_` wildcards."""

    exclude: str = ""
    max_table_rows: int | None = None
    min_diff_pct: float | None = None
    max_tables: int | None = None

    def __post_init__(self) -> None:
        for name in ("max_table_rows", "min_diff_pct", "max_tables"):
            if (getattr(self, name) or 0) < 0:
                raise InvalidParameter(f"{name} must not be negative")


def compute_gap_details(statistics: DataFrame) -> DataFrame:
    """Return the tables present on both sides whose row counts differ (`gap_flag` DIFF) or are unknown (NO_STATS_*)."""
    no_stats_a = isnull("num_rows_a")
    no_stats_b = isnull("num_rows_b")
    gap_flag = (
        when(no_stats_a & no_stats_b, "NO_STATS_BOTH")
        .when(no_stats_a, "NO_STATS_A")
        .when(no_stats_b, "NO_STATS_B")
        .when(col("num_rows_a") != col("num_rows_b"), "DIFF")
    )
    flagged_df = (
        _join_side_statistics(statistics)
        .filter("compared_a AND compared_b")
        .withColumn("gap_flag", gap_flag)
    )
    gaps_df = flagged_df.filter("gap_flag IS NOT NULL").withColumns(
        gap_columns("num_rows_a", "num_rows_b")
    )
    return gaps_df.select(
        "table_name",
        "num_rows_a",
        "num_rows_b",
        "diff",
        "diff_pct",
        "last_analyzed_a",
        "last_analyzed_b",
        "gap_flag",
    )


def build_gap_report(statistics: DataFrame) -> DataFrame:
    """Return the output of `compute_gap_details` with a `report_order`: largest gap first, unknown counts last."""
    return with_row_number(
        compute_gap_details(statistics), _gap_sort_order(), "report_order"
    )


def summarise_gaps(
    statistics: DataFrame, fresh_since: datetime = datetime.min
) -> DataFrame:
    """Return one row counting shared tables with equal, different or missing row counts, plus statistics freshness per side."""
    is_shared = col("compared_a") & col("compared_b")
    count_a = col("num_rows_a")
    count_b = col("num_rows_b")
    stats_dates = {side: F.max(f"last_analyzed_{side}") for side in "ab"}
    return _join_side_statistics(statistics).agg(
        count_if(is_shared).alias("total_tables"),
        count_if(is_shared & (count_a == count_b)).alias("tables_ok"),
        count_if(is_shared & (count_a != count_b)).alias("tables_gap"),
        count_if(is_shared & count_a.isNull()).alias("tables_no_stats_a"),
        count_if(is_shared & count_b.isNull()).alias("tables_no_stats_b"),
        *(date.alias(f"stats_date_{side}") for side, date in stats_dates.items()),
        *(
            (date >= timestamp_literal(fresh_since))
            .eqNullSafe(True)
            .alias(f"fresh_{side}")
            for side, date in stats_dates.items()
        ),
    )


def select_largest_gaps(details_df: DataFrame, gap_filter: GapFilter) -> DataFrame:
    """Return the DIFF rows of `compute_gap_details` that pass the filter, ranked largest first in `gap_rank`."""
    gaps_df = details_df.filter(
        (col("gap_flag") == "DIFF")
        & ~matches_mask(col("table_name"), gap_filter.exclude)
    )
    if gap_filter.max_table_rows is not None:
        gaps_df = gaps_df.filter(
            greatest("num_rows_a", "num_rows_b") <= gap_filter.max_table_rows
        )
    if gap_filter.min_diff_pct is not None:
        gaps_df = gaps_df.filter(col("diff_pct") >= gap_filter.min_diff_pct)
    gaps_df = gaps_df.select(
        "table_name", "num_rows_a", "num_rows_b", "diff", "diff_pct"
    )
    if gap_filter.max_tables is not None:
        gaps_df = gaps_df.orderBy(*_gap_sort_order()).limit(gap_filter.max_tables)
    return with_row_number(gaps_df, _gap_sort_order(), "gap_rank").withColumn(
        "gap_rank", col("gap_rank").cast("int")
    )


def _join_side_statistics(statistics: DataFrame) -> DataFrame:
    is_compared = (
        col("table_kind") != "TEMPORARY"
        if "table_kind" in statistics.columns
        else lit(True)
    )
    return join_dictionary_sides(
        statistics.withColumn("compared", is_compared),
        "compared",
        "num_rows",
        "last_analyzed",
        how="full",
    )


def _gap_sort_order() -> list[Column]:
    return [F.abs("diff").desc_nulls_last(), col("table_name")]
