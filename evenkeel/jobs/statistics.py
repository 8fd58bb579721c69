"""Collect statistics for table pairs and store row count gap reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, lit

from evenkeel.codes import Side
from evenkeel.errors import InvalidParameter, NotFound, StaleStatistics
from evenkeel.frames import from_records, union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.functions.times import timestamp_literal, utc_now
from evenkeel.history.trail import (
    COLUMN_STATISTICS,
    GAP_DETAIL,
    GAP_HEADER,
    TABLE_STATISTICS,
)
from evenkeel.operators.profile import compute_column_statistics
from evenkeel.operators.ranking import get_latest_per_key
from evenkeel.operators.volumes import count_table_rows
from evenkeel.plans.gaps import summarise_gaps, build_gap_report
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin


@dataclass(frozen=True)
class GapReport:
    header: Row
    details: DataFrame


def collect_row_counts(warehouse: Warehouse, pairs: Sequence[Twin]) -> DataFrame:
    """Compute, store and return exact row counts for both sides of each table pair."""
    counts_df = count_table_rows(warehouse.spark, pairs).withColumn(
        "last_analyzed", timestamp_literal(utc_now())
    )
    with warehouse.draft() as txn:
        return TABLE_STATISTICS.append(txn, counts_df).read(warehouse.spark)


def get_stored_row_counts(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return the latest stored row count per table and side, with null for sides that were never counted."""
    keys = [{"table_name": name, "side": side} for name in names for side in Side]
    keys_df = from_records(warehouse.spark, keys, "table_name string, side string")
    latest_df = get_latest_per_key(
        TABLE_STATISTICS.read(warehouse), keys_df.columns, ["last_analyzed", "num_rows"]
    )
    return keys_df.join(latest_df, keys_df.columns, "left")


def collect_column_statistics(warehouse: Warehouse, pair: Twin) -> DataFrame:
    """Store and return null counts and approximate distinct counts for every column on both sides."""
    last_analyzed = timestamp_literal(utc_now()).alias("last_analyzed")
    stats_df = union_all(
        compute_column_statistics(pair.rows(side)).select(
            "*", last_analyzed, *literal_columns(table_name=pair.name, side=side)
        )
        for side in Side
    )
    with warehouse.draft() as txn:
        return COLUMN_STATISTICS.append(txn, stats_df).read(warehouse.spark)


def report_gaps(
    warehouse: Warehouse,
    statistics_a: DataFrame,
    statistics_b: DataFrame,
    max_age: timedelta | None = None,
    as_of: datetime | None = None,
    required: bool = False,
) -> GapReport:
    """Store a gap report under a new ID.

    Raises `StaleStatistics` if a side has no count within `max_age`, or if `required` is set and it has none at all.
    """
    if max_age is not None and max_age <= timedelta(0):
        raise InvalidParameter(f"max_age must be positive, got {max_age}")
    now = as_of or utc_now()
    stats_by_side = {Side.A: statistics_a, Side.B: statistics_b}
    stats_df = union_all(
        df.withColumn("side", lit(side)) for side, df in stats_by_side.items()
    )
    totals = summarise_gaps(
        stats_df, now - max_age if max_age else datetime.min
    ).first()
    for side in "ab":
        if (max_age or required) and not totals[f"fresh_{side}"]:
            raise StaleStatistics(
                f"side {side.upper()} was last analyzed {totals[f'stats_date_{side}'] or 'never'}"
            )
    with warehouse.draft() as txn:
        header = Row(
            gap_id=GAP_HEADER.next_id(txn), collect_date=now, **totals.asDict()
        )
        GAP_HEADER.append(txn, [header.asDict()])
        audit_columns = {
            "gap_id": lit(header.gap_id),
            "collect_date": timestamp_literal(now),
        }
        detail_files = GAP_DETAIL.append(
            txn, build_gap_report(stats_df).withColumns(audit_columns)
        )
    return GapReport(header, detail_files.read(warehouse.spark))


def get_latest_gap_report(warehouse: Warehouse) -> GapReport:
    header = GAP_HEADER.read(warehouse).orderBy(desc("gap_id")).first()
    if header is None:
        raise NotFound("no gap report has been stored")
    return GapReport(
        header, GAP_DETAIL.read(warehouse).filter(col("gap_id") == header.gap_id)
    )
