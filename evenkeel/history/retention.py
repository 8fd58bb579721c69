"""Purge or reset the audit trail.

Both operations commit new table versions. Superseded files are listed by `Warehouse.unused_folders`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, regexp_extract

from evenkeel.errors import InvalidParameter
from evenkeel.frames import from_records, union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.functions.times import timestamp_literal, utc_now
from evenkeel.history import trail
from evenkeel.history.trail import ControlTable
from evenkeel.session import run_in_parallel
from evenkeel.sources.warehouse import (
    STAGED_FOLDER_PATTERN,
    Transaction,
    TableFiles,
    Snapshot,
    Warehouse,
)

# The date column that determines retention for each history table.
_DETAIL_DATE_COLUMNS = {
    trail.RUN_LOG: "start_date",
    trail.CONFLICT_LOG: "resolved_date",
    trail.COMPATIBILITY_REPORT: "check_date",
    trail.INTEGRITY_REPORT: "check_date",
    trail.GAP_DETAIL: "collect_date",
    trail.TABLE_STATISTICS: "last_analyzed",
    trail.COLUMN_STATISTICS: "last_analyzed",
}
_HEADER_DATE_COLUMNS = {
    trail.RUN_HEADER: "start_date",
    trail.GAP_HEADER: "collect_date",
}


def purge(
    warehouse: Warehouse, keep_days: int, as_of: datetime | None = None
) -> DataFrame:
    """Delete history older than `keep_days` from all tables in one transaction and return a per-table summary.

    An expired run header is retained as long as any of its log rows remain.
    """
    if isinstance(keep_days, bool) or not isinstance(keep_days, int) or keep_days <= 0:
        raise InvalidParameter(
            f"keep_days must be a positive whole number, got {keep_days!r}"
        )
    cutoff = (as_of or utc_now()) - timedelta(days=keep_days)
    report = []
    with warehouse.draft() as draft:
        for date_columns in (_DETAIL_DATE_COLUMNS, _HEADER_DATE_COLUMNS):
            targets = [
                (table, date)
                for table, date in date_columns.items()
                if draft.has(table.name)
            ]
            report += run_in_parallel(
                draft.spark,
                [partial(_purge_table, draft, *pair, cutoff) for pair in targets],
            )
    schema = "table_name string, rows_removed bigint, rows_kept bigint, oldest_kept timestamp_ntz"
    return from_records(warehouse.spark, report, schema)


def _purge_table(
    draft: Transaction, table: ControlTable, date: str, cutoff: datetime
) -> dict[str, object]:
    """Purge one table, rewriting only the folders that contain both expired and retained rows.

    Each append writes its own folder, so after a scan of the dates nearly all can be kept or dropped whole.
    """

    def with_retention_flag(df: DataFrame) -> DataFrame:
        folder = regexp_extract(input_file_name(), STAGED_FOLDER_PATTERN, 1)
        flagged_df = df.withColumns(
            {"_folder": folder, "_stays": col(date) >= timestamp_literal(cutoff)}
        )
        if table is not trail.RUN_HEADER:
            return flagged_df
        logged_runs_df = (
            trail.RUN_LOG.read(draft)
            .select("run_id", *literal_columns(_logged=True))
            .distinct()
        )
        return flagged_df.join(logged_runs_df, "run_id", "left").withColumn(
            "_stays", col("_stays") | col("_logged")
        )

    files = draft.files(table.name)
    agg_exprs = [
        "count(*) AS rows",
        "count_if(_stays) AS kept",
        f"min({date}) FILTER (WHERE _stays) AS oldest",
    ]
    folder_stats = (
        with_retention_flag(table.read(draft))
        .groupBy("_folder")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    draft.put(
        table.name,
        _filter_by_folders(
            files,
            {stats["_folder"] for stats in folder_stats if stats.kept == stats.rows},
        ),
    )
    if folders_to_rewrite := {
        stats["_folder"] for stats in folder_stats if 0 < stats.kept < stats.rows
    }:
        table.append(
            draft,
            with_retention_flag(
                _filter_by_folders(files, folders_to_rewrite).read(draft.spark)
            ).filter("_stays"),
        )
    return {
        "table_name": table.name,
        "rows_removed": sum(stats.rows - stats.kept for stats in folder_stats),
        "rows_kept": sum(stats.kept for stats in folder_stats),
        "oldest_kept": min(
            (stats.oldest for stats in folder_stats if stats.oldest), default=None
        ),
    }


def _filter_by_folders(files: TableFiles, folder_names: set[str]) -> TableFiles:
    """Keep only paths in the given staged folders. External files registered in place match the empty name."""
    paths = [
        path
        for path in files.paths
        if "".join(re.findall(STAGED_FOLDER_PATTERN, path)) in folder_names
    ]
    return TableFiles(files.schema, tuple(paths))


def count_control_table_rows(
    snapshot: Snapshot,
    control_tables: Sequence[ControlTable],
    count_column: str = "row_count",
) -> DataFrame:
    """Return the row count of each control table."""
    count = F.count("*").alias(count_column)
    return union_all(
        table.read(snapshot).agg(*literal_columns(table_name=table.name), count)
        for table in control_tables
    )


def reset_control_tables(warehouse: Warehouse) -> DataFrame:
    """Truncate the configuration and history tables, reset their IDs, and report `rows_before` and `rows_after`.

    Detail tables are cleared before their headers and everything is committed atomically, so readers never
    see orphaned log rows. The data tables and stored run options are preserved.
    """
    reported_tables = [
        table
        for table in (*_DETAIL_DATE_COLUMNS, *_HEADER_DATE_COLUMNS)
        if warehouse.has(table.name)
    ] + [trail.SYNC_CONFIG]
    before_df = count_control_table_rows(warehouse, reported_tables, "rows_before")
    with warehouse.draft() as draft:
        for table in (*_DETAIL_DATE_COLUMNS, *_HEADER_DATE_COLUMNS, trail.SYNC_CONFIG):
            table.clear(draft)
    return before_df.join(
        count_control_table_rows(warehouse, reported_tables, "rows_after"), "table_name"
    )
