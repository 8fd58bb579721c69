"""Control tables that store a warehouse's configuration and audit history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from evenkeel.frames import as_struct, conform_to_schema, from_records
from evenkeel.functions.times import timestamp_literal, utc_now
from evenkeel.operators.compatibility import Issue
from evenkeel.sources.warehouse import Transaction, TableFiles, Snapshot


@dataclass(frozen=True)
class ControlTable:
    """A warehouse table with a fixed schema. `counter` names the id column backed by a warehouse sequence."""

    name: str
    schema: str
    counter: str | None = None

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name, self.schema)

    def stage(
        self, snapshot: Snapshot, rows: DataFrame | Iterable[Mapping]
    ) -> TableFiles:
        if isinstance(rows, DataFrame):
            return snapshot.stage(conform_to_schema(rows, self.schema))
        return snapshot.stage(from_records(snapshot.spark, rows, self.schema))

    def append(
        self, txn: Transaction, rows: DataFrame | Iterable[Mapping]
    ) -> TableFiles:
        files = self.stage(txn, rows)
        txn.add(self.name, files)
        return files

    def replace(self, txn: Transaction, rows: DataFrame) -> None:
        txn.put(self.name, self.stage(txn, rows))

    def clear(self, txn: Transaction) -> None:
        """Truncate the table and restart its id sequence at 1."""
        txn.put(self.name, TableFiles(as_struct(self.schema)))
        if self.counter:
            txn.set_note(self.counter, 0)

    def next_id(self, txn: Transaction) -> int:
        return txn.next_id(self.counter)

    def adopt(self, txn: Transaction, path: str) -> None:
        """Initialize the table from external Parquet files, which are referenced but never copied or modified."""
        txn.put(self.name, TableFiles(as_struct(self.schema), (path,)))
        if self.counter:
            txn.set_note(
                self.counter, self.read(txn).agg(F.max(self.counter)).first()[0]
            )


SYNC_CONFIG = ControlTable(
    "sync_config",
    """table_name string, enabled string, sync_direction string, sync_mode string, conflict_strategy string,
    priority int, excluded_columns array<string>, key_columns array<string>, updated_by string""",
)

RUN_HEADER = ControlTable(
    "run_header",
    """run_id bigint, run_type string, start_date timestamp_ntz, end_date timestamp_ntz, dry_run string,
    error_mode string, requested_tables string, total_tables int, tables_excluded int, executed_by string,
    status string, tables_success int, tables_conflict int, tables_failed int, check_id bigint""",
    counter="run_id",
)

RUN_LOG = ControlTable(
    "run_log",
    """log_id bigint, run_id bigint, table_name string, start_date timestamp_ntz, end_date timestamp_ntz,
    status string, cluster_no int, cluster_order int, sync_mode string, inserted_a_to_b bigint,
    inserted_b_to_a bigint, updated_a_to_b bigint, updated_b_to_a bigint, error_message string,
    conflict_count bigint""",
    counter="log_id",
)

CONFLICT_LOG = ControlTable(
    "conflict_log",
    """conflict_id bigint, run_id bigint, table_name string, pk_hash_key string, pk_display string,
    value_a string, value_b string, resolution_strategy string, resolved_side string,
    resolved_date timestamp_ntz, key_digest string""",
)

COMPATIBILITY_REPORT = ControlTable(
    "compatibility_report",
    """check_id bigint, check_date timestamp_ntz, table_name string, column_name string, issue_type string,
    severity string, detail_a string, detail_b string, side string, affected_rows bigint""",
    counter="check_id",
)

INTEGRITY_REPORT = ControlTable(
    "integrity_report",
    """run_id bigint, check_date timestamp_ntz, side string, table_name string, column_name string,
    violations_before bigint, violations_after bigint, new_violations bigint, publishable boolean""",
)

GAP_HEADER = ControlTable(
    "gap_header",
    """gap_id bigint, collect_date timestamp_ntz, total_tables bigint, tables_ok bigint, tables_gap bigint,
    tables_no_stats_a bigint, tables_no_stats_b bigint, stats_date_a timestamp_ntz,
    stats_date_b timestamp_ntz""",
    counter="gap_id",
)

GAP_DETAIL = ControlTable(
    "gap_detail",
    """gap_id bigint, collect_date timestamp_ntz, table_name string, num_rows_a bigint, num_rows_b bigint,
    diff bigint, diff_pct decimal(5,2), last_analyzed_a timestamp_ntz, last_analyzed_b timestamp_ntz,
    gap_flag string, report_order bigint""",
)

TABLE_STATISTICS = ControlTable(
    "table_statistics",
    "table_name string, side string, num_rows bigint, last_analyzed timestamp_ntz",
)

COLUMN_STATISTICS = ControlTable(
    "column_statistics",
    """table_name string, side string, column_name string, num_rows bigint, num_nulls bigint,
    num_distinct bigint, last_analyzed timestamp_ntz""",
)


def report_issues(
    txn: Transaction, check_id: int, issues: DataFrame | Iterable[Issue]
) -> None:
    """Append issues to the compatibility report under one check id."""
    if isinstance(issues, DataFrame):
        audit_columns = {
            "check_id": lit(check_id),
            "check_date": timestamp_literal(utc_now()),
        }
        COMPATIBILITY_REPORT.append(txn, issues.withColumns(audit_columns))
    elif records := [
        {**asdict(issue), "check_id": check_id, "check_date": utc_now()}
        for issue in issues
    ]:
        COMPATIBILITY_REPORT.append(txn, records)


def get_check_issues(snapshot: Snapshot, check_id: int) -> DataFrame:
    return COMPATIBILITY_REPORT.read(snapshot).filter(col("check_id") == check_id)


def to_conflict_log_rows(
    conflicts: DataFrame, run_id: int, logged_at: datetime
) -> DataFrame:
    """Convert conflict records to log rows. The id is a hash because a sequence would prevent parallel writes."""
    run_id_col = lit(run_id).cast("long")
    conflict_id = xxhash64(run_id_col, "table_name", "key_digest")
    return conflicts.withColumns(
        {
            "run_id": run_id_col,
            "conflict_id": conflict_id,
            "resolved_date": timestamp_literal(logged_at),
        }
    )


def log_conflicts(txn: Transaction, run_id: int, conflicts: DataFrame) -> None:
    """Append conflict records to the log, skipping those already logged for this run."""
    log_rows = to_conflict_log_rows(conflicts, run_id, utc_now())
    if txn.has(CONFLICT_LOG.name):
        existing_rows = CONFLICT_LOG.read(txn).filter(col("run_id") == run_id)
        log_rows = log_rows.join(
            existing_rows, ["table_name", "key_digest"], "left_anti"
        )
    CONFLICT_LOG.append(txn, log_rows)
