"""Track a run's request and per-table outcomes, and persist them to the control tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime

from evenkeel.codes import ErrorMode, Mode, RunType, Status
from evenkeel.errors import RunFailed
from evenkeel.functions.times import utc_now
from evenkeel.history.trail import (
    COMPATIBILITY_REPORT,
    RUN_HEADER,
    RUN_LOG,
    report_issues,
)
from evenkeel.model import RunOptions
from evenkeel.operators.compatibility import Issue
from evenkeel.sources.warehouse import Transaction, TableFiles


@dataclass(frozen=True)
class RunRequest:
    """The parameters of a run. `sync_mode` overrides the configured mode of every table for this run only."""

    run_type: RunType
    requested: tuple[str, ...]
    dry_run: bool
    error_mode: ErrorMode
    sync_mode: Mode | None
    options: RunOptions


@dataclass(frozen=True)
class TableOutcome:
    """The result of syncing one table. In a dry run, the counters hold the planned writes."""

    table_name: str
    status: Status
    sync_mode: Mode | None = None
    start_date: datetime | None = None
    end_date: datetime | None = None
    error_message: str | None = None
    inserted_a_to_b: int = 0
    inserted_b_to_a: int = 0
    updated_a_to_b: int = 0
    updated_b_to_a: int = 0
    conflict_count: int = 0

    def failed(self, error: Exception) -> TableOutcome:
        """Return the FAILED outcome for a rolled-back table, preserving any earlier error message."""
        message = self.error_message or f"{type(error).__name__}: {error}"
        return TableOutcome(
            self.table_name,
            Status.FAILED,
            self.sync_mode,
            self.start_date,
            utc_now(),
            message,
        )


@dataclass
class RunRecord:
    """The state of a run. `check_id` identifies its compatibility report rows, which are also listed in `issues`."""

    request: RunRequest
    total_tables: int
    run_id: int | None = None
    check_id: int | None = None
    status: Status = Status.IN_PROGRESS
    start_date: datetime | None = None
    end_date: datetime | None = None
    issues: list[Issue] = field(default_factory=list)
    outcomes: dict[str, TableOutcome] = field(default_factory=dict)
    _open_header: TableFiles | None = field(default=None, repr=False)
    _open_rows: dict[str, tuple[dict, TableFiles]] = field(
        default_factory=dict, repr=False
    )

    def tally(self) -> Counter[Status]:
        return Counter(outcome.status for outcome in self.outcomes.values())

    def raise_on_failure(self) -> RunRecord:
        """Raise `RunFailed` if any table failed; otherwise return this record."""
        if failures := [
            outcome
            for outcome in self.outcomes.values()
            if outcome.status is Status.FAILED
        ]:
            raise RunFailed(
                "; ".join(
                    f"{outcome.table_name}: {outcome.error_message}"
                    for outcome in failures
                )
            )
        return self

    def open(self, txn: Transaction) -> None:
        """Allocate the run and check ids and write the header as IN_PROGRESS."""
        self.run_id = RUN_HEADER.next_id(txn)
        self.check_id = COMPATIBILITY_REPORT.next_id(txn)
        self.start_date = utc_now()
        self._open_header = self._store_header(txn)

    def report(self, txn: Transaction, issues: list[Issue]) -> None:
        report_issues(txn, self.check_id, issues)
        self.issues += issues

    def log_start(
        self,
        txn: Transaction,
        initial_outcome: TableOutcome,
        cluster_no: int,
        cluster_order: int,
    ) -> None:
        """Write a table's log row as IN_PROGRESS, so that an unfinished run shows where it stopped."""
        log_id = RUN_LOG.next_id(txn)
        log_fields = {
            "log_id": log_id,
            "run_id": self.run_id,
            "cluster_no": cluster_no,
            "cluster_order": cluster_order,
        }
        self._open_rows[initial_outcome.table_name] = log_fields, RUN_LOG.append(
            txn, [asdict(initial_outcome) | log_fields]
        )

    def log_group(self, txn: Transaction, names: Iterable[str]) -> None:
        """Replace the IN_PROGRESS log rows of the given tables with their final outcomes."""
        rows = []
        for name in names:
            log_fields, files = self._open_rows.pop(name)
            txn.put(RUN_LOG.name, txn.files(RUN_LOG.name).without(files))
            rows.append(asdict(self.outcomes[name]) | log_fields)
        RUN_LOG.append(txn, rows)

    def close(self, txn: Transaction, aborted: bool = False) -> None:
        """Replace the IN_PROGRESS header with one containing the totals and the final status."""
        self.status = Status.FAILED if aborted else self._final_status()
        self.end_date = utc_now()
        txn.put(RUN_HEADER.name, txn.files(RUN_HEADER.name).without(self._open_header))
        self._store_header(txn)

    def _final_status(self) -> Status:
        status_counts = self.tally()
        if (
            self.request.run_type is RunType.SYNC_TABLE
            and status_counts[Status.EXCLUDED]
        ):
            return Status.FAILED
        if status_counts[Status.FAILED]:
            all_failed = (
                status_counts[Status.FAILED]
                == self.total_tables - status_counts[Status.EXCLUDED]
            )
            return Status.FAILED if all_failed else Status.PARTIAL
        return (
            Status.SUCCESS_WITH_CONFLICTS
            if status_counts[Status.SUCCESS_WITH_CONFLICTS]
            else Status.SUCCESS
        )

    def _store_header(self, txn: Transaction) -> TableFiles:
        status_counts = self.tally()
        header = {
            "run_id": self.run_id,
            "check_id": self.check_id,
            "run_type": self.request.run_type,
            "requested_tables": ",".join(self.request.requested) or None,
            "dry_run": "Y" if self.request.dry_run else "N",
            "error_mode": self.request.error_mode,
            "executed_by": txn.spark.sparkContext.sparkUser(),
            "start_date": self.start_date,
            "end_date": self.end_date,
            "status": self.status,
            "total_tables": self.total_tables,
            "tables_success": status_counts[Status.SUCCESS],
            "tables_conflict": status_counts[Status.SUCCESS_WITH_CONFLICTS],
            "tables_failed": status_counts[Status.FAILED],
            "tables_excluded": status_counts[Status.EXCLUDED],
        }
        return RUN_HEADER.append(txn, [header])
