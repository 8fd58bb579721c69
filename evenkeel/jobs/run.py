"""Execute a reconciliation run.

Tables linked by foreign keys form a commit group. A group's new table versions, conflicts and log rows
are committed atomically; if a table fails, only that table's changes are discarded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass, field, replace
from functools import partial

from evenkeel.codes import Backfill, ErrorMode, IssueType, Side, Status
from evenkeel.errors import EvenkeelError, WriteRejected
from evenkeel.functions.times import utc_now
from evenkeel.history.trail import CONFLICT_LOG
from evenkeel.jobs.admission import check_for_run, check_declared_schemas
from evenkeel.jobs.backfill import backfill_parents
from evenkeel.jobs.record import RunRecord, RunRequest, TableOutcome
from evenkeel.jobs.registration import store_settings
from evenkeel.jobs.scope import Scope, build_commit_groups
from evenkeel.jobs.sides import Sides
from evenkeel.jobs.table_sync import (
    Comparison,
    compare_table,
    create_if_missing,
    store_comparison,
    write_sides,
)
from evenkeel.jobs.verification import count_violations, report_violations
from evenkeel.model import TableConfig
from evenkeel.operators.compatibility import Issue, TwinCheckResult, get_blocking_issues
from evenkeel.operators.resolve import compute_counters, get_written_diff_types
from evenkeel.session import job_pool
from evenkeel.sources.warehouse import Transaction, TableFiles, Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableSyncResult:
    """The result of syncing one table in a commit group. Only `outcome` is set if the table failed."""

    outcome: TableOutcome
    changes: Transaction | None = None
    conflicts: TableFiles | None = None
    repairs: list[Issue] = field(default_factory=list)


class Run:
    """A reconciliation run that executes lazily, when `steps()` is iterated or `finish()` is called."""

    def __init__(
        self, warehouse: Warehouse, sides: Sides, request: RunRequest, scope: Scope
    ):
        self.record = RunRecord(request, total_tables=len(scope.names))
        self._warehouse = warehouse
        self._sides = sides
        self._request = request
        self._scope = scope
        self._checks: dict[str, Future[TwinCheckResult]] = {}
        self._ahead: dict[str, Future[_TableSyncResult]] = {}
        self._steps = self._execute()

    def steps(self) -> Iterator[TableOutcome]:
        """Yield each table's outcome after the table is written but before its group is committed.

        If iteration stops early, the run header and the current table's log row remain IN_PROGRESS,
        and nothing else from the current group is committed.
        """
        return self._steps

    def finish(self) -> RunRecord:
        for outcome in self._steps:
            log.info("run %s: %s", self.record.run_id, outcome)
        return self.record

    def _execute(self) -> Iterator[TableOutcome]:
        self._open()
        try:
            with job_pool(self._warehouse.spark) as submit:
                with self._warehouse.draft() as txn:
                    groups, issues = self._admit_tables(submit, txn)
                    self._work_ahead(
                        submit, [name for group in groups for name in group]
                    )
                    self.record.report(txn, self._scope.issues + issues)
                for group_number, group in enumerate(groups, start=1):
                    if not self._must_stop():
                        yield from self._run_group(group_number, group)
        except Exception:
            with self._warehouse.draft() as txn:
                self.record.close(txn, aborted=True)
            raise
        with self._warehouse.draft() as txn:
            self.record.close(txn)

    def _open(self) -> None:
        self._sides.refresh()
        with self._warehouse.draft() as txn:
            self.record.open(txn)
            if not self._request.dry_run:
                self.record.report(txn, self._sides.record_sources(txn))
                store_settings(txn, self._scope.registered)

    def _config(self, name: str) -> TableConfig:
        """Return a table's config with the run's sync mode override applied."""
        config = self._scope.settings[name]
        return replace(
            config,
            policy=replace(
                config.policy, mode=self._request.sync_mode or config.policy.mode
            ),
        )

    def _admit_tables(
        self, submit: Callable, txn: Transaction
    ) -> tuple[list[list[str]], list[Issue]]:
        """Validate all active tables in parallel and build commit groups from the eligible ones.

        A table whose check raised an error stays eligible, and fails with that error when it is synced.
        """
        options = self._request.options
        if self._request.dry_run:
            options = replace(options, create_missing_table=False)
        active = {
            name: config
            for name in self._scope.names
            if (config := self._config(name)).active
        }
        check_table = partial(check_for_run, txn, self._sides)
        for name, schema_check in check_declared_schemas(self._sides, active).items():
            self._checks[name] = submit(
                partial(check_table, name, active[name], options, schema_check)
            )

        table_issues = {
            name: [] if check.exception() else check.result().issues
            for name, check in self._checks.items()
        }
        eligible = {
            name: self._config(name)
            for name, issues in table_issues.items()
            if not get_blocking_issues(issues)
        }
        groups, cycle_issues = build_commit_groups(
            eligible, self._sides.spec, options.cycle_handling
        )
        for name in sorted(set(self._scope.names).difference(*groups)):
            self.record.outcomes[name] = TableOutcome(name, Status.EXCLUDED)
        return (
            groups,
            [issue for issues in table_issues.values() for issue in issues]
            + cycle_issues,
        )

    def _work_ahead(self, submit: Callable, names: list[str]) -> None:
        """Submit all table syncs in parallel, or only the first if a backfill or failure could affect the rest."""
        independent = (
            self._request.options.backfill is Backfill.NONE
            and self._request.error_mode is ErrorMode.CONTINUE
        )
        for name in names if independent else names[:1]:
            parent_futures = [
                self._ahead[parent]
                for parent in self._sides.spec(name).parents
                if parent in self._ahead
            ]
            self._ahead[name] = submit(
                partial(self._work_on, name, self._warehouse.draft(), parent_futures)
            )

    def _work_on(
        self, name: str, txn: Transaction, parent_futures: Sequence[Future] = ()
    ) -> _TableSyncResult:
        """Compare a table and stage its conflicts, then wait for its parent tables and write its changes."""
        outcome = self._started(name)
        try:
            comparison = self._compare(txn, name)
            store_comparison(txn, comparison)
            wait(parent_futures)
            repairs = create_if_missing(
                txn, self._sides, comparison.twin
            ) + self._backfill(txn, comparison)
            write_sides(txn, self._sides, comparison, self._request.dry_run)
        except Exception as error:
            self._warn(name, error)
            return _TableSyncResult(outcome.failed(error))
        counts = compute_counters(comparison.found, comparison.policy)
        status = (
            Status.SUCCESS_WITH_CONFLICTS
            if counts["conflict_count"]
            else Status.SUCCESS
        )
        outcome = replace(outcome, status=status, end_date=utc_now(), **counts)
        return _TableSyncResult(outcome, txn, comparison.conflicts, repairs)

    def _compare(self, snapshot: Snapshot, name: str) -> Comparison:
        check_result = self._checks[name].result()
        config = self._config(name)
        return compare_table(
            snapshot,
            replace(
                self._sides.twin(snapshot, name, config),
                primary_key=check_result.primary_key,
            ),
            config.policy,
            self.record.run_id,
            set_repeats_aside=bool(check_result.repeats),
            fingerprint_by=self._sides.spec(name).fingerprint_by,
        )

    def _must_stop(self) -> bool:
        return (
            self._request.error_mode is ErrorMode.STOP
            and self.record.tally()[Status.FAILED] > 0
        )

    def _run_group(self, group_number: int, group: list[str]) -> Iterator[TableOutcome]:
        outcomes = self.record.outcomes
        attempted = []
        group_txn = self._warehouse.draft()
        for position, name in enumerate(group, start=1):
            if not self._must_stop():
                with self._warehouse.draft() as txn:
                    self.record.log_start(
                        txn, self._started(name), group_number, position
                    )
                outcomes[name] = self._run_table(group_txn, name)
                attempted.append(name)
                yield outcomes[name]
        with self._warehouse.draft() as commit_txn:
            try:
                if (
                    self._request.options.verify_foreign_keys
                    and not self._request.dry_run
                ):
                    self._verify(commit_txn, group_txn, attempted)
                self._sides.send_changes(group_txn)
                commit_txn.accept(group_txn)
            except Exception as error:
                self._warn(f"group {group_number}", error)
                outcomes.update(
                    {name: outcomes[name].failed(error) for name in attempted}
                )
            self.record.log_group(commit_txn, attempted)

    def _started(self, name: str) -> TableOutcome:
        return TableOutcome(
            name, Status.IN_PROGRESS, self._config(name).policy.mode, utc_now()
        )

    def _run_table(self, group_txn: Transaction, name: str) -> TableOutcome:
        result = (
            self._ahead.pop(name).result()
            if name in self._ahead
            else self._work_on(name, group_txn.draft())
        )
        if result.conflicts:
            group_txn.add(CONFLICT_LOG.name, result.conflicts)
        if result.changes:
            group_txn.accept(result.changes)
        self.record.report(group_txn, result.repairs)
        return result.outcome

    def _backfill(self, txn: Transaction, comparison: Comparison) -> list[Issue]:
        depth = self._request.options.backfill
        if (
            depth is Backfill.NONE
            or not compute_counters(comparison.found, comparison.policy)[
                "inserted_a_to_b"
            ]
        ):
            return []
        child = self._sides.spec(comparison.twin.name)
        inserts_df = comparison.new_rows_for_b()
        return backfill_parents(
            txn,
            self._sides,
            self._scope.settings,
            child,
            inserts_df,
            depth,
            self._request.dry_run,
        )

    def _verify(
        self, commit_txn: Transaction, group_txn: Transaction, names: list[str]
    ) -> None:
        """Store the integrity report and reject the group if its writes introduce foreign key violations."""
        written_sides = [
            side
            for side in Side
            if any(
                get_written_diff_types(self._config(name).policy, side)
                for name in names
            )
        ]
        backfilled = [
            issue.table_name
            for issue in self.record.issues
            if issue.issue_type is IssueType.PARENT_BACKFILLED
        ]
        children = dict.fromkeys(names + backfilled)
        counts = count_violations(
            commit_txn,
            group_txn,
            self._sides,
            self._scope.settings,
            children,
            written_sides,
        )
        if violations := report_violations(commit_txn, self.record.run_id, counts):
            self.record.report(commit_txn, violations)
            raise WriteRejected(
                f"the group would leave {sum(issue.affected_rows for issue in violations)} new orphans"
            )

    def _warn(self, subject: str, error: Exception) -> None:
        unexpected = not isinstance(error, EvenkeelError)
        log.warning(
            "run %s: %s failed: %s",
            self.record.run_id,
            subject,
            error,
            exc_info=unexpected,
        )
