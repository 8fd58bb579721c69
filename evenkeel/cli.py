"""The command line. It exits with 1 if a run or check went badly, and with 2 if the request was refused."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from evenkeel.codes import Direction, ErrorMode, Mode, Status, Strategy
from evenkeel.errors import EvenkeelError, InvalidParameter
from evenkeel.history import conflicts, retention, runs
from evenkeel.history.trail import CONFLICT_LOG, RUN_HEADER, RUN_LOG
from evenkeel.jobs import workflows
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.record import RunRecord
from evenkeel.jobs.statistics import get_latest_gap_report
from evenkeel.model import BACKFILL_CONFIG, Policy, RunOptions, TableConfig, parse_names
from evenkeel.operators.resolve import COUNTERS
from evenkeel.plans.gaps import GapFilter
from evenkeel.project import open_project
from evenkeel.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        return int(
            bool(
                arguments.command(
                    open_project(build_session(), arguments.project), arguments
                )
            )
        )
    except EvenkeelError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2


def configure(reconciler: Reconciler, arguments: Namespace) -> None:
    """Store the settings of tables, replacing what they had."""
    reconciler.configure(
        dict.fromkeys(parse_names(arguments.tables), _build_profile(arguments))
    )


def options(reconciler: Reconciler, arguments: Namespace) -> None:
    """Show the stored run options, after changing those given as name=value."""
    stored = asdict(reconciler.options)
    for assignment in arguments.assignments:
        name, _, value = assignment.partition("=")
        if name not in stored:
            raise InvalidParameter(
                f"unknown option {name!r}; expected one of {', '.join(stored)}"
            )
        stored[name] = {"true": True, "false": False}.get(value.lower(), value)
    if arguments.assignments:
        reconciler.set_options(RunOptions(**stored))
    print("\n".join(f"{name}={value}" for name, value in stored.items()))


def check(reconciler: Reconciler, arguments: Namespace) -> bool:
    """Check schemas and keys, and store the report."""
    result = reconciler.check(arguments.tables)
    _show_rows(
        result.issues.orderBy("severity", "table_name", "column_name"), arguments
    )
    return result.has_blocking_issues()


def sync(reconciler: Reconciler, arguments: Namespace) -> bool:
    """Run all active tables, or the listed ones with their ancestors."""
    settings = {
        "dry_run": arguments.dry_run,
        "error_mode": arguments.error_mode,
        "sync_mode": arguments.mode,
    }
    return _print_run(reconciler.prepare(arguments.tables, **settings).finish())


def sync_table(reconciler: Reconciler, arguments: Namespace) -> bool:
    """Run one table alone."""
    return _print_run(
        reconciler.sync_table(
            arguments.table, dry_run=arguments.dry_run, sync_mode=arguments.mode
        )
    )


def sync_list(reconciler: Reconciler, arguments: Namespace) -> bool:
    """Register a list of tables and rehearse it; write only with --real."""
    presence, outcome = workflows.sync_table_list(
        reconciler, arguments.tables, _build_profile(arguments), real=arguments.real
    )
    _show_rows(presence, arguments)
    return _print_catch_up(outcome, arguments)


def sync_gaps(reconciler: Reconciler, arguments: Namespace) -> bool:
    """Register the tables whose stored counts differ and rehearse them; write only with --real."""
    wanted = GapFilter(
        arguments.exclude_tables,
        arguments.max_table_rows,
        arguments.min_diff_pct,
        arguments.max_tables,
    )
    switches = {
        "real": arguments.real,
        "recount": arguments.recount,
        "max_age": arguments.max_age,
    }
    report, outcome = workflows.sync_gaps(
        reconciler, wanted, _build_profile(arguments), **switches
    )
    _show_rows(report.details.orderBy("report_order"), arguments)
    return _print_catch_up(outcome, arguments)


def gaps(reconciler: Reconciler, arguments: Namespace) -> None:
    """Count both sides of every shared table and store the gap report, or show the latest one."""
    if arguments.latest:
        report = get_latest_gap_report(reconciler.warehouse)
    else:
        report = workflows.measure_gaps(
            reconciler, recount=arguments.max_age is None, max_age=arguments.max_age
        )
    print(
        f"report {report.header.gap_id}: {report.header.tables_gap} of {report.header.total_tables} tables differ"
    )
    _show_rows(report.details.orderBy("report_order"), arguments)


def status(reconciler: Reconciler, arguments: Namespace) -> None:
    """Show the latest runs, or the tables of one run."""
    headers = RUN_HEADER.read(reconciler.warehouse)
    log = RUN_LOG.read(reconciler.warehouse)
    if arguments.run_id is None:
        _show_rows(
            runs.get_latest_runs(headers, log, arguments.runs).orderBy(desc("run_id")),
            arguments,
        )
    else:
        header, tables = runs.get_run_details(headers, log, arguments.run_id)
        print(
            f"run {header.run_id}: {header.status}, started {header.start_date}, dry run {header.dry_run}"
        )
        _show_rows(tables.orderBy("list_order"), arguments)


def open_conflicts(reconciler: Reconciler, arguments: Namespace) -> None:
    """Show the conflicts that wait for a decision, oldest first."""
    waiting = conflicts.get_unresolved_conflicts(
        CONFLICT_LOG.read(reconciler.warehouse), RUN_LOG.read(reconciler.warehouse)
    )
    _show_rows(waiting.orderBy("first_seen"), arguments)


def purge(reconciler: Reconciler, arguments: Namespace) -> None:
    """Drop history older than a number of days."""
    _show_rows(retention.purge(reconciler.warehouse, arguments.keep_days), arguments)


def reset(reconciler: Reconciler, arguments: Namespace) -> None:
    """Empty the configuration and the history; the twins and run options stay."""
    _show_rows(retention.reset_control_tables(reconciler.warehouse), arguments)


def compact(reconciler: Reconciler, arguments: Namespace) -> None:
    """Rewrite the tables that have been updated, so that they are read without a join again."""
    print("\n".join(reconciler.warehouse.compact()))


def unused(reconciler: Reconciler, arguments: Namespace) -> None:
    """List the warehouse folders that no published table needs any more."""
    print("\n".join(reconciler.warehouse.unused_folders()))


def _show_rows(rows: DataFrame, arguments: Namespace) -> None:
    rows.show(arguments.show_rows, truncate=False)


def _print_run(run: RunRecord) -> bool:
    """Print a run, and return whether any of it failed."""
    print(f"run {run.run_id}{' (dry)' if run.request.dry_run else ''}: {run.status}")
    for outcome in run.outcomes.values():
        counts = " ".join(f"{name}={getattr(outcome, name)}" for name in COUNTERS)
        print(
            f"  {outcome.table_name}: {outcome.status} {outcome.error_message or counts}"
        )
    for issue in run.issues:
        print(f"  {issue.severity}: {issue}")
    return run.status in (Status.PARTIAL, Status.FAILED)


def _print_catch_up(outcome: workflows.CatchUp, arguments: Namespace) -> bool:
    if outcome.rehearsal is None:
        print("no table to run")
        return False
    _show_rows(outcome.blocking_issues, arguments)
    failures = [_print_run(run) for run in (outcome.rehearsal, outcome.run) if run]
    _show_rows(outcome.volumes, arguments)
    return any(failures)


def _build_profile(arguments: Namespace) -> TableConfig:
    return TableConfig(
        Policy(arguments.direction, arguments.mode, arguments.strategy),
        priority=arguments.priority,
        excluded_columns=arguments.exclude_columns,
        key_columns=arguments.key_columns,
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _add_profile_arguments(parser: ArgumentParser, default: TableConfig) -> None:
    parser.add_argument(
        "--direction", choices=list(Direction), default=default.policy.direction
    )
    parser.add_argument("--mode", choices=list(Mode), default=default.policy.mode)
    parser.add_argument(
        "--strategy", choices=list(Strategy), default=default.policy.strategy
    )
    parser.add_argument(
        "--priority", type=int, default=default.priority, help="low runs first"
    )
    parser.add_argument(
        "--exclude-columns",
        default=default.excluded_columns,
        help="neither compared nor written",
    )
    parser.add_argument(
        "--key-columns", default="", help="the key of a table that declares none"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="evenkeel", description="Reconcile twin tables. Lists are comma-separated."
    )
    parser.add_argument(
        "project", help="TOML file that names the warehouse, the tables and their sides"
    )
    parser.add_argument(
        "--show-rows", type=int, default=50, help="rows of each result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    configuring = add(configure)
    configuring.add_argument("tables")
    _add_profile_arguments(configuring, TableConfig())
    add(options).add_argument("assignments", nargs="*")
    add(check).add_argument("tables", nargs="?")

    many, one = add(sync), add(sync_table)
    many.add_argument("tables", nargs="?")
    many.add_argument(
        "--error-mode", choices=list(ErrorMode), default=ErrorMode.CONTINUE
    )
    one.add_argument("table")
    for running in (many, one):
        running.add_argument(
            "--dry-run",
            action="store_true",
            help="count and log, but change neither side",
        )
        running.add_argument(
            "--mode",
            choices=list(Mode),
            help="overrides the configured mode for this run",
        )

    by_list, by_gap = add(sync_list), add(sync_gaps)
    by_list.add_argument("tables")
    by_gap.add_argument("--exclude-tables", default="", help="name masks with %% and _")
    by_gap.add_argument("--max-table-rows", type=int)
    by_gap.add_argument("--min-diff-pct", type=float)
    by_gap.add_argument("--max-tables", type=int)
    by_gap.add_argument(
        "--recount", action="store_true", help="count all shared tables first"
    )
    for catching_up in (by_list, by_gap):
        _add_profile_arguments(catching_up, BACKFILL_CONFIG)
        catching_up.add_argument(
            "--real", action="store_true", help="follow the rehearsal with a real run"
        )

    reporting = add(gaps)
    reporting.add_argument(
        "--latest", action="store_true", help="count nothing; show the stored report"
    )
    for counting in (by_gap, reporting):
        counting.add_argument(
            "--max-age",
            type=_hours,
            metavar="HOURS",
            help="use stored counts, unless older",
        )

    listing = add(status)
    listing.add_argument("run_id", nargs="?", type=int)
    listing.add_argument("--runs", type=int, default=10, help="how many runs to list")
    add(open_conflicts)
    add(purge).add_argument("keep_days", type=int)
    add(reset).add_argument(
        "--yes", action="store_true", required=True, help="confirms the reset"
    )
    add(compact)
    add(unused)
    return parser
