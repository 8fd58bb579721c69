"""End-to-end operator workflows. Each sync starts with a dry run and applies changes only if `real=True`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from evenkeel.codes import Side
from evenkeel.errors import InvalidParameter
from evenkeel.frames import from_records
from evenkeel.history.trail import get_check_issues
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.record import RunRecord
from evenkeel.jobs.statistics import (
    GapReport,
    collect_row_counts,
    report_gaps,
    get_stored_row_counts,
)
from evenkeel.model import BACKFILL_CONFIG, TableConfig, parse_names
from evenkeel.plans.dictionary import filter_side, with_presence
from evenkeel.plans.gaps import GapFilter, select_largest_gaps
from evenkeel.plans.structure import blocking_summary


@dataclass(frozen=True)
class CatchUp:
    """The steps of a catch-up that took place; all are None if there was no table to run."""

    blocking_issues: DataFrame | None = None
    rehearsal: RunRecord | None = None
    run: RunRecord | None = None
    volumes: DataFrame | None = None


def sync_table_list(
    reconciler: Reconciler,
    tables: str | Iterable[str],
    profile: TableConfig = BACKFILL_CONFIG,
    *,
    real: bool = False,
) -> tuple[DataFrame, CatchUp]:
    """Sync the listed tables that exist on both sides. Return each listed table's `presence` and the sync result."""
    _validate_profile(profile)
    names = parse_names(tables)
    if not names:
        raise InvalidParameter("the list of tables is empty")
    spark = reconciler.warehouse.spark
    table_sides = [
        {"table_name": name, "side": side}
        for name in names
        for side in reconciler.sides_with(name)
    ]
    presence_df = with_presence(
        from_records(
            spark, [{"table_name": name} for name in names], "table_name string"
        ),
        from_records(
            spark, table_sides, "table_name string, side string, num_rows bigint"
        ),
    )
    shared_tables = set(reconciler.shared_tables())
    result = _run_catch_up(
        reconciler, [name for name in names if name in shared_tables], profile, real
    )
    return presence_df.select("table_name", "presence"), result


def measure_gaps(
    reconciler: Reconciler,
    *,
    recount: bool = True,
    max_age: timedelta | None = None,
    as_of: datetime | None = None,
) -> GapReport:
    """Store a gap report for the shared tables, using fresh exact counts if `recount` is set, else stored ones.

    Raises `StaleStatistics` without storing a report if a side has no count, or none within `max_age`.
    """
    warehouse = reconciler.warehouse
    shared_tables = reconciler.shared_tables()
    if recount:
        counts_df = collect_row_counts(warehouse, reconciler.twins(shared_tables))
    else:
        counts_df = get_stored_row_counts(warehouse, shared_tables)
    return report_gaps(
        warehouse,
        *(filter_side(counts_df, side) for side in Side),
        max_age,
        as_of,
        required=not recount,
    )


def sync_gaps(
    reconciler: Reconciler,
    gap_filter: GapFilter = GapFilter(),
    profile: TableConfig = BACKFILL_CONFIG,
    *,
    real: bool = False,
    recount: bool = False,
    max_age: timedelta | None = None,
    as_of: datetime | None = None,
) -> tuple[GapReport, CatchUp]:
    """Run `measure_gaps`, using stored counts by default, then sync the tables that match `gap_filter`."""
    _validate_profile(profile)
    report = measure_gaps(reconciler, recount=recount, max_age=max_age, as_of=as_of)
    selected = [
        gap.table_name
        for gap in select_largest_gaps(report.details, gap_filter)
        .orderBy("gap_rank")
        .collect()
    ]
    return report, _run_catch_up(reconciler, selected, profile, real)


def _validate_profile(profile: TableConfig) -> None:
    if not profile.active:
        raise InvalidParameter("the profile must be enabled and have a direction")


def _run_catch_up(
    reconciler: Reconciler, names: Sequence[str], profile: TableConfig, real: bool
) -> CatchUp:
    """Register and dry-run the tables, then sync them if `real` is set. Disabled tables stay disabled."""
    if not names:
        return CatchUp()
    reconciler.register(names, profile)
    configs = reconciler.settings()
    active_tables = [name for name in names if configs[name].active]
    if not active_tables:
        return CatchUp()
    dry_run_record = reconciler.sync_tables(active_tables, dry_run=True)
    blocking_issues_df = blocking_summary(
        get_check_issues(reconciler.warehouse, dry_run_record.check_id)
    )
    run_record = reconciler.sync_tables(active_tables) if real else None
    tables_to_count = [
        name for name in reconciler.shared_tables() if name in dry_run_record.outcomes
    ]
    return CatchUp(
        blocking_issues_df,
        dry_run_record,
        run_record,
        reconciler.volumes(tables_to_count),
    )
