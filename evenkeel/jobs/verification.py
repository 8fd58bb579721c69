"""Verify the referential integrity of a group's writes before they are committed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from functools import partial

from evenkeel.codes import IssueType, Severity, Side
from evenkeel.functions.times import utc_now
from evenkeel.history.trail import INTEGRITY_REPORT
from evenkeel.jobs.sides import Sides
from evenkeel.model import ForeignKey, TableConfig
from evenkeel.operators.compatibility import Issue
from evenkeel.operators.integrity import violation_counts
from evenkeel.session import run_in_parallel
from evenkeel.sources.warehouse import Transaction, Snapshot
from evenkeel.twin import Twin


def count_violations(
    before: Snapshot,
    after: Snapshot,
    sides: Sides,
    configs: Mapping[str, TableConfig],
    child_tables: Iterable[str],
    written_sides: Collection[Side],
) -> list[dict]:
    """Return one record per foreign key and side with its before, after and new violation counts.

    Pre-existing violations are tolerated, since rejecting them would block every run until they are fixed.
    """

    def build_before_after_pair(name: str, side: Side) -> Twin:
        old, new = (
            sides.twin(snapshot, name, configs.get(name, TableConfig()))
            for snapshot in (before, after)
        )
        return replace(old, a=old.rows(side), b=new.rows(side))

    def count_fk_violations(child: str, fk: ForeignKey, side: Side) -> dict:
        counts_df = violation_counts(
            build_before_after_pair(child, side),
            fk,
            build_before_after_pair(fk.parent, side),
        )
        return {
            "side": side,
            "table_name": child,
            "column_name": fk.label,
            **counts_df.first().asDict(),
        }

    checks = [
        partial(count_fk_violations, child, fk, side)
        for child in child_tables
        for fk in sides.spec(child).foreign_keys
        if sides.exists(before, fk.parent, Side.A)
        for side in written_sides
    ]
    return run_in_parallel(before.spark, checks)


def report_violations(txn: Transaction, run_id: int, counts: list[dict]) -> list[Issue]:
    """Store the counts in the integrity report, and return an issue for each foreign key with new violations."""
    issues = [
        _build_violation_issue(record) for record in counts if record["new_violations"]
    ]
    check_metadata = {
        "run_id": run_id,
        "check_date": utc_now(),
        "publishable": not issues,
    }
    INTEGRITY_REPORT.append(txn, [{**record, **check_metadata} for record in counts])
    return issues


def _build_violation_issue(record: Mapping) -> Issue:
    return Issue(
        record["table_name"],
        IssueType.FK_REPAIR_FAILED,
        Severity.BLOCKING,
        record["column_name"],
        side=Side(record["side"]),
        affected_rows=record["new_violations"],
    )
