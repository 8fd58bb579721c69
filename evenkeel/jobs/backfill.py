"""Backfill missing parent rows on side B before inserting the child rows that reference them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from evenkeel.codes import Backfill, IssueType, Side
from evenkeel.errors import IncompatibleTable
from evenkeel.frames import conform_to_schema
from evenkeel.functions.columns import columns
from evenkeel.jobs.scope import topological_sort, find_reachable
from evenkeel.jobs.sides import Sides
from evenkeel.model import TableConfig, TableSpec
from evenkeel.operators.compatibility import Issue, get_blocking_issues, check_twin
from evenkeel.operators.integrity import find_missing_ancestors, find_missing_parents
from evenkeel.sources.warehouse import Transaction
from evenkeel.twin import Twin


def backfill_table_name(child: str, parent: str) -> str:
    """Return the name of the warehouse table that stores a child's latest missing parent keys and their presence on A."""
    return f"backfill/{child}/{parent}"


def backfill_parents(
    txn: Transaction,
    sides: Sides,
    configs: Mapping[str, TableConfig],
    child: TableSpec,
    inserts: DataFrame,
    depth: Backfill,
    dry_run: bool,
) -> list[Issue]:
    """Copy missing parent rows in topological order, ancestors first, and return the issues to report.

    Parent rows missing from both sides are reported but do not block the run. A dry run only counts rows.
    """
    ancestors = child.parents
    if depth is Backfill.LINEAGE:
        ancestors = find_reachable(ancestors, lambda name: sides.spec(name).parents)
    shared_tables = [
        name
        for name in ancestors - {child.name}
        if all(sides.exists(txn, name, side) for side in Side)
    ]
    if not child.parents.intersection(shared_tables):
        return []
    ordered, cycle_dependent = topological_sort(shared_tables, sides.spec)
    twins = {
        name: sides.twin(txn, name, configs.get(name, TableConfig()))
        for name in ordered + cycle_dependent
    }
    for twin in twins.values():
        if blocking_issues := get_blocking_issues(
            check_twin(twin, verify_key=False).issues
        ):
            raise IncompatibleTable(
                f"cannot backfill the parents of {child.name}: {blocking_issues[0]}"
            )

    if depth is Backfill.LINEAGE:
        missing_keys = find_missing_ancestors(
            inserts, child, {name: sides.spec(name) for name in twins}, twins
        )
    else:
        fks_by_parent = {
            name: [fk for fk in child.foreign_keys if fk.parent == name]
            for name in twins
        }
        missing_keys = {
            name: find_missing_parents(inserts, fks_by_parent[name], twin)
            for name, twin in twins.items()
        }

    issues = [
        issue
        for name in twins
        for issue in _copy_parent_rows(
            txn, sides, child.name, twins[name], missing_keys[name], dry_run
        )
    ]
    if backfilled_count := sum(
        issue.affected_rows
        for issue in issues
        if issue.issue_type is IssueType.PARENT_BACKFILLED
    ):
        issues.append(
            Issue(
                child.name,
                IssueType.FK_CHILD_RETRIED,
                side=Side.B,
                affected_rows=backfilled_count,
            )
        )
    return issues


def _copy_parent_rows(
    txn: Transaction,
    sides: Sides,
    child: str,
    parent: Twin,
    missing_keys: DataFrame,
    dry_run: bool,
) -> list[Issue]:
    rows_on_a = col("rows_on_a")
    metrics = {
        "available": count_if(rows_on_a == 1),
        "lost": count_if(rows_on_a == 0),
        "repeated": count_if(rows_on_a > 1),
    }
    key_files, counts = txn.stage_measured(missing_keys, **metrics)
    if counts["repeated"]:
        raise IncompatibleTable(
            f"{counts['repeated']} keys of {parent.name} that {child} needs repeat on side A"
        )
    txn.put(backfill_table_name(child, parent.name), key_files)
    if counts["available"] and not dry_run:
        staged_keys = key_files.read(txn.spark)
        source_rows = parent.a.select(*columns(parent.synced)).join(
            staged_keys, list(parent.key), "left_semi"
        )
        backfill_rows = conform_to_schema(source_rows, parent.b.schema)
        sides.enforce_limits(parent, Side.B, backfill_rows)
        sides.write(txn, parent, Side.B, backfill_rows)
    issue_counts = {
        IssueType.PARENT_BACKFILLED: counts["available"],
        IssueType.PARENT_BACKFILL_FAILED: counts["lost"],
    }
    return [
        Issue(
            parent.name,
            issue_type,
            detail_a=f"needed by {child}",
            side=Side.B,
            affected_rows=count,
        )
        for issue_type, count in issue_counts.items()
        if count
    ]
