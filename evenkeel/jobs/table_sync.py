"""Sync a single table within a run: compare its sides without modifying them, then write the resulting changes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from evenkeel.codes import DiffType, IssueType, Side
from evenkeel.frames import union_all
from evenkeel.functions.times import utc_now
from evenkeel.history.trail import CONFLICT_LOG, to_conflict_log_rows
from evenkeel.jobs.sides import Sides, side_table_name
from evenkeel.joins import lookup_join
from evenkeel.model import Policy
from evenkeel.operators import compare, resolve
from evenkeel.operators.compatibility import Issue
from evenkeel.operators.keys import repeated_keys
from evenkeel.operators.volumes import filter_changed_groups
from evenkeel.session import run_in_parallel
from evenkeel.sources.scratch import materialize
from evenkeel.sources.warehouse import Transaction, TableFiles, Snapshot
from evenkeel.twin import Twin


def differences_table_name(name: str) -> str:
    """Return the warehouse table name for the latest run's differences, stored as full rows."""
    return f"differences/{name}"


def written_table_name(name: str, side: Side) -> str:
    """Return the warehouse table name for rows the latest run wrote to a side. The table shares the side's files."""
    return f"written/{side_table_name(name, side)}"


def quarantine_table_name(name: str) -> str:
    """Return the warehouse table name for duplicate-key rows that the latest run quarantined from both sides."""
    return f"set_aside/{name}"


@dataclass(frozen=True)
class Comparison:
    """The staged comparison results for one table. `found` holds the difference counts by type."""

    twin: Twin
    policy: Policy
    found: dict[str, int]
    differences: TableFiles
    conflicts: TableFiles | None
    set_aside: TableFiles | None

    def read_differences(self) -> DataFrame:
        return self.differences.read(self.twin.a.sparkSession)

    def differing_keys(self) -> DataFrame:
        return resolve.differing_keys(self.twin, self.read_differences())

    def new_rows_for_b(self) -> DataFrame:
        return (
            self.read_differences()
            .filter(col("diff_type") == DiffType.INSERT_TO_B)
            .select(f"{Side.A}.*")
        )


def compare_table(
    snapshot: Snapshot,
    pair: Twin,
    policy: Policy,
    run_id: int,
    set_repeats_aside: bool,
    fingerprint_by: str | None,
) -> Comparison:
    """Compare the sides once. Counts, conflicts and writes all derive from the staged differences."""
    quarantine_files = conflict_files = None
    if set_repeats_aside:
        pair, duplicates_df = _split_duplicate_keys(pair)
        quarantine_files = snapshot.stage(duplicates_df)
    if fingerprint_by:
        pair = filter_changed_groups(pair, expr(fingerprint_by))
    diff_files, diff_counts = snapshot.stage_measured(
        compare.differences(pair), **compare.diff_type_counts()
    )
    if diff_counts[DiffType.CONFLICT_CANDIDATE]:
        conflicts_df = resolve.build_conflict_records(
            pair, diff_files.read(snapshot.spark), policy
        )
        conflict_files = CONFLICT_LOG.stage(
            snapshot, to_conflict_log_rows(conflicts_df, run_id, utc_now())
        )
    return Comparison(
        pair, policy, diff_counts, diff_files, conflict_files, quarantine_files
    )


def store_comparison(txn: Transaction, comparison: Comparison) -> None:
    """Overwrite the previous run's differences and quarantine tables, and reset its written-rows tables."""
    txn.put(differences_table_name(comparison.twin.name), comparison.differences)
    txn.put(quarantine_table_name(comparison.twin.name), comparison.set_aside)
    for side in Side:
        txn.put(
            written_table_name(comparison.twin.name, side),
            TableFiles(comparison.twin.rows(side).schema),
        )


def create_if_missing(txn: Transaction, sides: Sides, pair: Twin) -> list[Issue]:
    """Create an empty table on side B if it does not exist, and return any issues to report."""
    if sides.exists(txn, pair.name, Side.B):
        return []
    sides.create(txn, pair, Side.B)
    return [
        Issue(pair.name, IssueType.TABLE_CREATED_IN_B, detail_b=pair.b.schema.toDDL())
    ]


def write_sides(
    txn: Transaction, sides: Sides, comparison: Comparison, dry_run: bool
) -> None:
    """Validate and write the changes for both sides. A dry run stops after validation."""
    pair = comparison.twin
    policy = comparison.policy
    diff_counts = comparison.found
    diff_df = comparison.read_differences()

    def write_side(side: Side) -> None:
        changes_df = resolve.get_rows_to_write(pair, diff_df, policy, side)
        sides.enforce_limits(pair, side, changes_df)
        if not dry_run:
            has_updates = (
                policy.updates(side) and diff_counts[DiffType.CONFLICT_CANDIDATE]
            )
            written_files = sides.write(
                txn,
                pair,
                side,
                changes_df,
                comparison.differing_keys() if has_updates else None,
            )
            txn.put(written_table_name(pair.name, side), written_files)

    changed_sides = [
        side
        for side in Side
        if any(
            diff_counts[kind] for kind in resolve.get_written_diff_types(policy, side)
        )
    ]
    run_in_parallel(txn.spark, [partial(write_side, side) for side in changed_sides])


def _split_duplicate_keys(pair: Twin) -> tuple[Twin, DataFrame]:
    """Filter out rows whose key is duplicated on either side; return the filtered pair and the removed rows."""
    duplicate_keys_df = materialize(repeated_keys(pair))

    def join_duplicate_keys(side: Side, how: str) -> DataFrame:
        return lookup_join(
            pair.rows(side), duplicate_keys_df, pair.key, how, null_safe=True
        )

    duplicates_df = union_all(
        join_duplicate_keys(side, "left_semi").withColumn("_side", lit(side))
        for side in Side
    )
    return (
        replace(
            pair,
            a=join_duplicate_keys(Side.A, "left_anti"),
            b=join_duplicate_keys(Side.B, "left_anti"),
        ),
        duplicates_df,
    )
