"""Pre-run validation that determines whether a table can be included in a run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql.functions import col

from evenkeel.codes import IssueType, RepeatedKeys, Severity, Side
from evenkeel.frames import from_records
from evenkeel.jobs.sides import Sides
from evenkeel.model import RunOptions, TableConfig, parse_names
from evenkeel.operators.compatibility import (
    Issue,
    TwinCheckResult,
    get_blocking_issues,
    check_twin,
    with_affected_rows,
)
from evenkeel.plans.structure import find_structural_issues
from evenkeel.sources.warehouse import Transaction, Snapshot
from evenkeel.twin import Twin


def check_declared_schemas(
    sides: Sides, configs: Mapping[str, TableConfig]
) -> dict[str, list[Issue]]:
    """Return the mismatches between both sides' declared schemas for each table, without reading table data."""
    issues = {name: [] for name in configs}
    for spec in map(sides.spec, configs):
        keys = [",".join(key).upper() for key in (spec.key, spec.key_b)]
        if all(keys) and keys[0] != keys[1]:
            issues[spec.name].append(
                Issue(spec.name, IssueType.PK_MISMATCH, Severity.BLOCKING, None, *keys)
            )
    if sides.dictionary is not None:
        records = [
            {
                "table_name": name,
                "key_columns": parse_names(sides.spec(name).key) or config.key_columns,
            }
            for name, config in configs.items()
        ]
        tables_to_check = from_records(
            sides.dictionary.sparkSession,
            records,
            "table_name string, key_columns array<string>",
        )
        dictionary_entries = sides.dictionary.filter(
            col("table_name").isin(list(configs))
        )
        for row in find_structural_issues(
            dictionary_entries, tables_to_check
        ).collect():
            enum_fields = {
                "issue_type": IssueType(row.issue_type),
                "severity": Severity(row.severity),
            }
            issues[row.table_name].append(Issue(**row.asDict() | enum_fields))
    return issues


def check_for_run(
    draft: Transaction,
    sides: Sides,
    name: str,
    config: TableConfig,
    options: RunOptions,
    declared: Sequence[Issue],
) -> TwinCheckResult:
    """Validate a table, suppressing or downgrading the issues that the run is configured to handle.

    The table is not read if `declared` contains an unhandled blocking issue.
    """
    can_create_b = options.create_missing_table and config.policy.inserts_into(Side.B)
    suppressed_issue = (None, IssueType.MISSING_IN_B) if can_create_b else None
    declared = [
        issue
        for issue in declared
        if (issue.column_name, issue.issue_type) != suppressed_issue
    ]
    if get_blocking_issues(declared):
        return TwinCheckResult(declared)
    existence_issues = _check_table_exists(
        draft, sides, name, [Side.A] if can_create_b else Side
    )
    result = (
        TwinCheckResult(existence_issues)
        if existence_issues
        else _check_stored_table(draft, sides, name, config, options)
    )
    return replace(result, issues=merged_issues(result.issues, declared))


def check_with_evidence(
    tables: Snapshot, sides: Sides, name: str, config: TableConfig
) -> list[Issue]:
    """Return a table's issues with affected row counts.

    If there are duplicate keys, only those issues are returned, since they must be fixed first.
    """
    if existence_issues := _check_table_exists(tables, sides, name, Side):
        return existence_issues
    twin = sides.twin(tables, name, config)
    result = check_twin(twin)
    return result.repeats or with_affected_rows(twin, result.issues)


def merged_issues(found: Sequence[Issue], declared: Sequence[Issue]) -> list[Issue]:
    """Merge a table's data and declared-schema issues, deduplicating by column, issue type and severity."""
    issues_by_key = {
        (issue.column_name, issue.issue_type, issue.severity): issue
        for issue in (*declared, *found)
    }
    return list(issues_by_key.values())


def _check_stored_table(
    draft: Transaction,
    sides: Sides,
    name: str,
    config: TableConfig,
    options: RunOptions,
) -> TwinCheckResult:
    twin = sides.twin(draft, name, config)
    if options.trust_declared_keys and sides.spec(name).key:
        return check_twin(twin, verify_key=False)
    result = _check_with_cache(draft, twin, sides.origin(draft, name))
    if options.repeated_keys is RepeatedKeys.SET_ASIDE:
        warnings = {
            issue: replace(issue, severity=Severity.WARNING) for issue in result.repeats
        }
        return replace(
            result, issues=[warnings.get(issue, issue) for issue in result.issues]
        )
    return result


def _check_with_cache(
    draft: Transaction, twin: Twin, origin: str | None
) -> TwinCheckResult:
    """Validate a table pair, caching the key uniqueness check to avoid a shuffle.

    Runs preserve key uniqueness, so the cached result stays valid until new data arrives.
    """
    cache_key = f"unique_key/{twin.name}"
    fingerprint = f"{twin.key} in {origin}"
    cached = draft.note(cache_key)
    if origin and cached and cached["subject"] == fingerprint:
        return check_twin(
            replace(twin, primary_key=cached["primary"]), verify_key=False
        )
    result = check_twin(twin)
    draft.set_note(
        cache_key,
        (
            None
            if get_blocking_issues(result.issues)
            else {"subject": fingerprint, "primary": result.primary_key}
        ),
    )
    return result


def _check_table_exists(
    tables: Snapshot, sides: Sides, name: str, required_sides: Iterable[Side]
) -> list[Issue]:
    missing_sides = [
        side for side in required_sides if not sides.exists(tables, name, side)
    ]
    return [
        Issue(name, IssueType(f"MISSING_IN_{side}"), Severity.BLOCKING)
        for side in missing_sides[:1]
    ]
