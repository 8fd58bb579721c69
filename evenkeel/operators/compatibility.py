"""Schema and data checks that determine whether the two sides of a table can be reconciled."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Row
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType, StructField

from evenkeel.codes import IssueType, Severity, Side
from evenkeel.functions.columns import column
from evenkeel.operators.keys import key_profile
from evenkeel.twin import Twin, is_comparable_type


@dataclass(frozen=True)
class Issue:
    """An entry in the compatibility report. `side` is the side that `affected_rows` refers to."""

    table_name: str
    issue_type: IssueType
    severity: Severity = Severity.WARNING
    column_name: str | None = None
    detail_a: str | None = None
    detail_b: str | None = None
    side: Side | None = None
    affected_rows: int | None = None

    def __str__(self) -> str:
        return f"{self.issue_type} on {self.table_name}" + (
            f".{self.column_name}" if self.column_name else ""
        )


def get_blocking_issues(issues: Iterable[Issue]) -> list[Issue]:
    return [issue for issue in issues if issue.severity is Severity.BLOCKING]


@dataclass(frozen=True)
class TwinCheckResult:
    """Compatibility issues for a table pair, and whether its key is unique and non-null."""

    issues: list[Issue]
    primary_key: bool = False

    @property
    def repeats(self) -> list[Issue]:
        return [
            issue
            for issue in self.issues
            if issue.issue_type is IssueType.KEY_NOT_UNIQUE
        ]


def check_twin(twin: Twin, verify_key: bool = True) -> TwinCheckResult:
    """Check schema compatibility and, if `verify_key` is set, key uniqueness on each side."""
    if not twin.key:
        return TwinCheckResult(
            [Issue(twin.name, IssueType.PK_MISSING, Severity.BLOCKING)]
        )
    issues = find_schema_issues(twin)
    key_columns = {name.upper() for name in twin.key}
    if not verify_key or any(
        issue.column_name in key_columns for issue in get_blocking_issues(issues)
    ):
        return TwinCheckResult(issues, twin.primary_key)
    profiles = sorted(key_profile(twin).collect())
    duplicate_issues = [
        _build_duplicate_key_issue(twin, profile)
        for profile in profiles
        if not profile.is_unique
    ]
    return TwinCheckResult(
        duplicate_issues[:1] + issues,
        not duplicate_issues and not any(profile.null_key_rows for profile in profiles),
    )


def find_schema_issues(twin: Twin) -> list[Issue]:
    """Return at most one schema issue per column. Missing or unsupported columns block only if part of the key."""
    fields_a = twin.fields(Side.A)
    fields_b = twin.fields(Side.B)
    key_columns = [name.upper() for name in twin.key]
    excluded = {name.upper() for name in twin.excluded}
    issues = []
    for name in dict.fromkeys([*key_columns, *fields_a, *fields_b]):
        a, b = fields_a.get(name), fields_b.get(name)
        classification = _classify_column_issue(
            a, b, in_key=name in key_columns, excluded=name in excluded
        )
        if classification:
            only_side = None if bool(a) == bool(b) else Side.A if a else Side.B
            issues.append(
                Issue(
                    twin.name,
                    *classification,
                    name,
                    _format_column_type(a),
                    _format_column_type(b),
                    only_side,
                )
            )
    return issues


def with_affected_rows(twin: Twin, issues: Iterable[Issue]) -> list[Issue]:
    """Set `affected_rows` to the number of non-null values that a run will not sync.

    Applies to columns that exist on only one side. Scans each side at most once.
    """
    issues = list(issues)
    counts_by_issue = {}
    for side in Side:
        side_issues = [
            issue for issue in issues if issue.side is side and issue.column_name
        ]
        if side_issues:
            counts = (
                twin.rows(side)
                .agg(*(count(column(issue.column_name)) for issue in side_issues))
                .first()
            )
            counts_by_issue.update(zip(side_issues, counts))
    return [
        replace(issue, affected_rows=counts_by_issue.get(issue, issue.affected_rows))
        for issue in issues
    ]


def _classify_column_issue(
    a: StructField | None, b: StructField | None, in_key: bool, excluded: bool
) -> tuple[IssueType, Severity] | None:
    severity = Severity.BLOCKING if in_key else Severity.WARNING
    if a is None or b is None:
        return IssueType.MISSING_IN_A if a is None else IssueType.MISSING_IN_B, severity
    if not (is_comparable_type(a.dataType) and is_comparable_type(b.dataType)):
        return IssueType.UNSUPPORTED_TYPE, severity
    if a.dataType.simpleString() != b.dataType.simpleString():
        both_decimal = isinstance(a.dataType, DecimalType) and isinstance(
            b.dataType, DecimalType
        )
        return (
            IssueType.LENGTH_MISMATCH if both_decimal else IssueType.TYPE_MISMATCH
        ), Severity.BLOCKING
    if a.nullable != b.nullable:
        return IssueType.NULLABLE_MISMATCH, Severity.WARNING
    if in_key and excluded:
        return IssueType.KEY_COLUMN_EXCLUDED, Severity.WARNING
    return None


def _format_column_type(field: StructField | None) -> str | None:
    return field and field.dataType.simpleString() + (
        "" if field.nullable else " not null"
    )


def _build_duplicate_key_issue(twin: Twin, profile: Row) -> Issue:
    return Issue(
        twin.name,
        IssueType.KEY_NOT_UNIQUE,
        Severity.BLOCKING,
        detail_a=",".join(twin.key).upper(),
        side=Side(profile.side),
        affected_rows=profile.row_count - profile.distinct_keys,
    )
