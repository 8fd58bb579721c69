"""Data dictionary checks whose results are stored in the compatibility report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from evenkeel.codes import CycleHandling, IssueType, Severity, Side
from evenkeel.errors import InvalidParameter
from evenkeel.frames import from_records
from evenkeel.history.trail import COMPATIBILITY_REPORT, get_check_issues, report_issues
from evenkeel.operators.compatibility import Issue
from evenkeel.plans.clusters import find_cycle_dependent_tables
from evenkeel.plans.configuration import is_enabled
from evenkeel.plans.dictionary import filter_side
from evenkeel.plans.structure import blocking_summary, find_structural_issues
from evenkeel.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class CheckResult:
    """The id and stored issues of a compatibility check."""

    check_id: int
    issues: DataFrame

    def has_blocking_issues(self) -> bool:
        return not self.issues.filter(col("severity") == Severity.BLOCKING).isEmpty()

    def blocking_summary(self) -> DataFrame:
        return blocking_summary(self.issues)


def store_check(snapshot: Snapshot, issues: DataFrame | Iterable[Issue]) -> CheckResult:
    """Append issues to the compatibility report under a new check id."""
    with snapshot.draft() as txn:
        check_id = COMPATIBILITY_REPORT.next_id(txn)
        report_issues(txn, check_id, issues)
    return CheckResult(check_id, get_check_issues(snapshot, check_id))


def check_structure(
    warehouse: Warehouse,
    dictionary: DataFrame,
    config_df: DataFrame,
    names: str | Iterable[str] | None = None,
) -> CheckResult:
    """Compare both sides' data dictionaries for one table, a list of exact names, or all enabled tables (default)."""
    if names is None:
        tables_to_check = config_df.filter(is_enabled())
    else:
        records = [
            {"table_name": name}
            for name in ({names} if isinstance(names, str) else set(names))
        ]
        if not records:
            raise InvalidParameter("the list of tables is empty")
        tables_to_check = from_records(
            warehouse.spark, records, "table_name string"
        ).join(config_df, "table_name", "left")
    return store_check(warehouse, find_structural_issues(dictionary, tables_to_check))


def check_cycles(
    warehouse: Warehouse,
    dictionary: DataFrame,
    handling: CycleHandling = CycleHandling.DISABLE_FK,
) -> DataFrame:
    """Report and return the side A tables that depend on a foreign key cycle or, under BLOCK, are excluded by one."""
    cycle_dependent = find_cycle_dependent_tables(
        dictionary, filter_side(dictionary, Side.A), handling
    )
    is_blocking = col("issue_type") == IssueType.FK_CYCLE_NOT_DEFERRABLE
    severity = when(is_blocking, Severity.BLOCKING).otherwise(Severity.WARNING)
    detail = format_string("cluster %s of %d tables", "cluster_name", "cluster_size")
    store_check(
        warehouse,
        cycle_dependent.withColumns({"severity": severity, "detail_a": detail}),
    )
    return cycle_dependent
