"""Helpers for reading the published results of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from evenkeel.codes import Severity, Status
from evenkeel.history.trail import RUN_LOG, get_check_issues
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.record import RunRecord
from evenkeel.operators.resolve import COUNTERS


def run_log(reconciler: Reconciler, run: RunRecord | None) -> DataFrame:
    return RUN_LOG.read(reconciler.warehouse).filter(
        col("run_id") == (run.run_id if run else None)
    )


def get_run_results(reconciler: Reconciler, run: RunRecord | None) -> DataFrame:
    """Return each table in a run with its log entry and its published row counts at call time."""
    results_df = reconciler.volumes(run.outcomes if run else ()).join(
        run_log(reconciler, run), "table_name", "left"
    )
    return results_df.fillna({"status": Status.EXCLUDED, **dict.fromkeys(COUNTERS, 0)})


def get_blocking_issue_types(reconciler: Reconciler, run: RunRecord) -> DataFrame:
    """Return the tables blocked by a run's validation, with their sorted issue types in `blocking_issues`."""
    blocking_issues_df = get_check_issues(reconciler.warehouse, run.check_id).filter(
        col("severity") == Severity.BLOCKING
    )
    return blocking_issues_df.groupBy("table_name").agg(
        sort_array(collect_set("issue_type")).alias("blocking_issues")
    )
