"""Physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from evenkeel.queries.index import get_jobs
from tests.support import data_dir, get_executed_plan


@pytest.fixture
def plan_of(spark, as_if_large):
    return lambda name: get_executed_plan(get_jobs()[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("row_digests", 0),
        ("large_value_digests", 0),
        ("cast_losses", 0),
        ("gap_by_month", 1),
        ("partition_fingerprints", 1),
        ("diff_without_key", 1),
        ("diff_on_business_key", 1),
        ("conflict_columns", 1),
        ("diff_rows", 2),
        ("policy_preview", 2),
        ("run_rollup", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)


@pytest.mark.parametrize(
    "name, unread",
    [
        ("gap_by_month", "amount"),
        ("diff_on_business_key", "notes"),
        ("policy_preview", "updated_date"),
        ("recurring_conflicts", "value_a"),
        ("effective_keys", "column_defs"),
        ("gap_report_totals", "column_defs"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(name))
    assert scans and not any(unread in scan for scan in scans)
