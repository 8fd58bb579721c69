"""Every built-in job with a SQL equivalent returns the same result as its reference query."""

from pathlib import Path

import pytest

from evenkeel.queries import load_expected_sql, list_sql_jobs
from evenkeel.queries.index import get_jobs
from tests.odd_shop import write_edge_case_shop
from tests.support import assert_matches_sql, data_dir

JOBS = get_jobs()

# Sync and streaming jobs are slow, so only one job per write strategy runs on the edge-case dataset.
WRITE_JOBS = [
    "sync_all",
    "sync_table_both_ways",
    "sync_configured_key",
    "stream_upsert",
    "stream_insert_if_absent",
]
REPORT_JOBS = [
    name
    for name in list_sql_jobs()
    if not JOBS[name].__module__.endswith(("_runs", "streams"))
]
HOT_KEY_JOBS = [
    "orphan_rows",
    "last_table_state",
    "parent_order_check",
    "dry_versus_real",
    "conflict_summary",
]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql(spark, name):
    folder = data_dir("sf0.001")
    assert_matches_sql(JOBS[name](spark, folder), load_expected_sql(name), folder)


@pytest.mark.parametrize("name", [*REPORT_JOBS, "sync_all"])
def test_job_matches_sql_on_generated_edge_cases(spark, odd_folder, name):
    assert_matches_sql(
        JOBS[name](spark, odd_folder), load_expected_sql(name), odd_folder
    )


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_job_matches_sql_on_edge_case_dataset(spark, name):
    if not Path(folder := data_dir("odd")).is_dir():
        pytest.skip("the data set has no folder of odd rows")
    assert_matches_sql(JOBS[name](spark, folder), load_expected_sql(name), folder)


@pytest.mark.parametrize("name", HOT_KEY_JOBS)
def test_job_matches_sql_with_broadcast_disabled(spark, odd_folder, name, as_if_large):
    assert_matches_sql(
        JOBS[name](spark, odd_folder), load_expected_sql(name), odd_folder
    )
