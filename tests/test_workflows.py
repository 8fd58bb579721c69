from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from evenkeel import Policy, TableConfig, Twin
from evenkeel.errors import InvalidParameter, StaleStatistics
from evenkeel.history.trail import GAP_HEADER, RUN_HEADER, TABLE_STATISTICS
from evenkeel.jobs.statistics import get_latest_gap_report
from evenkeel.jobs.workflows import CatchUp, sync_gaps, sync_table_list
from evenkeel.model import BACKFILL_CONFIG
from evenkeel.operators.volumes import count_table_rows
from evenkeel.plans.gaps import GapFilter
from tests.small_shop import CLIENT, INVOICE, TABLES, get_counters, open_shop
from tests.support import assert_same_rows, create_df

NOW = datetime(2026, 1, 1)
PROFILE = replace(BACKFILL_CONFIG, excluded_columns=["stamp", "no_such_column"])


def test_sync_table_list_defaults_to_dry_run(warehouse, tmp_path):
    reconciler = open_shop(
        warehouse, tmp_path, tables={**TABLES, "ITEM": (*TABLES["ITEM"][:2], None)}
    )
    client_config = TableConfig(Policy("B_TO_A"), priority=7, excluded_columns=["name"])
    reconciler.configure({"CLIENT": client_config})

    presence_df, result = sync_table_list(
        reconciler, "invoice, Client,,item,ghost,client", PROFILE
    )

    expected = {
        "INVOICE": "SYNCABLE",
        "CLIENT": "SYNCABLE",
        "ITEM": "MISSING_IN_B",
        "GHOST": "MISSING_IN_BOTH",
    }
    assert_same_rows(presence_df, expected.items())
    assert reconciler.settings() == {
        "CLIENT": replace(client_config, excluded_columns=["name", "stamp"]),
        "INVOICE": replace(PROFILE, excluded_columns=[]),
    }
    assert result.run is None and result.blocking_issues.isEmpty()
    assert get_counters(result.rehearsal, "INVOICE") == (1, 0, 0, 0, 1)
    assert_same_rows(
        result.volumes.select("table_name", "verdict"),
        [("CLIENT", "A_MORE"), ("INVOICE", "A_MORE")],
    )


def test_sync_gaps_starts_with_dry_run_and_includes_parent_tables(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path)
    report, result = sync_gaps(
        reconciler, GapFilter("it_m", min_diff_pct=30), PROFILE, real=True, recount=True
    )
    assert result.run.request.requested == ("INVOICE",)
    assert_same_rows(
        RUN_HEADER.read(warehouse).select("run_id", "dry_run"), [(1, "Y"), (2, "N")]
    )
    assert_same_rows(
        result.volumes.select("table_name", "verdict"),
        [("CLIENT", "ALIGNED"), ("INVOICE", "ALIGNED")],
    )
    assert_same_rows(get_latest_gap_report(warehouse).details, report.details)
    assert TABLE_STATISTICS.read(warehouse).dropna().count() == 6


def test_sync_gaps_uses_stored_counts_and_rejects_missing_or_stale_statistics(
    warehouse, tmp_path
):
    reconciler = open_shop(warehouse, tmp_path)
    day = timedelta(days=1)
    with pytest.raises(StaleStatistics, match="never"):
        sync_gaps(reconciler)
    counts = [
        ("CLIENT", "A", 4, day),
        ("CLIENT", "B", 4, 9 * day),
        ("CLIENT", "B", 70, day),
        ("ITEM", "A", 3, day),
    ]
    with warehouse.draft() as draft:
        rows = [(*count, NOW - age) for *count, age in counts]
        TABLE_STATISTICS.append(
            draft, create_df(warehouse.spark, TABLE_STATISTICS.schema, rows)
        )
    with pytest.raises(StaleStatistics):
        sync_gaps(reconciler, real=True, max_age=day / 2, as_of=NOW)
    assert not warehouse.has(GAP_HEADER.name) and not reconciler.settings()

    report, result = sync_gaps(reconciler, max_age=day, as_of=NOW)
    expected = [
        ("CLIENT", "DIFF", 66),
        ("INVOICE", "NO_STATS_BOTH", None),
        ("ITEM", "NO_STATS_B", None),
    ]
    assert_same_rows(report.details.select("table_name", "gap_flag", "diff"), expected)
    assert list(result.rehearsal.outcomes) == ["CLIENT"] and TABLE_STATISTICS.read(
        warehouse
    ).count() == len(counts)


def test_many_tables_are_counted_in_one_action(spark):
    table_pairs = [
        Twin(f"T{size}", spark.range(0, size, 1, 1), spark.range(0), ("id",))
        for size in range(40)
    ]
    spark.sparkContext.setJobGroup("counting", "")
    counts_df = count_table_rows(spark, table_pairs)
    spark.sparkContext.setJobGroup("", "")
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("counting")) <= 2
    )
    assert_same_rows(
        counts_df,
        [
            row
            for size in range(40)
            for row in [(f"T{size}", "A", size), (f"T{size}", "B", 0)]
        ],
    )


def test_run_is_skipped_when_no_enabled_table_is_selected(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, specs=[CLIENT, INVOICE])
    reconciler.configure({"CLIENT": TableConfig(enabled=False)})
    assert (
        sync_gaps(reconciler, GapFilter(max_table_rows=1), real=True, recount=True)[1]
        == CatchUp()
    )
    assert sync_table_list(reconciler, "client", real=True)[1] == CatchUp()
    assert not warehouse.has(RUN_HEADER.name)


def test_invalid_table_lists_profiles_and_filters_are_rejected(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path)
    for request in (
        lambda: sync_table_list(reconciler, " , "),
        lambda: sync_table_list(reconciler, "client", TableConfig(Policy("DISABLED"))),
        lambda: sync_gaps(reconciler, GapFilter(max_tables=-1)),
    ):
        with pytest.raises(InvalidParameter):
            request()
    assert not (tmp_path / "warehouse").exists()
