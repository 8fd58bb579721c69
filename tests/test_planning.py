"""Persisted output of the data dictionary jobs, and planning of a full sync run."""

from collections import defaultdict
from datetime import timedelta

import pytest

from evenkeel import CycleHandling, ForeignKey, Side, TableSpec
from evenkeel.errors import InvalidParameter, NotFound, StaleStatistics
from evenkeel.history.trail import COMPATIBILITY_REPORT, GAP_HEADER, SYNC_CONFIG
from evenkeel.jobs import checks, registration, scope, statistics
from evenkeel.plans.clusters import build_run_plan
from evenkeel.plans.configuration import get_table_configs
from evenkeel.plans.dictionary import filter_side
from evenkeel.plans.specs import build_table_specs
from evenkeel.queries import load_expected_sql, planning, shop
from tests.support import assert_same_rows, data_dir, connect_duckdb


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def dictionary(spark, folder):
    return shop.read(spark, folder, "dict_tables")


@pytest.fixture(scope="module")
def configuration(spark, folder):
    return shop.read(spark, folder, "sync_config")


def run_expected_sql(folder, name):
    return connect_duckdb(folder).execute(load_expected_sql(name)).fetchall()


def test_schema_check_accepts_one_multiple_or_all_tables(
    warehouse, dictionary, configuration
):
    single_check = checks.check_structure(warehouse, dictionary, configuration, "BUYER")
    subset_check = checks.check_structure(
        warehouse, dictionary, configuration, ["PURCHASE", "NO_SUCH_TABLE"]
    )
    full_check = checks.check_structure(warehouse, dictionary, configuration)
    assert [check.check_id for check in (single_check, subset_check, full_check)] == [
        1,
        2,
        3,
    ]
    assert [
        check.has_blocking_issues()
        for check in (single_check, subset_check, full_check)
    ] == [False, True, True]
    details_df = single_check.issues.selectExpr(
        "column_name", "detail_a IS NULL", "detail_b IS NULL"
    )
    assert_same_rows(
        details_df, [("RISK_BAND", False, True), ("PORTAL_VISITS", True, False)]
    )
    assert_same_rows(
        subset_check.blocking_summary(), [("NO_SUCH_TABLE", "MISSING_IN_A", 1)]
    )
    with pytest.raises(InvalidParameter):
        checks.check_structure(warehouse, dictionary, configuration, [])


def test_non_deferrable_cycles_are_blocking_in_block_mode(
    warehouse, dictionary, folder
):
    affected_df = checks.check_cycles(warehouse, dictionary, CycleHandling.BLOCK)
    cycle_rows = run_expected_sql(folder, "fk_cycles")
    non_deferrable_clusters = {
        (cluster, size)
        for _, cluster, size, _, issue in cycle_rows
        if issue != "FK_CYCLE_DEFERRABLE"
    }
    report_df = COMPATIBILITY_REPORT.read(warehouse)
    blocking_df = report_df.filter(
        "severity = 'BLOCKING' AND issue_type = 'FK_CYCLE_NOT_DEFERRABLE'"
    )
    assert_same_rows(
        affected_df.join(blocking_df, "table_name").groupBy("cluster_name").count(),
        non_deferrable_clusters,
    )
    warnings_df = report_df.exceptAll(blocking_df).select(
        "table_name", "issue_type", "severity"
    )
    assert_same_rows(
        warnings_df,
        [
            (row[0], row[-1], "WARNING")
            for row in cycle_rows
            if row[-1] == "FK_CYCLE_DEFERRABLE"
        ],
    )


def test_builds_table_specs_from_dictionary(dictionary):
    specs = {
        spec.name: spec
        for spec in build_table_specs(
            dictionary, ["BUYER", "EVENT_JOURNAL", "NO_SUCH_TABLE"]
        )
    }
    assert {name: spec.key for name, spec in specs.items()} == {
        "BUYER": ("BUYER_ID",),
        "EVENT_JOURNAL": (),
    }
    buyer = specs["BUYER"]
    assert (buyer.foreign_keys, buyer.large_columns) == (
        (ForeignKey("SPONSOR_ID", "BUYER", True),),
        ("NOTES", "BADGE"),
    )
    assert {"FULL_NAME NOT_NULL", "CREDIT_LIMIT FITS_TYPE decimal(12,2)"} <= set(
        map(str, buyer.limits_b)
    )


def test_register_parents_inserts_once_and_preserves_existing_rows(
    spark, dictionary, configuration, folder
):
    warehouse = shop.create_seeded_warehouse(spark, folder, SYNC_CONFIG)
    registration.register_parents(warehouse, dictionary)
    second_result = registration.register_parents(warehouse, dictionary)
    assert second_result.issues.filter("issue_type = 'FK_PARENT_ENROLLED'").isEmpty()
    added_rows = [
        (
            name,
            "Y",
            direction,
            "INSERT_UPDATE",
            "ERROR_ON_CONFLICT",
            100,
            [],
            [],
            "AUTO_FK_LINEAGE",
        )
        for name, _, direction in run_expected_sql(folder, "enrol_parents")
        if direction
    ]
    assert_same_rows(SYNC_CONFIG.read(warehouse), configuration.collect() + added_rows)


@pytest.mark.parametrize(
    "register", [registration.register_gaps, registration.register_discovered]
)
def test_registration_is_idempotent(spark, dictionary, configuration, folder, register):
    warehouse = shop.create_seeded_warehouse(spark, folder, SYNC_CONFIG)
    register(warehouse, dictionary)
    first_config_df = SYNC_CONFIG.read(warehouse)
    register(warehouse, dictionary)
    assert_same_rows(SYNC_CONFIG.read(warehouse), first_config_df)
    assert (
        configuration.drop("excluded_columns")
        .exceptAll(first_config_df.drop("excluded_columns"))
        .isEmpty()
    )


def test_gap_reports_get_sequential_ids_and_reject_stale_statistics(
    warehouse, dictionary
):
    side_dfs = [filter_side(dictionary, side) for side in Side]
    with pytest.raises(StaleStatistics):
        statistics.report_gaps(
            warehouse,
            *side_dfs,
            timedelta(days=1),
            as_of=shop.EXTRACT_TIME + timedelta(days=2)
        )
    with pytest.raises(NotFound):
        statistics.get_latest_gap_report(warehouse)
    assert not warehouse.unused_folders()

    statistics.report_gaps(
        warehouse, *side_dfs, timedelta(days=30), as_of=shop.EXTRACT_TIME
    )
    second_report = statistics.report_gaps(
        warehouse, *(df.filter("table_name < 'M'") for df in side_dfs)
    )
    latest_report = statistics.get_latest_gap_report(warehouse)
    assert (latest_report.header.gap_id, GAP_HEADER.read(warehouse).count()) == (2, 2)
    assert (
        latest_report.header.tables_gap
        == latest_report.details.filter("gap_flag = 'DIFF'").count()
    )
    assert_same_rows(latest_report.details, second_report.details)


def test_plan_matches_sync_execution_order(spark, configuration, folder):
    foreign_keys = defaultdict(list)
    for child, parent, deferrable in run_expected_sql(folder, "parts/links"):
        foreign_keys[child.upper()].append(ForeignKey("id", parent, deferrable))

    def get_spec(name):
        return TableSpec(name, foreign_keys=foreign_keys[name])

    plan = planning.plan_whole_run(spark, folder).collect()
    original_names = {row.table_name.upper(): row.table_name for row in plan}
    stored_configs = get_table_configs(
        configuration, [row.table_name for row in configuration.collect()]
    )
    configs = {name.upper(): config for name, config in stored_configs.items()}
    full_scope = scope.with_ancestors(
        scope.Scope([n for n in configs if configs[n].enabled], configs), get_spec, True
    )
    active_tables = [
        name for name in full_scope.names if full_scope.settings[name].active
    ]
    assert_same_rows(
        [
            (row.table_name.upper(), row.origin == "ENROLLED", row.sync_direction)
            for row in plan
        ],
        [
            (
                name,
                name in full_scope.registered,
                full_scope.settings[name].policy.direction,
            )
            for name in active_tables
        ],
    )

    excluded_rows = [
        row for row in plan if row.action == "EXCLUDE" and row.origin == "CONFIGURED"
    ]
    reasons = [
        (row.table_name, reason)
        for row in excluded_rows
        for reason in row.excluded_for.split(",")
    ]
    assert_same_rows(
        reasons, [row[:2] for row in run_expected_sql(folder, "blocking_issue_summary")]
    )

    scheduled_rows = sorted(
        (row for row in plan if row.action == "RUN"), key=lambda row: row.run_order
    )
    assert [row.run_order for row in scheduled_rows] == list(
        range(1, len(scheduled_rows) + 1)
    )
    assert [row.avg_priority for row in scheduled_rows] == sorted(
        row.avg_priority for row in scheduled_rows
    )
    scheduled_configs = {
        row.table_name.upper(): full_scope.settings[row.table_name.upper()]
        for row in scheduled_rows
    }
    run_order_by_table = {row.table_name: row.run_order for row in scheduled_rows}
    for group in scope.build_commit_groups(
        scheduled_configs, get_spec, CycleHandling.DISABLE_FK
    )[0]:
        positions = {name: run_order_by_table[original_names[name]] for name in group}
        assert max(positions.values()) - min(positions.values()) == len(group) - 1
        ordered, blocked_by_cycle = scope.topological_sort(group, get_spec)
        assert blocked_by_cycle == sorted(
            name
            for name in group
            if scheduled_rows[positions[name] - 1].load_level is None
        )
        for name in ordered:
            assert all(
                positions[parent] < positions[name]
                for parent in get_spec(name).parents & positions.keys()
            )


def test_plan_excludes_entire_clusters_with_non_deferrable_cycles(
    dictionary, configuration
):
    plan = (
        build_run_plan(dictionary, configuration, CycleHandling.BLOCK)
        .filter("cluster_name IS NOT NULL")
        .collect()
    )
    excluded_clusters = {
        row.cluster_name
        for row in plan
        if row.excluded_for == "FK_CYCLE_NOT_DEFERRABLE"
    }
    assert excluded_clusters
    assert all(
        (row.run_order is None) == (row.cluster_name in excluded_clusters)
        for row in plan
    )
