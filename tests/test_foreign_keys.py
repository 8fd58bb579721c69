"""Tests for backfilling parent rows and verifying foreign keys before a table group is published."""

import pytest

from evenkeel import ForeignKey, Policy, RunOptions, TableSpec
from evenkeel.history.trail import CONFLICT_LOG, INTEGRITY_REPORT, get_check_issues
from tests.small_shop import (
    CLIENT,
    INVOICE,
    TABLES,
    get_counters,
    open_shop,
    get_statuses,
)
from tests.support import assert_same_rows

A_TO_B_POLICY = Policy("A_TO_B")
VERIFY_FK_OPTIONS = RunOptions(verify_foreign_keys=True)


def with_invoices(a=(), b=()):
    schema, rows_a, rows_b = TABLES["INVOICE"]
    return {**TABLES, "INVOICE": (schema, [*rows_a, *a], [*rows_b, *b])}


def get_reported_issues(warehouse, run):
    return get_check_issues(warehouse, run.check_id).select(
        "table_name", "issue_type", "affected_rows"
    )


def test_direct_parent_backfill_is_idempotent(warehouse, tmp_path):
    tables = with_invoices(a=[(12, 3, "OPEN"), (13, 99, "OPEN"), (14, None, "OPEN")])
    shop = open_shop(warehouse, tmp_path, A_TO_B_POLICY, [CLIENT, INVOICE], tables)
    shop.set_options(RunOptions(backfill="PARENTS"))
    expected_issues = [
        ("CLIENT", "PARENT_BACKFILLED", 1),
        ("CLIENT", "PARENT_BACKFILL_FAILED", 1),
    ]
    expected_issues += [("INVOICE", "FK_CHILD_RETRIED", 1)]

    assert_same_rows(
        get_reported_issues(warehouse, shop.sync_table("INVOICE", dry_run=True)),
        expected_issues,
    )
    assert_same_rows(shop.read("CLIENT", "B"), TABLES["CLIENT"][2])

    assert_same_rows(
        get_reported_issues(warehouse, shop.sync_table("INVOICE")), expected_issues
    )
    rerun = shop.sync_table("INVOICE")
    assert (get_counters(rerun, "INVOICE"), rerun.issues) == ((0, 0, 0, 0, 0), [])
    assert_same_rows(
        shop.read("CLIENT", "B"), [*TABLES["CLIENT"][2], (3, "only a", 5, None)]
    )
    assert_same_rows(shop.read("INVOICE", "B"), tables["INVOICE"][1])


def test_lineage_backfill_leaves_no_new_orphan_rows(warehouse, tmp_path):
    shop = open_shop(warehouse, tmp_path, A_TO_B_POLICY)
    run = shop.sync_table(
        "ITEM", options=RunOptions(backfill="LINEAGE", verify_foreign_keys=True)
    )
    assert run.status == "SUCCESS"
    expected = [("CLIENT", "PARENT_BACKFILLED", 2), ("INVOICE", "PARENT_BACKFILLED", 1)]
    expected += [("ITEM", "FK_CHILD_RETRIED", 3)]
    assert [
        (issue.table_name, issue.issue_type, issue.affected_rows)
        for issue in run.issues
    ] == expected
    assert_same_rows(shop.read("INVOICE", "B"), [(10, 1, "OPEN"), (11, 3, "OVERDUE")])
    assert_same_rows(
        INTEGRITY_REPORT.read(warehouse).select("table_name", "publishable"),
        [(t, True) for t in TABLES],
    )


@pytest.mark.parametrize("depth", ["PARENTS", "LINEAGE"])
def test_backfill_with_two_composite_foreign_keys(warehouse, tmp_path, depth):
    foreign_keys = [
        ForeignKey(["from_land", "from_no"], "PORT"),
        ForeignKey(["to_land", "to_no"], "PORT"),
    ]
    specs = [TableSpec("PORT", ["land", "no"]), TableSpec("TRIP", ["id"], foreign_keys)]
    trips = [(1, "x", 1, "x", 1), (2, "y", 1, "x", None)]
    tables = {
        "PORT": ("land string, no bigint", [("x", 1), ("x", 2), ("y", 1)], []),
        "TRIP": (
            "id int, from_land string, from_no int, to_land string, to_no int",
            trips,
            [],
        ),
    }
    shop = open_shop(warehouse, tmp_path, A_TO_B_POLICY, specs, tables)
    shop.sync_table("TRIP", options=RunOptions(backfill=depth)).raise_on_failure()
    assert_same_rows(shop.read("PORT", "B"), [("x", 1), ("y", 1)])


def test_parent_with_duplicate_key_is_not_backfilled(warehouse, tmp_path):
    schema, rows_a, rows_b = TABLES["CLIENT"]
    tables = {**TABLES, "CLIENT": (schema, [*rows_a, (3, "double", None, "a")], rows_b)}
    shop = open_shop(warehouse, tmp_path, A_TO_B_POLICY, [CLIENT, INVOICE], tables)
    assert (
        shop.sync_table("INVOICE", options=RunOptions(backfill="PARENTS")).status
        == "FAILED"
    )
    assert_same_rows(shop.read("CLIENT", "B"), rows_b)


def test_existing_violations_do_not_block_publication(warehouse, tmp_path):
    shop = open_shop(
        warehouse,
        tmp_path,
        A_TO_B_POLICY,
        [CLIENT, INVOICE],
        with_invoices(b=[(20, 98, "OPEN"), (21, 3, "OPEN")]),
    )
    assert shop.sync_all(options=VERIFY_FK_OPTIONS).status == "SUCCESS"
    report_row = (
        INTEGRITY_REPORT.read(warehouse).filter("table_name = 'INVOICE'").first()
    )
    assert (
        report_row.violations_before,
        report_row.violations_after,
        report_row.new_violations,
    ) == (2, 1, 0)
    assert shop.read("INVOICE", "B").count() == 4


def test_new_violation_blocks_publication_of_entire_group(warehouse, tmp_path):
    tables = with_invoices(a=[(20, 99, "OPEN")], b=[(20, 98, "OPEN")])
    shop = open_shop(warehouse, tmp_path, A_TO_B_POLICY, [CLIENT, INVOICE], tables)
    run = shop.sync_all(options=VERIFY_FK_OPTIONS)
    assert (run.status, get_statuses(run)) == (
        "FAILED",
        {"CLIENT": "FAILED", "INVOICE": "FAILED"},
    )
    assert_same_rows(
        get_reported_issues(warehouse, run), [("INVOICE", "FK_REPAIR_FAILED", 1)]
    )
    assert_same_rows(shop.read("CLIENT", "B"), TABLES["CLIENT"][2])
    assert CONFLICT_LOG.read(warehouse).isEmpty()
