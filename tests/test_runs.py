"""Tests for sync run output, audit logging and validation."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import count_distinct, isnull

from evenkeel import (
    Extract,
    ForeignKey,
    Limit,
    Policy,
    Reconciler,
    RunOptions,
    TableConfig,
    TableSpec,
)
from evenkeel.errors import (
    IncompatibleTable,
    InvalidParameter,
    RunFailed,
    TableNotConfigured,
)
from evenkeel.history import conflicts, runs
from evenkeel.history.trail import (
    CONFLICT_LOG,
    RUN_HEADER,
    RUN_LOG,
    SYNC_CONFIG,
    get_check_issues,
)
from evenkeel.jobs.sides import side_table_name
from evenkeel.jobs.table_sync import quarantine_table_name
from evenkeel.operators import compatibility
from evenkeel.sources.extracts import write_extract
from tests.small_shop import (
    CLIENT,
    INVOICE,
    ITEM,
    TABLES,
    get_counters,
    open_shop,
    reopen_reconciler,
    get_statuses,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    data_dir,
    create_df,
    session_settings,
    write_parquet,
)

A_WINS_POLICY = Policy(strategy="SOURCE_A_WINS")
A_TO_B_POLICY = Policy("A_TO_B")
TABLES_WITH_LENGTH_LIMIT = (
    CLIENT,
    replace(INVOICE, limits_b=[Limit("state", "MAX_CHARS", 5)]),
    ITEM,
)


def issues(warehouse, run):
    return get_check_issues(warehouse, run.check_id).select(
        "table_name", "issue_type", "severity"
    )


def test_full_run_syncs_both_sides_and_writes_audit_trail(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, A_WINS_POLICY)
    run = reconciler.sync_all()

    expected = [
        (1, "same", None),
        (2, "from a", None),
        (3, "only a", 5),
        (5, "sponsor", None),
        (4, "only b", None),
    ]
    reopened = reopen_reconciler(reconciler)
    for side, stamps in {
        "A": ["a", "a", "a", "a", None],
        "B": ["b", "b", None, None, "b"],
    }.items():
        assert_same_rows(
            reopened.read("client", side),
            [(*row, stamp) for row, stamp in zip(expected, stamps)],
        )

    run_log_df = RUN_LOG.read(warehouse)
    assert_same_rows(
        run_log_df.select(
            "table_name",
            "cluster_no",
            "cluster_order",
            "status",
            "inserted_a_to_b",
            "updated_a_to_b",
        ),
        [
            ("CLIENT", 1, 1, "SUCCESS_WITH_CONFLICTS", 2, 1),
            ("INVOICE", 1, 2, "SUCCESS_WITH_CONFLICTS", 1, 1),
            ("ITEM", 1, 3, "SUCCESS", 2, 0),
        ],
    )
    (header,) = RUN_HEADER.read(warehouse).collect()
    assert (
        header.total_tables,
        header.tables_success,
        header.tables_conflict,
        header.dry_run,
    ) == (3, 1, 2, "N")
    assert (
        header.status
        == run.status
        == runs.summarize_runs(RUN_HEADER.read(warehouse), run_log_df).first().status
    )
    conflict = CONFLICT_LOG.read(warehouse).filter("table_name = 'CLIENT'").first()
    assert (
        conflict.pk_display,
        conflict.resolution_strategy,
        conflict.resolved_side,
    ) == ("ID=2", "SOURCE_A_WINS", "A")
    assert json.loads(conflict.value_b) == {"ID": 2, "NAME": "from b", "SPONSOR": None}

    files = {
        (name, side): warehouse.files(side_table_name(name, side))
        for name in TABLES
        for side in "AB"
    }
    second_run = reopened.sync_all()
    assert (second_run.run_id, second_run.status) == (2, "SUCCESS")
    assert {get_counters(second_run, name) for name in TABLES} == {(0, 0, 0, 0, 0)}
    assert files == {
        key: reopened.warehouse.files(side_table_name(*key)) for key in files
    }


def test_dry_run_matches_real_run_counts_without_modifying_either_side(
    warehouse, tmp_path
):
    reconciler = open_shop(warehouse, tmp_path, A_WINS_POLICY, [CLIENT])
    dry_run = reconciler.sync_all(dry_run=True)
    assert not any(warehouse.has(side_table_name("CLIENT", side)) for side in "AB")
    assert RUN_HEADER.read(warehouse).first().dry_run == "Y"
    assert CONFLICT_LOG.read(warehouse).count() == 1
    assert (
        get_counters(dry_run, "CLIENT")
        == get_counters(reconciler.sync_all(), "CLIENT")
        == (2, 1, 1, 0, 1)
    )


@pytest.mark.parametrize(
    "mode, expected", [("INSERT", (2, 1, 0, 0, 1)), ("UPDATE", (0, 0, 1, 0, 1))]
)
def test_sync_mode_override_applies_to_single_run(warehouse, tmp_path, mode, expected):
    reconciler = open_shop(warehouse, tmp_path, A_WINS_POLICY, [CLIENT])
    assert (
        get_counters(reconciler.sync_table("CLIENT", sync_mode=mode), "CLIENT")
        == expected
    )
    assert RUN_LOG.read(warehouse).first().sync_mode == mode
    assert CONFLICT_LOG.read(warehouse).count() == 1
    assert reconciler.settings()["CLIENT"].policy == A_WINS_POLICY


def test_inserts_do_not_rewrite_source_files(warehouse, tmp_path):
    reconciler = open_shop(
        warehouse, tmp_path, A_TO_B_POLICY, [replace(ITEM, foreign_keys=())]
    )
    (source_file,) = reconciler.read("ITEM", "B").inputFiles()
    reconciler.sync_table("ITEM")
    assert source_file in reconciler.read("ITEM", "B").inputFiles()


def test_conflict_stays_unresolved_until_sides_match(warehouse, tmp_path):
    def read_unresolved_conflicts():
        return conflicts.get_unresolved_conflicts(
            CONFLICT_LOG.read(warehouse), RUN_LOG.read(warehouse)
        )

    reconciler = open_shop(warehouse, tmp_path, Policy(), [CLIENT])
    assert reconciler.sync_all().status == "SUCCESS_WITH_CONFLICTS"
    assert_same_rows(
        read_unresolved_conflicts().select("pk_display", "times_logged"), [("ID=2", 1)]
    )

    reconciler.configure(
        {"CLIENT": TableConfig(A_TO_B_POLICY, excluded_columns="stamp")}
    )
    assert reconciler.sync_all().status == "SUCCESS"
    assert read_unresolved_conflicts().isEmpty()
    conflict_log_df = CONFLICT_LOG.read(warehouse).select(
        "run_id", "resolution_strategy", "resolved_side"
    )
    assert_same_rows(
        conflict_log_df, [(1, "ERROR_ON_CONFLICT", None), (2, "DIRECTION_FORCED", "A")]
    )


def test_keys_with_colliding_hashes_are_separate_conflicts(warehouse, tmp_path):
    keys = [(None, "x"), ("<NULL>", "x"), ("a~~", "b"), ("a", "~~b")]
    tables = {
        "T": (
            "k1 string, k2 string, v int",
            *([(*key, v) for key in keys] for v in (1, 2)),
        )
    }
    open_shop(
        warehouse, tmp_path, Policy(), [TableSpec("T", ["k1", "k2"])], tables
    ).sync_all()
    conflict_log_df = CONFLICT_LOG.read(warehouse)
    assert_same_rows(
        conflict_log_df.agg(
            count_distinct("pk_hash_key"), count_distinct("conflict_id")
        ),
        [(2, 4)],
    )
    assert (
        conflicts.get_unresolved_conflicts(
            conflict_log_df, RUN_LOG.read(warehouse)
        ).count()
        == 4
    )


def test_data_dictionary_mismatch_excludes_table_even_if_all_rows_fit(
    spark, warehouse, tmp_path
):
    def make_entry(name, side, key=("K", "V"), length=9, nullable=True):
        columns = [
            ("K", "NUMBER", None, 22, None, None, False),
            ("V", "VARCHAR2", None, length, None, None, nullable),
        ]
        return name, side, columns, [("PK", "P", True, key)]

    drift = {
        "REKEYED": {"key": ("V", "K")},
        "SHORTER": {"length": 8},
        "STRICTER": {"nullable": False},
    }
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/dict_tables.parquet")
    schema = schema.select("table_name", "side", "column_defs", "key_defs").schema
    entries = [
        row
        for name in drift
        for row in (make_entry(name, "A"), make_entry(name, "B", **drift[name]))
    ]
    path_a, path_b = (
        write_parquet(tmp_path / side, "k int, v string", rows)
        for side, rows in [("a", [(1, "x")]), ("b", [])]
    )
    specs = [TableSpec(name, ["k", "v"]) for name in drift]
    reconciler = Reconciler(
        warehouse,
        specs,
        dict.fromkeys(drift, path_a),
        dict.fromkeys(drift, path_b),
        create_df(spark, schema, entries),
    )

    run = reconciler.sync_all()

    assert run.status == "SUCCESS"
    assert get_statuses(run) == {
        "REKEYED": "EXCLUDED",
        "SHORTER": "EXCLUDED",
        "STRICTER": "SUCCESS",
    }
    blockers = [("REKEYED", "PK_MISMATCH"), ("SHORTER", "LENGTH_MISMATCH")]
    expected = [
        *((*blocker, "BLOCKING") for blocker in blockers),
        ("STRICTER", "NULLABLE_MISMATCH", "WARNING"),
    ]
    assert_same_rows(issues(warehouse, run), expected)
    assert [reconciler.read(name, "B").count() for name in drift] == [0, 0, 1]
    assert_same_rows(
        reconciler.check().blocking_summary().drop("issue_count"), blockers
    )


def test_invalid_requests_are_rejected_before_any_write(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path)
    reconciler.configure(
        {"CLIENT": TableConfig(), "INVOICE": TableConfig(enabled=False)}
    )
    paths_before = sorted((tmp_path / "warehouse").rglob("*"))
    for error, request in [
        (InvalidParameter, lambda: reconciler.sync_all(error_mode="RETRY")),
        (InvalidParameter, lambda: reconciler.sync_all(dry_run="N")),
        (InvalidParameter, lambda: reconciler.sync_table("CLIENT", sync_mode="DELETE")),
        (InvalidParameter, lambda: reconciler.sync_table(" ")),
        (InvalidParameter, lambda: reconciler.sync_tables([])),
        (InvalidParameter, lambda: reconciler.sync_tables(None)),
        (
            InvalidParameter,
            lambda: reconciler.configure({"CLIENT": TableConfig(priority=0)}),
        ),
        (
            InvalidParameter,
            lambda: reconciler.set_options(RunOptions(backfill="ALWAYS")),
        ),
        (TableNotConfigured, lambda: reconciler.sync_table("INVOICE")),
        (TableNotConfigured, lambda: reconciler.sync_tables("client, item")),
    ]:
        with pytest.raises(error):
            request()
    assert sorted((tmp_path / "warehouse").rglob("*")) == paths_before


def test_blocked_tables_are_excluded_and_reported(warehouse, tmp_path):
    tables = {
        "FINE": ("k int", [(1,)], []),
        "KEYLESS": ("k int", [(1,)], []),
        "REPEATED": ("k int", [(1,)], [(2,), (2,)]),
        "NOT_ON_A": ("k int", None, []),
        "NOT_ON_B": ("k int", [], None),
    }
    specs = [TableSpec(name, () if name == "KEYLESS" else ["k"]) for name in tables]
    reconciler = open_shop(warehouse, tmp_path, A_TO_B_POLICY, specs, tables)
    run = reconciler.sync_all()
    reasons = {"KEYLESS": "PK_MISSING", "REPEATED": "KEY_NOT_UNIQUE"}
    reasons |= {"NOT_ON_A": "MISSING_IN_A", "NOT_ON_B": "MISSING_IN_B"}
    assert get_statuses(run) == {
        "FINE": "SUCCESS",
        **dict.fromkeys(reasons, "EXCLUDED"),
    }
    assert_same_rows(
        issues(warehouse, run), [(*reason, "BLOCKING") for reason in reasons.items()]
    )
    assert_same_rows(
        reconciler.check().blocking_summary(),
        [(*reason, 1) for reason in reasons.items()],
    )

    with pytest.raises(IncompatibleTable, match="KEY_NOT_UNIQUE"):
        reconciler.sync_table("REPEATED")
    headers_df = RUN_HEADER.read(warehouse).select(
        "run_id", "status", "total_tables", "tables_excluded"
    )
    assert_same_rows(headers_df, [(1, "SUCCESS", 5, 4), (2, "FAILED", 1, 1)])


def test_auto_discovery_runs_only_when_config_is_empty(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, specs=[CLIENT])
    assert (
        list(reconciler.sync_all(dry_run=True).outcomes) == ["CLIENT"]
        and not reconciler.settings()
    )
    reconciler.sync_all()
    assert reconciler.settings() == {"CLIENT": TableConfig(updated_by="AUTO_DISCOVERY")}
    assert list(open_shop(warehouse, tmp_path / "more").sync_all().outcomes) == [
        "CLIENT"
    ]


def test_sync_tables_enrolls_parent_tables_once(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path)
    reconciler.configure({"INVOICE": TableConfig(Policy("A_TO_B", "INSERT"))})
    run = reconciler.sync_tables(" invoice ,INVOICE")
    assert list(run.outcomes) == ["CLIENT", "INVOICE"]
    assert reconciler.settings()["CLIENT"] == TableConfig(
        A_TO_B_POLICY, updated_by="AUTO_FK_LINEAGE"
    )
    assert_same_rows(
        issues(warehouse, run), [("CLIENT", "FK_PARENT_ENROLLED", "WARNING")]
    )
    assert reconciler.sync_tables("invoice").issues == []
    assert SYNC_CONFIG.read(warehouse).count() == 2


def test_disabled_parent_is_reported_and_stays_excluded(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path)
    reconciler.configure(
        {
            "INVOICE": TableConfig(A_TO_B_POLICY),
            "CLIENT": TableConfig(Policy("DISABLED")),
        }
    )
    run = reconciler.sync_tables("invoice")
    assert get_statuses(run) == {"CLIENT": "EXCLUDED", "INVOICE": "SUCCESS"}
    assert_same_rows(
        issues(warehouse, run), [("CLIENT", "FK_PARENT_DISABLED", "WARNING")]
    )


def test_failed_table_writes_only_its_run_log_row(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, A_TO_B_POLICY, TABLES_WITH_LENGTH_LIMIT)
    run = reconciler.sync_all()
    assert (run.status, get_statuses(run)) == (
        "PARTIAL",
        {"CLIENT": "SUCCESS", "INVOICE": "FAILED", "ITEM": "SUCCESS"},
    )
    assert_same_rows(reconciler.read("INVOICE", "B"), TABLES["INVOICE"][2])
    assert_same_rows(CONFLICT_LOG.read(warehouse).select("table_name"), [("CLIENT",)])
    assert (
        "STATE MAX_CHARS 5"
        in RUN_LOG.read(warehouse).filter("status = 'FAILED'").first().error_message
    )
    with pytest.raises(RunFailed, match="INVOICE"):
        run.raise_on_failure()


def test_constraint_violation_on_one_side_rolls_back_the_other(warehouse, tmp_path):
    reconciler = open_shop(
        warehouse,
        tmp_path,
        A_WINS_POLICY,
        [replace(CLIENT, limits_a=[Limit("stamp", "NOT_NULL")])],
    )
    assert reconciler.sync_all().status == "FAILED"
    assert_same_rows(reconciler.read("CLIENT", "B"), TABLES["CLIENT"][2])


def test_unreadable_extract_fails_only_its_own_table(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, A_TO_B_POLICY, [CLIENT, INVOICE])
    # Simulate a corrupt Parquet file.
    (tmp_path / "a" / "CLIENT.parquet").write_text("not parquet")
    run = reconciler.sync_all()
    assert (run.status, get_statuses(run)) == (
        "PARTIAL",
        {"CLIENT": "FAILED", "INVOICE": "SUCCESS"},
    )


def test_stop_mode_keeps_completed_tables_and_next_run_syncs_the_rest(
    warehouse, tmp_path
):
    reconciler = open_shop(warehouse, tmp_path, A_TO_B_POLICY, TABLES_WITH_LENGTH_LIMIT)
    stopped = reconciler.sync_all(error_mode="STOP")
    assert (stopped.status, get_statuses(stopped)) == (
        "PARTIAL",
        {"CLIENT": "SUCCESS", "INVOICE": "FAILED"},
    )
    resumed = reopen_reconciler(reconciler).sync_all()
    assert [get_counters(resumed, name) for name in TABLES] == [
        (0, 0, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (2, 0, 0, 0, 0),
    ]


def test_interrupted_run_commits_no_data_and_needs_no_cleanup(warehouse, tmp_path):
    reconciler = open_shop(warehouse, tmp_path, A_WINS_POLICY)
    steps = reconciler.prepare().steps()
    assert next(steps).inserted_a_to_b == 2
    steps.close()

    reopened = reopen_reconciler(reconciler)
    assert_same_rows(reopened.read("CLIENT", "B"), TABLES["CLIENT"][2])
    assert reopened.warehouse.unused_folders()
    unfinished_df = runs.get_unfinished_runs(
        RUN_HEADER.read(reopened.warehouse), RUN_LOG.read(reopened.warehouse)
    )
    assert_same_rows(unfinished_df.drop("last_activity"), [(1, 0, "CLIENT")])
    assert get_counters(reopened.sync_all(), "CLIENT") == (2, 1, 1, 0, 1)
    headers_df = RUN_HEADER.read(reopened.warehouse).select(
        "run_id", "status", isnull("end_date")
    )
    assert_same_rows(
        headers_df, [(1, "IN_PROGRESS", True), (2, "SUCCESS_WITH_CONFLICTS", False)]
    )
    conflict_log_df = CONFLICT_LOG.read(reopened.warehouse).select(
        "run_id", "table_name"
    )
    assert_same_rows(conflict_log_df, [(2, "CLIENT"), (2, "INVOICE")])


def test_missing_table_is_created_only_when_enabled_and_not_dry_run(
    warehouse, tmp_path
):
    tables = {
        "NEW": (
            "k int, stamp string, tags map<string,int>, v string",
            [(1, "a", {}, "x")],
            None,
        )
    }
    reconciler = open_shop(
        warehouse, tmp_path, A_TO_B_POLICY, [TableSpec("NEW", ["k"])], tables
    )
    with pytest.raises(IncompatibleTable, match="MISSING_IN_B"):
        reconciler.sync_table("NEW")
    reconciler.set_options(RunOptions(create_missing_table=True))
    with pytest.raises(IncompatibleTable, match="MISSING_IN_B"):
        reconciler.sync_table("NEW", dry_run=True)
    assert reconciler.sides_with("NEW") == ["A"]

    run = reconciler.sync_table("NEW")
    assert_same_rows(reconciler.read("NEW", "B"), [(1, "x")])
    assert ("NEW", "TABLE_CREATED_IN_B", "WARNING") in issues(warehouse, run).collect()


def test_duplicate_keys_can_be_quarantined(warehouse, tmp_path):
    rows_a = [(None, 1), ("", 2), ("twice", 3), ("twice", 3), ("other", 4)]
    rows_b = [(None, 0), ("twice", 0), ("other", 0), ("other", 9)]
    reconciler = open_shop(
        warehouse,
        tmp_path,
        specs=[TableSpec("LOG")],
        tables={"LOG": ("k string, v int", rows_a, rows_b)},
    )
    reconciler.configure({"LOG": TableConfig(A_TO_B_POLICY, key_columns="k")})
    run = reconciler.sync_table("LOG", options=RunOptions(repeated_keys="SET_ASIDE"))
    assert_same_rows(reconciler.read("LOG", "B"), rows_a[:2] + rows_b[1:])
    assert_same_rows(
        warehouse.read(quarantine_table_name("LOG")),
        [(*r, "A") for r in rows_a[2:]] + [(*r, "B") for r in rows_b[1:]],
    )
    assert_same_rows(issues(warehouse, run), [("LOG", "KEY_NOT_UNIQUE", "WARNING")])


def test_declared_key_matching_is_null_safe(warehouse, tmp_path):
    tables = {"T": ("k int, v int", [(None, 1)], [(None, 2)])}
    reconciler = open_shop(
        warehouse, tmp_path, A_TO_B_POLICY, [TableSpec("T", ["k"])], tables
    )
    assert get_counters(reconciler.sync_all(), "T") == (0, 0, 1, 0, 0)
    assert_same_rows(reconciler.read("T", "B"), [(None, 1)])


def test_fingerprint_pruning_detects_rows_that_changed_group(warehouse, tmp_path):
    rows_a = [(1, 1), (2, 2), (3, None), (4, 4)]
    rows_b = [(1, 1), (2, 3), (4, None), (5, 5)]
    specs = [TableSpec("T", ["k"], fingerprint_by="day")]
    reconciler = open_shop(
        warehouse,
        tmp_path,
        A_WINS_POLICY,
        specs,
        {"T": ("k int, day int", rows_a, rows_b)},
    )
    assert get_counters(reconciler.sync_all(), "T") == (1, 1, 2, 0, 2)
    assert_same_rows(reconciler.read("T", "B"), [*rows_a, (5, 5)])


def test_large_values_are_synced_with_broadcast_disabled(spark, warehouse, tmp_path):
    rows_a = [("x" * 70_000 + "a", 1), (None, 2), ("same", 3)]
    rows_b = [("x" * 70_000 + "b", 1), ("", 2), ("same", 3)]
    specs = [TableSpec("T", ["k"], large_columns=["body"])]
    reconciler = open_shop(
        warehouse,
        tmp_path,
        A_TO_B_POLICY,
        specs,
        {"T": ("body string, k int", rows_a, rows_b)},
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert get_counters(reconciler.sync_all(), "T") == (0, 0, 2, 0, 0)
    assert_same_rows(reconciler.read("T", "B"), rows_a)
    assert_same_rows(
        conflicts.count_conflict_causes(CONFLICT_LOG.read(warehouse)),
        [("T", "NOT_IN_IMAGE", None, 2)],
    )


def test_new_extract_replaces_side_and_deleted_rows_are_reinserted(warehouse, tmp_path):
    spec = TableSpec("T", ["k"])
    open_shop(
        warehouse, tmp_path, Policy(), [spec], {"T": ("k int", [(1,)], [(2,)])}
    ).sync_all()
    reconciler = Reconciler(
        warehouse,
        [spec],
        side_b={"T": write_parquet(tmp_path / "later.parquet", "k int", [(3,)])},
    )
    assert get_counters(reconciler.sync_all(), "T") == (2, 1, 0, 0, 0)
    assert_same_rows(
        reopen_reconciler(reconciler, [spec]).read("T", "B"), [(1,), (2,), (3,)]
    )


def test_overwritten_extract_counts_as_new_delivery(warehouse, tmp_path):
    reconciler = open_shop(
        warehouse,
        tmp_path,
        A_TO_B_POLICY,
        [TableSpec("T", ["k"])],
        {"T": ("k int, v int", [(1, 1)], [(1, 0)])},
    )
    reconciler.sync_all()
    write_parquet(tmp_path / "b" / "T.parquet", "k int, v int", [(1, 7), (2, 7)])
    assert get_counters(reconciler.sync_all(), "T") == (0, 0, 1, 0, 0)
    warehouse.compact()
    (tmp_path / "b" / "T.parquet").unlink()
    assert_same_rows(reopen_reconciler(reconciler).read("T", "B"), [(1, 1), (2, 7)])


def test_uniqueness_is_checked_once_per_delivery_and_key(
    warehouse, tmp_path, monkeypatch
):
    scans = []
    original_key_profile = compatibility.key_profile
    monkeypatch.setattr(
        compatibility,
        "key_profile",
        lambda pair: scans.append(pair.key) or original_key_profile(pair),
    )
    reconciler = open_shop(
        warehouse,
        tmp_path,
        None,
        [TableSpec("T")],
        {"T": ("k int, v int", [(None, 0), (2, 0)], [])},
    )

    def sync_with_key(key, **kwargs):
        reconciler.configure({"T": TableConfig(A_TO_B_POLICY, key_columns=key)})
        return reconciler.sync_all(**kwargs).outcomes["T"]

    insert_counts = [
        sync_with_key("k", dry_run=dry_run).inserted_a_to_b
        for dry_run in (True, False, False)
    ]
    assert (insert_counts, scans) == ([2, 2, 0], [("K",)])
    write_parquet(tmp_path / "b" / "T.parquet", "k int, v int", [(2, 0), (2, 1)])
    assert sync_with_key("k").status == sync_with_key("v").status == "EXCLUDED"


def test_syncs_csv_extract_with_partitioned_parquet(spark, warehouse, tmp_path):
    schema = "k int, v string, day int"
    extract_a = write_extract(
        create_df(spark, schema, [(1, "new", 7), (2, "", 8)]),
        str(tmp_path / "a"),
        "csv",
    )
    create_df(spark, schema, [(1, "old", 7), (3, None, 9)]).write.partitionBy(
        "day"
    ).parquet(str(tmp_path / "b"))
    reconciler = Reconciler(
        warehouse,
        [TableSpec("T", ["k"])],
        {"T": extract_a},
        {"T": Extract(str(tmp_path / "b"))},
    )
    reconciler.configure({"T": TableConfig(A_WINS_POLICY)})
    reconciler.sync_all().raise_on_failure()
    for side in "AB":
        assert_same_rows(
            reconciler.read("T", side), [(1, "new", 7), (2, "", 8), (3, None, 9)]
        )


@pytest.mark.parametrize(
    "deferrable, handling, issue, order",
    [
        (True, "BLOCK", "FK_CYCLE_DEFERRABLE", ["URGENT", "ROOT", "EGG", "HEN"]),
        (
            False,
            "DISABLE_FK",
            "FK_CYCLE_HANDLED_BY_DISABLE",
            ["URGENT", "ROOT", "EGG", "HEN"],
        ),
        (False, "BLOCK", "FK_CYCLE_NOT_DEFERRABLE", ["URGENT"]),
    ],
)
def test_run_respects_group_priority_and_cycle_handling(
    warehouse, tmp_path, deferrable, handling, issue, order
):
    parents = {"EGG": ["HEN", "ROOT"], "HEN": ["EGG"], "ROOT": [], "URGENT": []}
    specs = [
        TableSpec(name, ["k"], [ForeignKey("k", p, deferrable) for p in parents[name]])
        for name in parents
    ]
    reconciler = open_shop(
        warehouse,
        tmp_path,
        A_TO_B_POLICY,
        specs,
        dict.fromkeys(parents, ("k int", [], [])),
    )
    reconciler.configure({"URGENT": TableConfig(priority=1)})
    run = reconciler.sync_all(
        options=RunOptions(cycle_handling=handling, trust_declared_keys=True)
    )
    assert [
        name for name, status in get_statuses(run).items() if status == "SUCCESS"
    ] == order
    assert {run_issue.issue_type for run_issue in run.issues} == {issue}
