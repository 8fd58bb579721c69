"""Retention and maintenance of the audit tables."""

from datetime import datetime, timedelta

import pytest

from evenkeel import Policy, RunOptions
from evenkeel.errors import InvalidParameter, NotFound
from evenkeel.history import retention, runs
from evenkeel.history.trail import (
    CONFLICT_LOG,
    RUN_HEADER,
    RUN_LOG,
    ControlTable,
    log_conflicts,
)
from tests.small_shop import CLIENT, open_shop
from tests.support import assert_same_rows, create_df

NOW = datetime(2025, 3, 19, 2, 30)
CUTOFF = NOW - timedelta(days=10)
BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)


@pytest.fixture
def history(warehouse):
    with warehouse.draft() as draft:
        RUN_HEADER.append(
            draft,
            [
                {"run_id": n, "start_date": ts}
                for n, ts in enumerate([BEFORE_CUTOFF, BEFORE_CUTOFF, CUTOFF], 1)
            ],
        )
        log_entries = [(1, BEFORE_CUTOFF), (2, BEFORE_CUTOFF), (2, CUTOFF), (2, NOW)]
        RUN_LOG.append(
            draft, [{"run_id": n, "start_date": ts} for n, ts in log_entries]
        )
        CONFLICT_LOG.append(draft, [{"run_id": 1, "resolved_date": BEFORE_CUTOFF}])
    return warehouse


def test_purge_retains_rows_at_cutoff_and_referenced_headers(history):
    expected = [
        ("run_header", 1, 2, BEFORE_CUTOFF),
        ("run_log", 2, 2, CUTOFF),
        ("conflict_log", 1, 0, None),
    ]
    assert_same_rows(retention.purge(history, 10, NOW), expected)
    assert_same_rows(RUN_HEADER.read(history).select("run_id"), [(2,), (3,)])
    assert_same_rows(
        retention.purge(history, 10, NOW),
        [(name, 0, *rest) for name, _, *rest in expected],
    )


def test_purge_rewrites_only_directory_spanning_cutoff(warehouse):
    with warehouse.draft() as draft:
        batches = ([BEFORE_CUTOFF, BEFORE_CUTOFF], [BEFORE_CUTOFF, CUTOFF], [NOW, NOW])
        *_, recent_files = [
            RUN_LOG.append(draft, [{"start_date": ts} for ts in batch])
            for batch in batches
        ]
    assert_same_rows(retention.purge(warehouse, 10, NOW), [("run_log", 3, 3, CUTOFF)])
    retained_files = warehouse.files(RUN_LOG.name)
    assert retained_files.paths[:1] == recent_files.paths
    assert_same_rows(
        retained_files.without(recent_files).read(warehouse.spark).select("start_date"),
        [(CUTOFF,)],
    )


def test_purge_rolls_back_on_failure(history, monkeypatch):
    original_read = ControlTable.read

    def fail_on_header_read(table, tables):
        if table is RUN_HEADER:
            raise OSError("storage went away")
        return original_read(table, tables)

    monkeypatch.setattr(ControlTable, "read", fail_on_header_read)
    with pytest.raises(OSError):
        retention.purge(history, 10, NOW)
    assert RUN_LOG.read(history).count() == 4


@pytest.mark.parametrize("days", [None, 0, -1, 1.5, True])
def test_purge_requires_positive_integer_days(warehouse, days):
    with pytest.raises(InvalidParameter):
        retention.purge(warehouse, days)


def test_reset_preserves_synced_tables_and_options_and_restarts_ids(
    warehouse, tmp_path
):
    reconciler = open_shop(warehouse, tmp_path, Policy(), [CLIENT])
    options = RunOptions(cycle_handling="BLOCK")
    reconciler.set_options(options)
    reconciler.sync_all()

    report = retention.reset_control_tables(warehouse)

    assert_same_rows(
        report,
        [
            (name, 1, 0)
            for name in ("sync_config", "run_header", "run_log", "conflict_log")
        ],
    )
    assert "pk_hash_key" in CONFLICT_LOG.read(warehouse).columns
    assert (
        reconciler.options,
        reconciler.settings(),
        reconciler.read("CLIENT", "B").count(),
    ) == (options, {}, 5)
    assert reconciler.sync_all().run_id == 1


def test_id_sequence_continues_after_importing_history(history):
    (path,) = history.files(RUN_HEADER.name).paths
    with history.draft() as draft:
        RUN_HEADER.adopt(draft, path)
        assert RUN_HEADER.next_id(draft) == 4


def test_unknown_run_id_raises_not_found(history):
    with pytest.raises(NotFound):
        runs.get_run_details(RUN_HEADER.read(history), RUN_LOG.read(history), 99)


def test_log_conflicts_is_idempotent_per_run(spark, warehouse):
    conflicts_df = create_df(
        spark, "table_name string, key_digest string", [("T", "1"), ("U", "1")]
    )
    for run_id in (1, 1, 2):
        with warehouse.draft() as draft:
            log_conflicts(draft, run_id, conflicts_df)
    logged_df = CONFLICT_LOG.read(warehouse)
    assert_same_rows(
        logged_df.select("run_id", "table_name"),
        [(1, "T"), (1, "U"), (2, "T"), (2, "U")],
    )
    assert logged_df.select("conflict_id").distinct().count() == 4
