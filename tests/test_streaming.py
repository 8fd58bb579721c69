"""Tests that streams neither lose nor duplicate rows when a restart replays the last micro-batch."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from evenkeel import Warehouse
from evenkeel.streaming import mirror, monitors
from evenkeel.streaming.replay import replay
from tests.support import assert_same_rows, create_df, write_parquet

TARGET = "target"
FEED_SCHEMA = (
    "side string, k string, v string, logged timestamp_ntz, received timestamp_ntz"
)


def make_dst_day_timestamp(hour, minute=0):
    """Return a timestamp on the day DST skips 02:00-03:00 in the test session's time zone."""
    return datetime(2025, 3, 9, hour, minute)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Run a stream once per batch, simulating a crash between the first batch's sink commit and checkpoint commit."""

    def run_batches(start_query, schema, *batches):
        for batch_index, rows in enumerate(batches):
            write_parquet(tmp_path / "inbox" / f"{batch_index}.parquet", schema, rows)
            stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
            start_query(stream_df, Warehouse(spark, warehouse.root)).awaitTermination()
            if batch_index == 0:
                for commit_file in (
                    tmp_path / "warehouse" / "streams" / TARGET / "commits"
                ).iterdir():
                    commit_file.unlink()
        return Warehouse(spark, warehouse.root)

    return run_batches


def store(warehouse, schema, rows):
    with warehouse.draft() as draft:
        draft.append(TARGET, create_df(warehouse.spark, schema, rows))


def test_upsert_stream_applies_latest_version_per_key(warehouse, deliver):
    schema = "k int, v string, stamp int"
    store(warehouse, schema, [(1, "old", 0), (2, "same", 0), (None, "old", 0)])
    result = deliver(
        lambda stream_df, target: mirror.upsert_stream(
            stream_df, target, TARGET, ["k"], ["stamp"], excluded=["stamp"]
        ),
        schema,
        [(1, "newest", 2), (1, "newer", 1), (2, "same", 1), (3, "first", 1)],
        [(3, None, 2), (None, "new", 2)],
    )
    assert_same_rows(
        result.read(TARGET),
        [(1, "newest", 0), (2, "same", 0), (3, None, None), (None, "new", 0)],
    )
    assert_same_rows(
        mirror.get_batch_log_table(TARGET).read(result).drop("applied_at"),
        [(0, 1, 1), (1, 0, 2)],
    )


def test_upsert_stream_ignores_stale_versions_and_writes_only_changed_rows(
    warehouse, deliver
):
    schema = "k int, v string, stamp int"
    store(warehouse, schema, [(k, "old", 0) for k in range(500)])
    result = deliver(
        lambda stream_df, target: mirror.upsert_stream(
            stream_df, target, TARGET, ["k"], ["stamp"], excluded=["stamp"]
        ),
        schema,
        [(1, "ninth", 9), (2, "old", 9)],
        [(1, "first", 1), (2, "first", 1), (499, "first", 1)],
    )
    assert_same_rows(
        result.read(TARGET).filter("v != 'old'"), [(1, "ninth", 0), (499, "first", 0)]
    )
    base_path, *new_paths = result.files(TARGET).paths
    assert (base_path,) == warehouse.files(
        TARGET
    ).paths and warehouse.spark.read.parquet(*new_paths).count() == 2


def test_append_new_stream_skips_existing_and_duplicate_rows(warehouse, deliver):
    schema = "k string, v string"
    existing_rows = [("held", None), ("held", None)]
    store(warehouse, schema, existing_rows)
    result = deliver(
        lambda stream_df, target: mirror.append_new_stream(
            stream_df, target, TARGET, ["k", "v"]
        ),
        schema,
        [("held", None), (None, None), (None, None)],
        [(None, None), ("held", "")],
    )
    assert_same_rows(result.read(TARGET), [*existing_rows, (None, None), ("held", "")])


def test_match_stream_compares_latest_values_from_both_sides(deliver):
    result = deliver(
        lambda stream_df, target: monitors.match_stream(
            stream_df, target, TARGET, ["k"], "v", "received"
        ),
        FEED_SCHEMA,
        [
            ("A", None, "current", None, make_dst_day_timestamp(5)),
            ("A", "tie", None, None, make_dst_day_timestamp(5)),
            ("B", "lone", None, None, make_dst_day_timestamp(5)),
        ],
        [
            ("A", None, "stale", None, make_dst_day_timestamp(4)),
            ("B", None, "current", None, make_dst_day_timestamp(6)),
            ("A", "tie", "", None, make_dst_day_timestamp(5)),
        ]
        + [("B", "tie", None, None, make_dst_day_timestamp(1))],
    )
    assert_same_rows(
        monitors.get_current_matches(result, TARGET, ["k"]),
        [
            (None, "IDENTICAL", "current", "current", 2, 1),
            ("tie", "DIVERGENT", "", None, 2, 1),
            ("lone", "MISSING_IN_A", None, None, 0, 1),
        ],
    )
    assert_same_rows(result.read(TARGET).groupBy("batch_id").count(), [(0, 3), (1, 2)])


def test_match_stream_uses_rocksdb_state_store_and_compacts_log(
    deliver, monkeypatch, tmp_path
):
    monkeypatch.setattr(monitors, "_BATCHES_PER_COMPACTION", 1)
    result = deliver(
        lambda stream_df, target: monitors.match_stream(
            stream_df, target, TARGET, ["k"], "v", "received"
        ),
        FEED_SCHEMA,
        *([(side, "key", "same", None, make_dst_day_timestamp(5))] for side in "AB"),
    )
    assert_same_rows(
        result.read(TARGET).select("state", "batch_id"), [("IDENTICAL", 1)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "warehouse" / "streams" / TARGET / "offsets" / "0").read_text()
    )


def test_hourly_gap_is_corrected_by_late_rows(deliver):
    result = deliver(
        lambda stream_df, target: monitors.hourly_gap_stream(
            stream_df, target, TARGET, "logged", "received"
        ),
        FEED_SCHEMA,
        [
            ("A", "", "", make_dst_day_timestamp(2, 30), make_dst_day_timestamp(3, 30)),
            ("A", "", "", None, make_dst_day_timestamp(9)),
            ("A", "", "", make_dst_day_timestamp(23), make_dst_day_timestamp(23)),
        ],
        [
            ("B", "", "", make_dst_day_timestamp(2, 59), make_dst_day_timestamp(4)),
            ("A", "", "", None, make_dst_day_timestamp(9)),
        ],
    )
    assert_same_rows(
        result.read(TARGET),
        [
            (make_dst_day_timestamp(2), 1, 1, 0, Decimal(0), 1),
            (None, 2, 0, -2, Decimal(100), 0),
            (make_dst_day_timestamp(23), 1, 0, -1, Decimal(100), 0),
        ],
    )


def test_conflict_count_stream_aggregates_by_day_and_table(spark, deliver):
    headers_df = create_df(spark, "run_id bigint, dry_run string", [(1, "N"), (2, "Y")])
    result = deliver(
        lambda stream_df, target: monitors.conflict_count_stream(
            stream_df, target, TARGET, lambda: headers_df
        ),
        "run_id bigint, table_name string, resolution_strategy string, resolved_date timestamp_ntz",
        [
            (run_id, "T", "ERROR_ON_CONFLICT", make_dst_day_timestamp(23))
            for run_id in (1, 1, 2, 3)
        ],
        [
            (1, "T", strategy, make_dst_day_timestamp(0))
            for strategy in ("ERROR_ON_CONFLICT", "SOURCE_B_WINS", "DIRECTION_FORCED")
        ],
    )
    assert_same_rows(result.read(TARGET), [(date(2025, 3, 9), "T", 3, 1, 1)])


def test_replay_of_empty_input_creates_readable_table(spark, warehouse):
    replay(
        create_df(spark, FEED_SCHEMA),
        lambda stream_df: monitors.hourly_gap_stream(
            stream_df, warehouse, TARGET, "logged", "received"
        ),
    )
    assert warehouse.read(TARGET).isEmpty()
