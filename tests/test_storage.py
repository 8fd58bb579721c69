import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from evenkeel import Extract, Warehouse
from evenkeel.errors import ConcurrentWrite, InvalidParameter, NotFound
from evenkeel.frames import as_struct
from evenkeel.sources.extracts import write_extract
from evenkeel.sources.scratch import IterationCheckpoint, materialize
from evenkeel.sources.warehouse import TableFiles
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    session_settings,
    write_parquet,
)

KEY_VALUE_SCHEMA = "k int, v string"


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_draft_commits_tables_atomically(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append("first", create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
        draft.append("second", create_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
        assert (
            draft.has("first")
            and not warehouse.has("first")
            and not reopen_warehouse(warehouse).has("first")
        )
    assert_same_rows(
        reopen_warehouse(warehouse)
        .read("first")
        .union(reopen_warehouse(warehouse).read("second")),
        [(1, "a"), (2, "b")],
    )


def test_failed_nested_draft_rolls_back_only_its_own_changes(spark, warehouse):
    with warehouse.draft() as outer:
        outer.append("rows", create_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
        with pytest.raises(ZeroDivisionError), outer.draft() as inner:
            uncommitted_files = inner.append(
                "rows", create_df(spark, KEY_VALUE_SCHEMA, [(2, "lost")])
            )
            raise ZeroDivisionError
    assert_same_rows(warehouse.read("rows"), [(1, "kept")])
    assert warehouse.unused_folders() == list(uncommitted_files.paths)


def test_concurrent_write_is_rejected(warehouse):
    stale_warehouse = reopen_warehouse(warehouse)
    with pytest.raises(ConcurrentWrite), warehouse.draft() as slow_writer:
        slow_writer.next_id("counter")
        with warehouse.draft() as fast_writer:
            fast_writer.next_id("counter")
    with pytest.raises(ConcurrentWrite), stale_warehouse.draft() as draft:
        draft.set_note("counter", 99)
    assert reopen_warehouse(warehouse).note("counter") == 1


def test_state_is_rebuilt_after_any_number_of_commits(warehouse):
    for version in range(1, 203):
        with warehouse.draft() as draft:
            draft.set_note(f"step/{version}", version)
            if version % 2 == 0:
                draft.set_note(f"step/{version // 2}", None)
        if version in (1, 99, 100, 101, 202):
            assert list(
                reopen_warehouse(warehouse).notes_under("step").values()
            ) == list(range(version // 2 + 1, version + 1))


def test_reading_unknown_table_raises_unless_schema_is_given(warehouse):
    assert warehouse.read("nothing", KEY_VALUE_SCHEMA).columns == ["k", "v"]
    with pytest.raises(NotFound):
        warehouse.read("nothing")


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "sifted"])
def test_upserts_write_only_changed_rows(spark, tmp_path, monkeypatch, settings):
    monkeypatch.setattr("evenkeel.sources.warehouse._MAX_REMOVALS", 2)
    warehouse = Warehouse(spark, str(tmp_path / "a 100% odd+name"))
    source_dir = tmp_path / "in put"
    expected = dict.fromkeys([None, *range(1000)], "old")
    write_parquet(source_dir / "part [1]%.parquet", KEY_VALUE_SCHEMA, expected.items())
    with warehouse.draft() as draft:
        draft.put("rows", TableFiles(as_struct(KEY_VALUE_SCHEMA), (str(source_dir),)))
    with session_settings(spark, settings):
        for changes in (
            {3: "a", None: "a", 5000: "a"},
            {5000: "b", 4: "b"},
            {3: "c", 6000: "c"},
            {None: "d"},
        ):
            changes_df = create_df(spark, KEY_VALUE_SCHEMA, changes.items())
            with warehouse.draft() as draft:
                draft.upsert("rows", changes_df, changes_df.select("k"))
            expected |= changes
        assert_same_rows(reopen_warehouse(warehouse).read("rows"), expected.items())
    base_path, *new_paths = reopen_warehouse(warehouse).files("rows").all_paths
    assert base_path == str(source_dir) and all(
        re.search("/data/[0-9a-f]+$", path) for path in new_paths
    )
    assert (
        spark.read.schema(KEY_VALUE_SCHEMA).parquet(f"{warehouse.root}/data/*").count()
        < len(expected) / 20
    )

    assert (
        warehouse.compact() == ["rows"] and len(warehouse.files("rows").all_paths) == 1
    )
    assert_same_rows(reopen_warehouse(warehouse).read("rows"), expected.items())
    assert set(new_paths) <= set(warehouse.unused_folders())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_uri,) = materialize(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    ).inputFiles()
    assert urlparse(file_uri).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_iteration_checkpoint_retains_last_two_versions(spark):
    checkpoint = IterationCheckpoint(create_df(spark, "n int", [(4,)]))
    while checkpoint.advance(checkpoint.rows.selectExpr("n - 1 AS n"), col("n") > 0):
        pass
    checkpoint_dir = Path(urlparse(checkpoint.rows.inputFiles()[0]).path).parent.parent
    assert sorted(path.name for path in checkpoint_dir.iterdir()) == ["3", "4"]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_extract_round_trip_preserves_all_values(spark, tmp_path, file_format):
    # Synthetic edge cases for quoting, escaping and encoding.
    fragments = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "'"]
    fragments += ["\x00", "\ufeff", "\u2028", "\U0001f600", "x", "\\N"]
    rng = random.Random(4)
    texts = [None, "", '""', "NULL", "null", "<NULL>", "y" * 70_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(500)]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 250)
    typed_values = [
        (
            Decimal("-0.001"),
            timestamp,
            timestamp.replace(tzinfo=UTC),
            date(1970, 1, 1),
            bytes(range(256)),
            0.1,
            True,
        ),
        (Decimal("9" * 27), datetime(1970, 1, 1), None, None, b"", float("inf"), False),
        (None,) * 7,
    ]
    schema = "first string, n decimal(30,3), t timestamp_ntz, z timestamp, d date, b binary, f double"
    schema += ", ok boolean, last string"
    df = create_df(
        spark,
        schema,
        [(text, *typed_values[n % 3], text) for n, text in enumerate(texts)]
        + [(None,) * 9],
    )
    assert_same_rows(
        write_extract(df, str(tmp_path / "extract"), file_format).read(spark), df
    )


# Synthetic records that are intentionally malformed.
@pytest.mark.parametrize(
    "file_format, content",
    [
        ("csv", "k,v\n1,a\nx,b\n"),
        ("csv", "k,v\n1,a\n2\n"),
        ("csv", "k,v\n1,a,extra\n"),
        ("csv", "k,v\n,a\n"),
        ("csv", "v,k\n1,2\n"),
        ("json", '{"k":1,"v":"a"}\n{"k":2,"v":"b\n'),
        ("json", '{"k":"one","v":"a"}\n'),
        ("json", "{}\n"),
    ],
)
def test_malformed_record_fails_the_job(spark, tmp_path, file_format, content):
    (tmp_path / "part").write_text(content)
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        Extract(
            str(tmp_path / "part"), file_format, KEY_VALUE_SCHEMA, required=["k"]
        ).read(spark).collect()


@pytest.mark.parametrize("file_format", ["csv", "xlsx"])
def test_extract_rejects_unknown_format_and_text_format_without_schema(file_format):
    with pytest.raises(InvalidParameter):
        Extract("somewhere", file_format)
