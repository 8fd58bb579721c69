"""Tests for table discovery, new delivery detection, and sides backed by folders or catalog schemas."""

import os
import uuid

import pytest

from evenkeel import (
    CatalogSchema,
    Extract,
    Policy,
    Reconciler,
    RunOptions,
    TableConfig,
    TableFolder,
    TableSpec,
)
from evenkeel.cli import main
from evenkeel.errors import IncompatibleTable
from evenkeel.operators import compare
from tests.small_shop import get_counters, get_statuses
from tests.support import assert_same_rows, get_executed_plan, write_parquet

KEY_VALUE_SCHEMA = "k int, v int"
ZERO_COUNTS = (0, 0, 0, 0, 0)


@pytest.fixture
def pushing_to(warehouse, tmp_path):
    """Return a factory for reconcilers that sync row (1, 1) of table T to the given side B source."""
    side_a = {"T": write_parquet(tmp_path / "a.parquet", KEY_VALUE_SCHEMA, [(1, 1)])}
    Reconciler(warehouse).configure({"T": TableConfig(Policy("A_TO_B"))})
    return lambda source: Reconciler(
        warehouse, [TableSpec("T", ["k"])], side_a, {"T": source}
    )


@pytest.fixture
def schemas(spark):
    names = [f"{side}_{uuid.uuid4().hex}" for side in "ab"]
    for name in names:
        spark.sql(f"CREATE SCHEMA {name}")
    return names


def create(spark, table, rows, key="k", layout=""):
    spark.sql(
        f"CREATE TABLE {table} ({KEY_VALUE_SCHEMA}) USING parquet {layout} TBLPROPERTIES (primary_key = '{key}')"
    )
    spark.sql(f"INSERT INTO {table} VALUES {', '.join(map(str, rows))}")


def test_change_detection_ignores_marker_file_but_detects_same_size_overwrite(
    pushing_to, tmp_path
):
    part_file = write_parquet(
        tmp_path / "b" / "part.parquet", KEY_VALUE_SCHEMA, [(1, 0)]
    )
    reconciler = pushing_to(tmp_path / "b")
    reconciler.sync_all()
    (tmp_path / "b" / "_SUCCESS").touch()
    run_after_marker = reconciler.sync_all()
    assert (get_counters(run_after_marker, "T"), run_after_marker.issues) == (
        ZERO_COUNTS,
        [],
    )

    size = os.path.getsize(part_file)
    assert (
        os.path.getsize(
            write_parquet(tmp_path / "b" / "part.parquet", KEY_VALUE_SCHEMA, [(1, 7)])
        )
        == size
    )
    run_after_overwrite = reconciler.sync_all()
    assert get_counters(run_after_overwrite, "T") == (0, 0, 1, 0, 0)
    assert [(issue.issue_type, issue.side) for issue in run_after_overwrite.issues] == [
        ("SIDE_SUPERSEDED", "B")
    ]

    os.unlink(part_file)
    assert get_statuses(reconciler.sync_all()) == {"T": "EXCLUDED"}


def test_delivery_id_overrides_file_change_detection(pushing_to, tmp_path):
    def sync_and_count_updates(delivery_id):
        path = write_parquet(tmp_path / "b.parquet", KEY_VALUE_SCHEMA, [(1, 0)])
        return (
            pushing_to(Extract(path, delivery_id=delivery_id))
            .sync_all()
            .outcomes["T"]
            .updated_a_to_b
        )

    assert [
        sync_and_count_updates(delivery_id)
        for delivery_id in ("monday", "monday", "tuesday")
    ] == [1, 0, 1]


def test_path_without_files_is_treated_as_missing_table(pushing_to, tmp_path):
    reconciler = pushing_to(tmp_path / "absent")
    assert reconciler.sides_with("T") == ["A"]
    with pytest.raises(IncompatibleTable, match="MISSING_IN_B"):
        reconciler.sync_table("T")
    reconciler.sync_table("T", options=RunOptions(create_missing_table=True))
    assert get_counters(reconciler.sync_table("T"), "T") == ZERO_COUNTS
    assert_same_rows(reconciler.read("T", "B"), [(1, 1)])


def test_catalog_tables_are_discovered_and_reconciled_in_place(
    spark, warehouse, schemas, as_if_large
):
    schema_a, schema_b = schemas
    create(
        spark,
        f"{schema_a}.shared",
        [(1, 1), (2, 2)],
        layout="CLUSTERED BY (k) INTO 2 BUCKETS",
    )
    create(
        spark,
        f"{schema_b}.shared",
        [(2, 0), (3, 3)],
        layout="CLUSTERED BY (k) INTO 2 BUCKETS",
    )
    create(spark, f"{schema_a}.rekeyed", [(1, 1)])
    create(spark, f"{schema_b}.rekeyed", [(2, 2)], key="v")
    create(spark, f"{schema_a}.lone", [(9, 9)])
    for schema in schemas:
        spark.sql(f"CREATE VIEW {schema}.shown AS SELECT 1 AS k")
    reconciler = Reconciler.between(
        warehouse, CatalogSchema(schema_a), CatalogSchema(schema_b)
    )
    assert (reconciler.table_names(), reconciler.sides_with("LONE")) == (
        ["LONE", "REKEYED", "SHARED"],
        ["A"],
    )
    assert "Exchange" not in get_executed_plan(
        compare.classify_differences(reconciler.twin("SHARED"))
    )

    run = reconciler.sync_all()
    assert get_statuses(run) == {
        "SHARED": "SUCCESS_WITH_CONFLICTS",
        "REKEYED": "EXCLUDED",
    }
    assert list(map(str, run.issues)) == ["PK_MISMATCH on REKEYED"]
    assert_same_rows(spark.table(f"{schema_b}.shared"), [(1, 1), (2, 0), (3, 3)])

    reconciler.configure(
        dict.fromkeys(["SHARED", "LONE"], TableConfig(Policy("A_TO_B")))
    )
    reconciler.sync_all(
        options=RunOptions(create_missing_table=True)
    ).raise_on_failure()
    for schema in schemas:
        assert_same_rows(spark.table(f"{schema}.shared"), [(1, 1), (2, 2), (3, 3)])
        assert_same_rows(spark.table(f"{schema}.lone"), [(9, 9)])


def test_catalog_table_is_written_only_on_group_commit_and_validated_every_run(
    spark, warehouse, schemas
):
    for index, schema in enumerate(schemas):
        create(spark, f"{schema}.t", [(index, 0)])
    reconciler = Reconciler.between(warehouse, *map(CatalogSchema, schemas))
    steps = reconciler.prepare().steps()
    assert next(steps).inserted_a_to_b == 1
    steps.close()
    assert_same_rows(spark.table(f"{schemas[1]}.t"), [(1, 0)])
    spark.sql(f"INSERT INTO {schemas[1]}.t VALUES (1, 5)")
    assert list(map(str, reconciler.sync_all().issues)) == ["KEY_NOT_UNIQUE on T"]


def test_folder_tables_are_discovered_via_api_and_project_file(
    spark, warehouse, tmp_path, capsys
):
    for index, side in enumerate("ab"):
        write_parquet(
            tmp_path / side / "Shared" / "part.parquet", KEY_VALUE_SCHEMA, [(index, 0)]
        )
        (tmp_path / side / "notes.txt").touch()
    (tmp_path / "a" / "Shared" / "_primary_key").write_text("k\n")
    write_parquet(tmp_path / "b" / "lone.parquet", KEY_VALUE_SCHEMA, [])
    reconciler = Reconciler.between(
        warehouse, *(TableFolder(str(tmp_path / side)) for side in "ab")
    )
    assert {name: reconciler.sides_with(name) for name in reconciler.table_names()} == {
        "LONE": ["B"],
        "SHARED": ["A", "B"],
    }

    project_file = tmp_path / "project.toml"
    project_file.write_text(
        f'warehouse = "{warehouse.root}"\nside_a = "{tmp_path}/a"\nside_b = "{tmp_path}/b"'
    )
    assert main([str(project_file), "sync"]) == 0
    assert (
        "SHARED: SUCCESS inserted_a_to_b=1 inserted_b_to_a=1" in capsys.readouterr().out
    )
