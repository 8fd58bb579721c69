"""Planning over a large data dictionary does not broadcast table metadata or foreign key edges."""

import pytest
from pyspark.sql import DataFrameWriter

from evenkeel.history.trail import SYNC_CONFIG
from evenkeel.plans.clusters import build_run_plan
from evenkeel.plans.lineage import find_ancestor_issues
from evenkeel.sources.scratch import materialize
from tests.support import assert_same_rows, create_df

DATA_DICTIONARY_SCHEMA = """side string, table_name string,
    column_defs array<struct<column_name: string, data_type: string, type_owner: string, data_length: int,
        data_precision: int, data_scale: int, is_nullable: boolean>>,
    key_defs array<struct<key_name: string, key_type: string, column_names: array<string>, is_enabled: boolean>>,
    fk_defs array<struct<parent_table: string, is_enabled: boolean, is_deferrable: boolean>>"""


@pytest.fixture
def chain(spark):
    """Return the data dictionary and sync config for a three-table foreign key chain with only the leaf configured."""
    columns = [("ID", "NUMBER", None, 22, 10, 0, False)]
    keys = [("PK", "P", ["ID"], True)]
    foreign_keys = {
        "LINE": [("SALE", True, False)],
        "SALE": [("SHOP", True, False)],
        "SHOP": [],
    }
    tables = [
        (side, name, columns, keys, parents)
        for side in "AB"
        for name, parents in foreign_keys.items()
    ]
    config_rows = [
        (
            "LINE",
            "Y",
            "A_TO_B",
            "INSERT_UPDATE",
            "ERROR_ON_CONFLICT",
            100,
            [],
            [],
            "ADMIN",
        )
    ]
    return create_df(spark, DATA_DICTIONARY_SCHEMA, tables), create_df(
        spark, SYNC_CONFIG.schema, config_rows
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, with the small-graph optimization disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("evenkeel.operators.graph._TINY_BYTES", -1)
    return plans


def test_parent_registration_does_not_broadcast(chain, written_plans):
    issues_df = materialize(find_ancestor_issues(*chain))
    assert_same_rows(
        issues_df, [(name, "FK_PARENT_ENROLLED", "A_TO_B") for name in ("SALE", "SHOP")]
    )
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


def test_run_planning_does_not_broadcast_dictionary_or_clusters(chain, written_plans):
    run_plan_df = build_run_plan(*chain).select("table_name", "origin", "run_order")
    assert_same_rows(
        run_plan_df,
        [("SHOP", "ENROLLED", 1), ("SALE", "ENROLLED", 2), ("LINE", "CONFIGURED", 3)],
    )
    assert written_plans and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )
