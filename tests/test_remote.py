"""Side B as a JDBC database. Uses embedded Derby, which ships with Spark and needs no server."""

import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from evenkeel import Database, Policy, Reconciler, RemoteTable, RunOptions, TableConfig
from evenkeel.errors import IncompatibleTable
from evenkeel.sources.jdbc import Connection, RemoteChange, merge_changes
from tests.small_shop import CLIENT, INVOICE, TABLES, get_counters, get_statuses
from tests.support import assert_same_rows, create_df, write_parquet


@pytest.fixture
def database(spark, request):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    use_merge = getattr(request, "param", None)
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=4,
        merge=use_merge,
    )


def execute(spark, database, *statements):
    with Connection(spark, database) as connection:
        connection.transaction(statements)


def count_staging_tables(spark, database):
    with Connection(spark, database) as connection:
        return connection.numbers(
            "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'STAGE%'"
        )[0]


@pytest.fixture
def remote(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE CLIENT (ID BIGINT PRIMARY KEY, NAME VARCHAR(20), SPONSOR BIGINT, STAMP VARCHAR(9) DEFAULT 'db')",
        "CREATE TABLE INVOICE (ID BIGINT PRIMARY KEY, CLIENT BIGINT REFERENCES CLIENT, STATE VARCHAR(20))",
        "INSERT INTO CLIENT VALUES (1, 'same', NULL, 'b'), (2, 'from b', NULL, 'b'), (4, 'only b', NULL, 'b')",
        "INSERT INTO INVOICE VALUES (10, 1, 'OPEN')",
    )
    return {name: RemoteTable(database, name, "ID") for name in ("CLIENT", "INVOICE")}


@pytest.fixture
def shop(warehouse, tmp_path, remote):
    side_a = {
        name: write_parquet(tmp_path / f"{name}.parquet", *TABLES[name][:2])
        for name in remote
    }
    reconciler = Reconciler(warehouse, [INVOICE, CLIENT], side_a, remote)
    reconciler.configure(
        dict.fromkeys(
            remote,
            TableConfig(Policy(strategy="SOURCE_A_WINS"), excluded_columns="stamp"),
        )
    )
    return reconciler


@pytest.mark.parametrize(
    "database", [True, False], ids=["merge", "update and insert"], indirect=True
)
def test_sync_upserts_parent_tables_first(spark, database, remote, shop):
    assert get_counters(shop.sync_all().raise_on_failure(), "CLIENT") == (2, 1, 1, 0, 1)
    clients = [
        (1, "same", "b"),
        (2, "from a", "b"),
        (3, "only a", "db"),
        (4, "only b", "b"),
        (5, "sponsor", "db"),
    ]
    assert_same_rows(remote["CLIENT"].read(spark).drop("sponsor"), clients)
    assert_same_rows(remote["INVOICE"].read(spark), TABLES["INVOICE"][1])
    assert count_staging_tables(spark, database) == 0

    execute(spark, database, "DELETE FROM INVOICE WHERE ID = 11")
    second_run = shop.sync_all()
    assert [get_counters(second_run, name) for name in remote] == [
        (0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]


def test_constraint_violation_rolls_back_commit_group(spark, database, remote, shop):
    execute(spark, database, "ALTER TABLE INVOICE ADD CHECK (LENGTH(STATE) <= 5)")
    run = shop.sync_all()
    assert (run.status, get_statuses(run)) == (
        "FAILED",
        {"CLIENT": "FAILED", "INVOICE": "FAILED"},
    )
    assert_same_rows(remote["CLIENT"].read(spark), TABLES["CLIENT"][2])
    assert_same_rows(shop.read("CLIENT", "A"), TABLES["CLIENT"][1])
    assert count_staging_tables(spark, database) == 0


def test_backfill_satisfies_enforced_foreign_key(spark, remote, shop):
    assert shop.sync_table("INVOICE").status == "FAILED"
    shop.sync_table(
        "INVOICE", options=RunOptions(backfill="PARENTS")
    ).raise_on_failure()
    assert_same_rows(remote["INVOICE"].read(spark), TABLES["INVOICE"][1])


def test_missing_remote_table_is_reported_or_created(spark, database, remote, shop):
    execute(spark, database, "DROP TABLE INVOICE")
    assert shop.sides_with("INVOICE") == ["A"]
    with pytest.raises(IncompatibleTable, match="MISSING_IN_B"):
        shop.sync_table("INVOICE")

    create_options = RunOptions(create_missing_table=True)
    with pytest.raises(IncompatibleTable, match="MISSING_IN_B"):
        shop.sync_table("INVOICE", dry_run=True, options=create_options)
    assert not remote["INVOICE"].exists(spark)
    shop.sync_table("INVOICE", options=create_options).raise_on_failure()
    assert_same_rows(remote["INVOICE"].read(spark), TABLES["INVOICE"][1])
    assert get_counters(shop.sync_table("INVOICE").raise_on_failure(), "INVOICE") == (
        0,
        0,
        0,
        0,
        0,
    )


def test_created_table_accepts_longer_string_keys_in_later_writes(spark, database):
    target = RemoteTable(database, "T", "n")
    schema = "code string, n int"
    merge_changes(
        spark,
        database,
        [RemoteChange(target, create_df(spark, schema), ["code"], create=True)],
    )
    assert target.read(spark).isEmpty()
    source_df = create_df(spark, schema, [("k" * 200, 1)])
    merge_changes(
        spark, database, [RemoteChange(target, source_df, ["code"], create=True)]
    )
    assert_same_rows(target.read(spark), [("k" * 200, 1)])


def test_exists_propagates_errors_other_than_table_not_found(spark, database):
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        RemoteTable(database, "not a name", "ID").exists(spark)


def test_skewed_ids_are_read_in_balanced_partitions(spark, database):
    ids = [*range(300), *range(5 * 10**9, 5 * 10**9 + 100), "NULL"]
    execute(
        spark,
        database,
        "CREATE TABLE T (ID BIGINT)",
        f"INSERT INTO T VALUES {', '.join(f'({n})' for n in ids)}",
    )
    partition_counts_df = (
        RemoteTable(database, "T", "ID")
        .read(spark)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert (len(partition_sizes), sum(partition_sizes)) == (4, 401) and max(
        partition_sizes
    ) <= 151


def test_read_without_integer_column_is_partitioned_by_predicates(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE T (CODE CHAR(1), N DECIMAL(9))",
        "INSERT INTO T VALUES ('a', 1), ('z', 2)",
    )
    df = RemoteTable(
        database, "T", slices=["CODE < 'm'", "CODE >= 'm'"], schema="N bigint"
    ).read(spark)
    assert df.dtypes == [("CODE", "string"), ("N", "bigint")]
    assert_same_rows(
        df.withColumn("task", spark_partition_id()), [("a", 1, 0), ("z", 2, 1)]
    )


def test_rows_staged_twice_by_task_retry_are_merged_once(spark, database, monkeypatch):
    execute(
        spark,
        database,
        "CREATE TABLE T (CODE VARCHAR(9), N INT)",
        "INSERT INTO T VALUES ('a', 0)",
    )
    original_write = DataFrameWriter.jdbc
    staging_loads = []

    def duplicate_first_write(writer, url, table, **kwargs):
        original_write(writer, url, table, **kwargs)
        if not staging_loads:
            original_write(writer, url, table, mode="append", **kwargs)
        staging_loads.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    target = RemoteTable(database, "T", "N")
    source_df = create_df(spark, "CODE string, N int", [("a", 1), ("b", 2)])
    merge_changes(spark, database, [RemoteChange(target, source_df, ["CODE"])])
    assert len(staging_loads) == 2
    assert_same_rows(target.read(spark), source_df)
