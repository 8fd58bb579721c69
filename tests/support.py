"""Helpers shared by the tests."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from evenkeel.frames import as_struct, from_records

# Disable broadcast joins and AQE partition coalescing so small inputs get the same plans as very large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _to_records(schema: str, rows: Iterable[tuple]) -> list[dict]:
    column_names = as_struct(schema).names
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    return from_records(spark, _to_records(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    """Write a single Parquet file without running a Spark job, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            _to_records(schema, rows), to_arrow_schema(as_struct(schema))
        ),
        path,
    )
    return str(path)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Execute a DataFrame and return the schema and number of records written for each shuffle."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    node.schema().simpleString(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return stats


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for every Parquet table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    expected = connect_duckdb(folder).execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
