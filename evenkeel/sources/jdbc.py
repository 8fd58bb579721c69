"""JDBC tables: parallel reads over balanced partitions and set-based upserts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from evenkeel.errors import InvalidParameter, WriteRejected
from evenkeel.functions.columns import columns

_MAX_STAGING_ATTEMPTS = 3

# JDBC URL prefixes of databases that support standard MERGE. Derby is excluded because its MERGE fails on larger changes.
_DIALECTS_WITH_MERGE = ("jdbc:db2:", "jdbc:h2:", "jdbc:oracle:")

# "Table not found" SQLSTATE codes for Db2, PostgreSQL, MySQL/H2, Derby and SQL Server, plus Oracle's error code.
_NO_SUCH_TABLE_STATES = ("42704", "42P01", "42S02", "42X05", "S0002")
_NO_SUCH_TABLE_ERROR = "ORA-00942"

# Minimum VARCHAR size, in bytes, for string key columns in automatically created target tables.
_CREATED_KEY_BYTES = 255


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `connections` limits the number of tasks that use the database concurrently.

    `merge` indicates support for the standard MERGE statement; by default it is inferred from the URL.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False, hash=False)
    connections: int = 8
    merge: bool | None = None

    @property
    def has_merge(self) -> bool:
        return (
            self.url.startswith(_DIALECTS_WITH_MERGE)
            if self.merge is None
            else self.merge
        )


@dataclass(frozen=True)
class RemoteTable:
    """A database table accessed over JDBC.

    split_column: an indexed integer column used to range-partition parallel reads.
    slices: an alternative to `split_column`; SQL predicates that together select every row exactly once.
    schema: Spark type overrides in DDL, for columns whose default mapping differs from the other side's.
    """

    database: Database
    table: str
    split_column: str | None = None
    slices: Sequence[str] = ()
    schema: str = ""

    def __post_init__(self) -> None:
        if bool(self.split_column) == bool(self.slices):
            raise InvalidParameter(
                f"the remote table {self.table} needs either a split column or slices"
            )

    def exists(self, spark: SparkSession) -> bool:
        with Connection(spark, self.database) as connection:
            return connection.has_table(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            "customSchema": self.schema,
        }
        properties.update(self.database.properties)
        predicates = list(self.slices or self._ranges(spark))
        return spark.read.jdbc(
            self.database.url, self.table, predicates=predicates, properties=properties
        )

    def _ranges(self, spark: SparkSession) -> list[str]:
        with Connection(spark, self.database) as connection:
            bounds = self._split_points(connection)
        if not bounds:
            return ["1 = 1"]
        name = self.split_column
        inner_predicates = [
            f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{name} < {bounds[0]} OR {name} IS NULL",
            *inner_predicates,
            f"{name} >= {bounds[-1]}",
        ]

    def _split_points(self, connection: Connection) -> list[int]:
        """Compute partition bounds by repeatedly bisecting the range with the most rows.

        Equal strides would cause skew by putting clustered IDs into a single task.
        """
        name = self.split_column

        def get_stats(predicate: str) -> tuple[int, ...]:
            query = f"SELECT COUNT({name}), MIN({name}), MAX({name}) FROM {self.table} WHERE {predicate}"
            return connection.numbers(query)

        ranges = [get_stats("1 = 1")]
        while len(ranges) < self.database.connections and (
            splittable := [r for r in ranges if r[1] < r[2]]
        ):
            _, low, high = largest_range = max(splittable)
            mid = (low + high) // 2
            ranges.remove(largest_range)
            ranges += [
                get_stats(f"{name} BETWEEN {low} AND {mid}"),
                get_stats(f"{name} BETWEEN {mid + 1} AND {high}"),
            ]
        return sorted(low for _, low, _ in ranges)[1:]


@dataclass(frozen=True)
class RemoteChange:
    """Rows to upsert into a remote table. Columns missing from `rows` are left unchanged.

    With `create`, a missing table is first created from the schema of `rows`, with a unique index on the key.
    """

    target: RemoteTable
    rows: DataFrame
    key: Sequence[str]
    create: bool = False


def merge_changes(
    spark: SparkSession, database: Database, changes: Sequence[RemoteChange]
) -> None:
    """Apply the changes in the given order, in one transaction.

    Executors load the rows into staging tables in parallel. The database then runs one MERGE per table,
    or one UPDATE and one INSERT if MERGE is unsupported. Applying a change is idempotent. Target tables
    are created before the transaction and remain, empty, if it fails.
    """
    with Connection(spark, database) as connection, ExitStack() as stack:
        changes = [
            _ensure_target_table(connection, change) if change.create else change
            for change in changes
        ]
        staging_tables = [
            stack.enter_context(_staging_table(connection, change))
            for change in changes
        ]
        connection.transaction(
            [
                sql
                for pair in zip(changes, staging_tables)
                for sql in _generate_merge_statements(connection, *pair)
            ]
        )


def _ensure_target_table(connection: Connection, change: RemoteChange) -> RemoteChange:
    """Create the target table if it is missing and return the change with normalized column names.

    Names use the database's identifier case, so split columns, slices and user queries need not quote them.
    """
    target = change.target
    df = change.rows.toDF(*map(connection.folded, change.rows.columns))
    change = replace(
        change, rows=df, key=[connection.folded(name) for name in change.key]
    )
    if not connection.has_table(target.table):
        _, properties = _get_count_and_write_properties(change, _CREATED_KEY_BYTES)
        df.limit(0).write.jdbc(target.database.url, target.table, properties=properties)
        _create_key_index(connection, target.table, change.key)
    return change


def _get_count_and_write_properties(
    change: RemoteChange, min_key_bytes: int = 1
) -> tuple[int, dict[str, str]]:
    """Return the change's row count and the JDBC writer properties for a table that can hold its rows."""
    database = change.target.database
    string_keys = [
        name
        for name, dtype in change.rows.dtypes
        if name in change.key and dtype == "string"
    ]
    count, *lengths = change.rows.agg(
        F.count("*"), *(F.max(octet_length(c)) for c in columns(string_keys))
    ).first()
    properties = {
        "batchsize": "10000",
        "numPartitions": str(database.connections),
        **database.properties,
    }
    if string_keys:
        # By default Spark creates LOB columns, which cannot be indexed or compared.
        column_types = (
            f"`{name}` VARCHAR({max(length or 0, min_key_bytes)})"
            for name, length in zip(string_keys, lengths)
        )
        properties["createTableColumnTypes"] = ", ".join(column_types)
    return count, properties


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:20].upper()}"


def _create_key_index(connection: Connection, table: str, key: Sequence[str]) -> None:
    column_list = ", ".join(map(connection.quoted, key))
    connection.transaction(
        [
            f"CREATE UNIQUE INDEX {_generate_unique_name('KEY')} ON {table} ({column_list})"
        ]
    )


@contextmanager
def _staging_table(connection: Connection, change: RemoteChange) -> Iterator[str]:
    """Load the change into a staging table, yield its name and drop it on exit.

    The row count is validated because a task lost just after its commit is retried and writes duplicates.
    """
    expected_count, properties = _get_count_and_write_properties(change)
    for _ in range(_MAX_STAGING_ATTEMPTS):
        name = _generate_unique_name("STAGE")
        try:
            change.rows.write.jdbc(
                change.target.database.url, name, properties=properties
            )
            if connection.numbers(f"SELECT COUNT(*) FROM {name}") == (expected_count,):
                _create_key_index(connection, name, change.key)
                yield name
                return
        finally:
            with suppress(WriteRejected):
                connection.transaction([f"DROP TABLE {name}"])
    raise WriteRejected(
        f"could not stage exactly {expected_count} rows for {change.target.table}"
    )


def _generate_merge_statements(
    connection: Connection, change: RemoteChange, source: str
) -> Iterator[str]:
    target = change.target.table
    column_list = ", ".join(map(connection.quoted, change.rows.columns))
    value_cols = [
        connection.quoted(name)
        for name in change.rows.columns
        if name not in change.key
    ]
    join_condition = " AND ".join(
        f"{target}.{name} = s.{name}" for name in map(connection.quoted, change.key)
    )
    if change.target.database.has_merge:
        update = (
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in value_cols)}"
            if value_cols
            else ""
        )
        source_values = ", ".join(
            f"s.{connection.quoted(name)}" for name in change.rows.columns
        )
        insert = (
            f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({source_values})"
        )
        yield f"MERGE INTO {target} USING {source} s ON ({join_condition}) {update} {insert}"
        return
    if value_cols:
        assignments = ", ".join(
            f"{name} = (SELECT s.{name} FROM {source} s WHERE {join_condition})"
            for name in value_cols
        )
        yield f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 FROM {source} s WHERE {join_condition})"
    not_matched = f"NOT EXISTS (SELECT 1 FROM {target} WHERE {join_condition})"
    yield f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source} s WHERE {not_matched}"


class Connection:
    """A direct JDBC connection for statements that Spark's reader and writer cannot issue."""

    def __init__(self, spark: SparkSession, database: Database):
        properties = spark._jvm.java.util.Properties()
        properties.update(database.properties)
        self._jdbc = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )
        self._jdbc.setAutoCommit(False)
        self._statement = self._jdbc.createStatement()

    def __enter__(self) -> Connection:
        return self

    def __exit__(self, *exc_info) -> None:
        self._jdbc.rollback()
        self._jdbc.close()

    def quoted(self, name: str) -> str:
        quote = self._jdbc.getMetaData().getIdentifierQuoteString()
        return quote + name.replace(quote, quote * 2) + quote

    def folded(self, name: str) -> str:
        """Convert a name to the case the database uses for unquoted identifiers."""
        metadata = self._jdbc.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            return name.upper()
        return name.lower() if metadata.storesLowerCaseIdentifiers() else name

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            self.numbers(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            cause = error.java_exception
            if (
                cause.getSQLState() not in _NO_SUCH_TABLE_STATES
                and _NO_SUCH_TABLE_ERROR not in str(cause.getMessage())
            ):
                raise
            self._jdbc.rollback()
            return False
        return True

    def numbers(self, query: str) -> tuple[int, ...]:
        result = self._statement.executeQuery(query)
        result.next()
        row = tuple(
            result.getLong(position + 1)
            for position in range(result.getMetaData().getColumnCount())
        )
        self._jdbc.commit()
        return row

    def transaction(self, statements: Sequence[str]) -> None:
        try:
            for statement in statements:
                self._statement.execute(statement)
            self._jdbc.commit()
        except Py4JJavaError as error:
            self._jdbc.rollback()
            raise WriteRejected(
                f"the database refused the change: {error.java_exception.getMessage()}"
            ) from error
