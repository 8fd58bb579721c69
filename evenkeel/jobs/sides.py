"""Resolve, read and write the two sides of each table.

A side is read from its source extract until a run modifies it, and from the warehouse after that.
Passing the same extract again, or none, resumes from the stored state; a new or replaced one resets it.
A remote table is copied to a new extract on each run, and its changes are also written back. A catalog
table is read in place, and its changes are buffered in the transaction until they are flushed.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.codes import IssueType, Side
from evenkeel.errors import NotFound, WriteRejected
from evenkeel.frames import from_records
from evenkeel.functions.columns import any_of, columns
from evenkeel.jobs.scope import topological_sort
from evenkeel.joins import anti_join_keys
from evenkeel.model import TableConfig, TableSpec, table_name
from evenkeel.operators.compatibility import Issue
from evenkeel.operators.profile import count_limit_violations
from evenkeel.session import run_in_parallel
from evenkeel.sources.catalog import CatalogTable
from evenkeel.sources.extracts import Extract
from evenkeel.sources.folders import Folder
from evenkeel.sources.jdbc import RemoteChange, RemoteTable, merge_changes
from evenkeel.sources.warehouse import Transaction, TableFiles, Snapshot
from evenkeel.twin import Twin, is_comparable_type

log = logging.getLogger(__name__)

Source = str | PathLike | Extract | RemoteTable | CatalogTable


def side_table_name(name: str, side: Side) -> str:
    """Return the name of the warehouse table that stores a side once it has been written."""
    return f"side_{side.lower()}/{name}"


@dataclass(frozen=True)
class ExtractSnapshot:
    """An extract and the signature of its files at read time."""

    extract: Extract
    signature: str


class Sides:
    """A registry of the declared tables and their sources. A plain path is treated as a Parquet extract."""

    def __init__(
        self,
        specs: Iterable[TableSpec],
        side_a: Mapping[str, Source],
        side_b: Mapping[str, Source],
        dictionary: DataFrame | None = None,
    ):
        self.dictionary = dictionary
        self._specs = {spec.name: spec for spec in specs}
        all_sources = {
            (table_name(name), side): (
                Extract(str(source)) if isinstance(source, (str, PathLike)) else source
            )
            for side, sources in zip(Side, (side_a, side_b))
            for name, source in sources.items()
        }
        self._sources = {
            side_table_name(*table): source for table, source in all_sources.items()
        }
        self._in_place = {
            table: source
            for table, source in all_sources.items()
            if not isinstance(source, Extract)
        }
        self._remotes = {
            table
            for table, source in all_sources.items()
            if isinstance(source, RemoteTable)
        }
        self._deliveries: dict[str, ExtractSnapshot] = {}
        self._opened: dict[ExtractSnapshot | CatalogTable, DataFrame] = {}

    def spec(self, name: str) -> TableSpec:
        return self._specs.get(name) or TableSpec(name)

    def names(self, snapshot: Snapshot) -> list[str]:
        """Return the names of all declared tables, their parents, and tables with a source on either side."""
        source_tables = {
            table.partition("/")[2]
            for table in (*self._sources, *snapshot.notes_under("delivery"))
        }
        return sorted(
            source_tables.union(
                self._specs, *(spec.parents for spec in self._specs.values())
            )
        )

    def exists(self, snapshot: Snapshot, name: str, side: Side) -> bool:
        """Return whether the table exists on the given side, as opposed to only being declared."""
        table = side_table_name(name, side)
        if catalog_table := self._catalog_table(table):
            return snapshot.has(_outbox_name(name, side)) or catalog_table.exists(
                snapshot.spark
            )
        if (name, side) in self._remotes:
            return (
                snapshot.has(_outbox_name(name, side))
                or self._delivery(snapshot, table) is not None
            )
        return self._delivery(snapshot, table) is not None or self._is_stored(
            snapshot, table
        )

    def read(self, snapshot: Snapshot, name: str, side: Side) -> DataFrame:
        table = side_table_name(name, side)
        if not self.exists(snapshot, name, side):
            raise NotFound(f"side {side} has no table {name}")
        if self._catalog_table(table):
            return self._with_unsent_changes(snapshot, name, side)
        if self._is_stored(snapshot, table):
            return snapshot.read(table)
        extract_snapshot = self._delivery(snapshot, table)
        if extract_snapshot not in self._opened:
            self._opened[extract_snapshot] = extract_snapshot.extract.read(
                snapshot.spark
            )
        return self._opened[extract_snapshot]

    def twin(
        self, snapshot: Snapshot, name: str, config: TableConfig = TableConfig()
    ) -> Twin:
        """Return both current sides. If the table is missing from B, use the empty table a run would create."""
        spec = self.spec(name)
        df_a = self.read(snapshot, name, Side.A)
        key_columns = spec.key or config.key_columns
        if self.exists(snapshot, name, Side.B):
            df_b = self.read(snapshot, name, Side.B)
        else:
            excluded = set(config.excluded_columns) - {
                column.upper() for column in key_columns
            }
            fields = [
                field
                for field in df_a.schema
                if field.name.upper() not in excluded
                and is_comparable_type(field.dataType)
            ]
            df_b = from_records(snapshot.spark, [], StructType(fields))
        return Twin(
            name,
            df_a,
            df_b,
            key_columns,
            config.excluded_columns,
            spec.large_columns,
            primary_key=bool(spec.key),
        )

    def origin(self, snapshot: Snapshot, name: str) -> str | None:
        """Return a token that changes when either side has a new extract, or None if changes cannot be detected."""
        if any(self._catalog_table(side_table_name(name, side)) for side in Side):
            return None
        return repr(
            [self._delivery(snapshot, side_table_name(name, side)) for side in Side]
        )

    def refresh(self) -> None:
        """Invalidate cached source state so that it is reloaded on next access."""
        self._deliveries.clear()
        self._opened = {
            source: df
            for source, df in self._opened.items()
            if isinstance(source, ExtractSnapshot)
        }

    def record_sources(self, txn: Transaction) -> list[Issue]:
        """Persist extract metadata so that later jobs need only the warehouse.

        A new extract drops the reconciled side derived from the previous one; this is reported as an issue.
        """
        saved_extracts = {
            table: _load_extract_snapshot(txn, table).extract
            for table in txn.notes_under("delivery")
        }
        tables = [
            table
            for table, source in (saved_extracts | self._sources).items()
            if isinstance(source, Extract)
        ]
        extract_snapshots = run_in_parallel(
            txn.spark, [partial(self._delivery, txn, table) for table in tables]
        )
        issues = []
        for table, extract_snapshot in zip(tables, extract_snapshots):
            if extract_snapshot and extract_snapshot != _load_extract_snapshot(
                txn, table
            ):
                if txn.has(table):
                    prefix, _, name = table.partition("/")
                    side = Side(prefix[-1].upper())
                    path = extract_snapshot.extract.path
                    issues.append(
                        Issue(name, IssueType.SIDE_SUPERSEDED, side=side, detail_a=path)
                    )
                _save_extract_snapshot(txn, table, extract_snapshot)
                txn.put(table, None)
        return issues

    def create(self, txn: Transaction, pair: Twin, side: Side) -> None:
        """Create an empty table on a side. For catalog and remote tables, this is deferred until `send_changes`."""
        table = side_table_name(pair.name, side)
        txn.put(
            _outbox_name(pair.name, side) if self._catalog_table(table) else table,
            TableFiles(pair.rows(side).schema),
        )
        _save_extract_snapshot(txn, table, None)
        if (pair.name, side) in self._remotes:
            _queue_for_database(txn, pair, side)

    def enforce_limits(self, pair: Twin, side: Side, rows: DataFrame) -> None:
        """Raise `WriteRejected` if the target side would reject or alter any of the rows."""
        if limits := self.spec(pair.name).limits(side):
            violations = (
                count_limit_violations(rows, limits).filter("lost_rows > 0").collect()
            )
            if violations:
                reasons = "; ".join(
                    f"{violation.lost_rows} rows break {violation.limit}"
                    for violation in violations
                )
                raise WriteRejected(
                    f"side {side} refuses to write {pair.name}: {reasons}"
                )
        if (pair.name, side) in self._remotes and pair.nullable_key:
            if not rows.filter(
                any_of(column.isNull() for column in columns(pair.key))
            ).isEmpty():
                raise WriteRejected(
                    f"rows of {pair.name} with a null in their key cannot be merged into a database"
                )

    def write(
        self,
        txn: Transaction,
        pair: Twin,
        side: Side,
        rows: DataFrame,
        replaced_keys: DataFrame | None = None,
    ) -> TableFiles:
        """Append rows to a side, or upsert them if `replaced_keys` is given, and return the written files."""
        table = side_table_name(pair.name, side)
        if self._catalog_table(table):
            return _append_to_outbox(txn, pair.name, side, rows, replaced_keys)
        if not self._is_stored(txn, table):
            extract_snapshot = self._delivery(txn, table)
            txn.put(
                table,
                _ingest_extract(
                    txn, extract_snapshot.extract, self.read(txn, pair.name, side)
                ),
            )
            _save_extract_snapshot(txn, table, extract_snapshot)
        if replaced_keys is None:
            written_files = txn.append(table, rows)
        else:
            written_files = txn.upsert(table, rows, replaced_keys, pair.primary_key)
        if (pair.name, side) in self._remotes:
            _queue_for_database(txn, pair, side, written_files.paths)
        return written_files

    def send_changes(self, txn: Transaction) -> None:
        """Flush pending changes to catalog and remote tables, parents first."""
        pending_tables = [
            (name, side)
            for name, side in self._in_place
            if txn.has(_outbox_name(name, side))
        ]
        ordered, unresolved = topological_sort(
            (name for name, _ in pending_tables), self.spec
        )
        changes_by_db = defaultdict(list)
        for name, side in sorted(
            pending_tables, key=lambda table: (ordered + unresolved).index(table[0])
        ):
            target = self._in_place[name, side]
            outbox = _outbox_name(name, side)
            if isinstance(target, CatalogTable):
                self._update_catalog_table(txn, name, side)
            else:
                is_new = (
                    _load_extract_snapshot(txn, side_table_name(name, side)) is None
                )
                changes_by_db[target.database].append(
                    RemoteChange(target, txn.read(outbox), txn.note(outbox), is_new)
                )
            txn.put(outbox, None)
            txn.set_note(outbox, None)
        for database, changes in changes_by_db.items():
            merge_changes(txn.spark, database, changes)

    def _catalog_table(self, table: str) -> CatalogTable | None:
        source = self._sources.get(table)
        return source if isinstance(source, CatalogTable) else None

    def _with_unsent_changes(
        self, snapshot: Snapshot, name: str, side: Side
    ) -> DataFrame:
        catalog_table = self._in_place[name, side]
        outbox = _outbox_name(name, side)
        keys_table = _replaced_keys_table_name(name, side)
        if catalog_table not in self._opened:
            if not catalog_table.exists(snapshot.spark):
                return snapshot.read(outbox)
            self._opened[catalog_table] = catalog_table.read(snapshot.spark)
        df = self._opened[catalog_table]
        if snapshot.has(keys_table):
            df = anti_join_keys(df, snapshot.read(keys_table))
        return df.unionByName(snapshot.read(outbox)) if snapshot.has(outbox) else df

    def _update_catalog_table(self, txn: Transaction, name: str, side: Side) -> None:
        """Append inserts. For updates, overwrite from a staged copy, as plain tables lack row-level updates."""
        catalog_table = self._in_place[name, side]
        if txn.has(_replaced_keys_table_name(name, side)):
            staged_files = txn.stage(self.read(txn, name, side))
            log.info(
                "replacing %s; should that be cut short, its rows are in %s",
                catalog_table.name,
                *staged_files.paths,
            )
            catalog_table.write(staged_files.read(txn.spark), overwrite=True)
            txn.put(_replaced_keys_table_name(name, side), None)
        else:
            catalog_table.write(txn.read(_outbox_name(name, side)), overwrite=False)
        self._opened.pop(catalog_table, None)

    def _is_stored(self, snapshot: Snapshot, table: str) -> bool:
        return snapshot.has(table) and self._delivery(
            snapshot, table
        ) == _load_extract_snapshot(snapshot, table)

    def _delivery(self, snapshot: Snapshot, table: str) -> ExtractSnapshot | None:
        """Return the current extract snapshot of the supplied (or else saved) source, or None if it has no files.

        If the files were deleted but the stored side no longer depends on them, the saved snapshot remains valid.
        """
        saved = _load_extract_snapshot(snapshot, table)
        source = self._sources.get(table) or (saved and saved.extract)
        if source and table not in self._deliveries:
            if isinstance(source, RemoteTable):
                if not source.exists(snapshot.spark):
                    return None
                source = Extract(*snapshot.stage(source.read(snapshot.spark)).paths)
            folder = Folder(snapshot.spark, source.path)
            stored_files = snapshot.files(table)
            if signature := folder.signature():
                self._deliveries.setdefault(
                    table, ExtractSnapshot(source, source.delivery_id or signature)
                )
            elif (
                stored_files
                and folder.uri not in stored_files.paths
                and saved
                and saved.extract == source
            ):
                self._deliveries.setdefault(table, saved)
        return self._deliveries.get(table)


def _outbox_name(name: str, side: Side) -> str:
    """Return the name of a side's transaction-scoped outbox. A note with this name holds a remote table's key."""
    return f"outbox/{side_table_name(name, side)}"


def _replaced_keys_table_name(name: str, side: Side) -> str:
    """Return the name of the transaction-scoped table of keys that the outbox replaces in a catalog table."""
    return f"replaced/{side_table_name(name, side)}"


def _queue_for_database(
    txn: Transaction, pair: Twin, side: Side, paths: tuple[str, ...] = ()
) -> None:
    synced_schema = StructType(
        [pair.fields(side)[name.upper()] for name in pair.synced]
    )
    txn.add(_outbox_name(pair.name, side), TableFiles(synced_schema, paths))
    txn.set_note(_outbox_name(pair.name, side), synced_schema.names[: len(pair.key)])


def _append_to_outbox(
    txn: Transaction,
    name: str,
    side: Side,
    rows: DataFrame,
    replaced_keys: DataFrame | None,
) -> TableFiles:
    if replaced_keys is not None:
        txn.append(_replaced_keys_table_name(name, side), replaced_keys)
    return txn.append(_outbox_name(name, side), rows)


def _load_extract_snapshot(snapshot: Snapshot, table: str) -> ExtractSnapshot | None:
    metadata = snapshot.note(f"delivery/{table}")
    return metadata and ExtractSnapshot(
        Extract(**metadata["extract"]), metadata["signature"]
    )


def _save_extract_snapshot(
    txn: Transaction, table: str, extract_snapshot: ExtractSnapshot | None
) -> None:
    txn.set_note(f"delivery/{table}", extract_snapshot and asdict(extract_snapshot))


def _ingest_extract(
    snapshot: Snapshot, extract: Extract, rows: DataFrame
) -> TableFiles:
    """Reference plain Parquet files in place. Other formats and partitioned directories are copied once."""
    if replace(extract, delivery_id=None) == Extract(extract.path):
        folder = Folder(snapshot.spark, extract.path)
        if folder.last_name("*=*") is None:
            return TableFiles(rows.schema, (folder.uri,))
    return snapshot.stage(rows)
