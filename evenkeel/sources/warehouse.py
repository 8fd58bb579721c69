"""Named Parquet tables under one root folder, with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned manifest lists the folders that make up each
table, so a commit creates a single file and a failed job leaves nothing visible to readers. Updates are
merge-on-read: they write only the new rows and the replaced keys, which readers filter out of the older
folders. Files are never modified or deleted. A warehouse expects one writer process at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.errors import ConcurrentWrite, NotFound
from evenkeel.frames import conform_to_schema, from_records, union_all
from evenkeel.joins import anti_join_keys
from evenkeel.session import run_in_parallel
from evenkeel.sources.folders import Folder
from evenkeel.sources.scratch import create_scratch_folder, write_with_metrics

# Most manifests are incremental, which keeps commits cheap with thousands of tables.
_FULL_MANIFEST_INTERVAL = 100

# Each equality delete adds a join to every read, so beyond this limit they are compacted into one.
_MAX_REMOVALS = 8

# Extracts the name of the warehouse data folder from a path.
STAGED_FOLDER_PATTERN = r"/data/([0-9a-f]{32})(?:/[^/]*)?$"


@dataclass(frozen=True)
class EqualityDelete:
    """Marks rows matching `keys` as deleted in the first `reach` paths of a table."""

    keys: TableFiles
    reach: int
    null_safe: bool


@dataclass(frozen=True)
class TableFiles:
    """A table's read schema, immutable Parquet folders (oldest first) and equality deletes."""

    schema: StructType
    paths: tuple[str, ...] = ()
    removals: tuple[EqualityDelete, ...] = ()

    @property
    def all_paths(self) -> tuple[str, ...]:
        return self.paths + tuple(
            path for delete in self.removals for path in delete.keys.paths
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return from_records(spark, [], self.schema)
        if not self.removals:
            return spark.read.schema(self.schema).parquet(*self.paths)
        key_dfs = [delete.keys.read(spark) for delete in self.removals]
        segment_dfs = []
        start = 0
        for index, delete in enumerate(self.removals):
            segment_df = TableFiles(self.schema, self.paths[start : delete.reach]).read(
                spark
            )
            segment_dfs.append(
                anti_join_keys(segment_df, union_all(key_dfs[index:]), delete.null_safe)
            )
            start = delete.reach
        return union_all(
            [*segment_dfs, TableFiles(self.schema, self.paths[start:]).read(spark)]
        )

    def without(self, other: TableFiles) -> TableFiles:
        keep_mask = [path not in other.paths for path in self.paths]
        deletes = tuple(
            replace(delete, reach=sum(keep_mask[: delete.reach]))
            for delete in self.removals
        )
        return TableFiles(self.schema, tuple(compress(self.paths, keep_mask)), deletes)


class Snapshot(ABC):
    """A consistent view of named tables and notes (small JSON metadata values such as counters and options)."""

    def __init__(self, spark: SparkSession, root: str, entries: Mapping[str, object]):
        self.spark = spark
        self.root = root
        self._entries = entries

    def files(self, name: str) -> TableFiles | None:
        return self._entries.get(f"table:{name}")

    def note(self, name: str, default: object = None):
        value = self._entries.get(f"note:{name}")
        return default if value is None else value

    def notes_under(self, group: str) -> dict[str, object]:
        """Return the notes with the prefix `group/`, keyed by name without the prefix."""
        prefix = f"note:{group}/"
        entries = self._entries.items()
        return {
            name.removeprefix(prefix): value
            for name, value in entries
            if name.startswith(prefix) and value
        }

    def has(self, name: str) -> bool:
        return self.files(name) is not None

    def read(self, name: str, fallback_schema: str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame when a schema is given, or raise `NotFound`."""
        if self.has(name):
            return self.files(name).read(self.spark)
        if fallback_schema is None:
            raise NotFound(f"there is no table {name} in {self.root}")
        return from_records(self.spark, [], fallback_schema)

    def stage(self, rows: DataFrame) -> TableFiles:
        """Write rows to a new data folder without adding them to a table."""
        return self.stage_measured(rows)[0]

    def stage_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[TableFiles, dict]:
        """Stage rows and compute aggregate metrics during the write."""
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        return TableFiles(rows.schema.toNullable(), (path,)), write_with_metrics(
            rows, path, **metrics
        )

    def draft(self) -> Transaction:
        return Transaction(self)

    @abstractmethod
    def accept(self, txn: Transaction) -> None:
        """Apply a transaction's changes to this snapshot."""

    def _refuse_if_overtaken(self, txn: Transaction) -> None:
        if conflicts := [
            name
            for name in txn._changes
            if self._entries.get(name) != txn._base.get(name)
        ]:
            raise ConcurrentWrite(
                f"{', '.join(conflicts)} in {self.root} changed while a draft of it was open"
            )


class Warehouse(Snapshot):
    """The committed state of a warehouse folder when it was opened, plus later commits through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        root = Folder(spark, root).uri
        self._manifests = Folder(spark, f"{root}/manifests")
        self._lock = threading.Lock()
        latest_manifest = self._manifests.last_name("*.json")
        self._version = (
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )
        raw_entries = {}
        for version in range(
            max(1, self._version - self._version % _FULL_MANIFEST_INTERVAL),
            self._version + 1,
        ):
            raw_entries.update(
                json.loads(self._manifests.read_text(_manifest_name(version)))
            )
        entries = {
            name: _decode(name, value)
            for name, value in raw_entries.items()
            if value is not None
        }
        super().__init__(spark, root, entries)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse").uri)

    def unused_folders(self) -> list[str]:
        """List data folders that no committed table references: superseded versions and output of failed runs.

        They are safe to delete once no job is running and no reader holds an older snapshot.
        """
        data_dir = f"{self.root}/data/"
        paths = (
            path
            for entry in self._entries.values()
            if isinstance(entry, TableFiles)
            for path in entry.all_paths
        )
        referenced = {
            match[1]
            for path in paths
            if (match := re.search(STAGED_FOLDER_PATTERN, path))
        }
        return [
            data_dir + name
            for name in Folder(self.spark, data_dir).names()
            if name not in referenced
        ]

    def compact(self) -> list[str]:
        """Rewrite each table with equality deletes into one folder so reads need no join. Return the table names."""
        entries = self._entries.items()
        names = [
            name.removeprefix("table:")
            for name, entry in entries
            if isinstance(entry, TableFiles) and entry.removals
        ]
        for name in names:
            with self.draft() as txn:
                txn.replace(name, txn.read(name))
        return names

    def accept(self, txn: Transaction) -> None:
        with self._lock:
            self._refuse_if_overtaken(txn)
            entries = {
                name: value
                for name, value in (self._entries | txn._changes).items()
                if value is not None
            }
            version = self._version + 1
            manifest = json.dumps(
                txn._changes if version % _FULL_MANIFEST_INTERVAL else entries,
                default=_encode,
            )
            if not self._manifests.create_text(_manifest_name(version), manifest):
                raise ConcurrentWrite(
                    f"another writer published to {self.root}; open it again and retry"
                )
            self._entries, self._version = entries, version


class Transaction(Snapshot):
    """A set of changes that stays isolated until its `with` block exits without an exception.

    A top-level transaction then commits to the warehouse. A nested transaction merges into its parent.
    """

    def __init__(self, parent: Snapshot):
        self._parent = parent
        self._base = parent._entries
        self._changes: dict[str, object] = {}
        super().__init__(parent.spark, parent.root, ChainMap(self._changes, self._base))

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None and self._changes:
            self._parent.accept(self)

    def accept(self, txn: Transaction) -> None:
        self._refuse_if_overtaken(txn)
        self._changes.update(txn._changes)

    def set_note(self, name: str, value: object) -> None:
        self._changes[f"note:{name}"] = value

    def next_id(self, counter: str) -> int:
        self.set_note(counter, self.note(counter, 0) + 1)
        return self.note(counter)

    def put(self, name: str, files: TableFiles | None) -> None:
        """Set the table's files, which may be outside the warehouse. Pass None to drop the table."""
        self._changes[f"table:{name}"] = files

    def add(self, name: str, files: TableFiles) -> None:
        """Append staged files to the table. They must contain the table's columns."""
        current = self.files(name)
        self.put(
            name,
            replace(current, paths=current.paths + files.paths) if current else files,
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        self.put(name, self.stage(rows))

    def append(self, name: str, rows: DataFrame) -> TableFiles:
        """Append rows without rewriting existing files, and return the new files."""
        files = self.stage(
            conform_to_schema(rows, self.files(name).schema) if self.has(name) else rows
        )
        self.add(name, files)
        return files

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        replaced_keys: DataFrame,
        primary_key: bool = False,
    ) -> TableFiles:
        """Replace the rows matching `replaced_keys` with `rows`. Existing rows are read only for compaction.

        Key matching is null-safe unless `primary_key` marks the key columns as the table's primary key.
        """
        table = self.files(name)
        writes = [
            partial(self.stage, conform_to_schema(rows, table.schema)),
            partial(self.stage, replaced_keys),
        ]
        data_files, key_files = run_in_parallel(self.spark, writes)
        # A table's equality deletes are read together, so changing the key requires a full rewrite first.
        if any(
            prior.keys.schema != key_files.schema or prior.null_safe == primary_key
            for prior in table.removals
        ):
            table = self.stage(table.read(self.spark))
        elif len(table.removals) >= _MAX_REMOVALS:
            table = self._folded(table)
        delete = EqualityDelete(key_files, len(table.paths), not primary_key)
        self.put(
            name,
            TableFiles(
                table.schema, table.paths + data_files.paths, (*table.removals, delete)
            ),
        )
        return data_files

    def _folded(self, table: TableFiles) -> TableFiles:
        """Compact the equality deletes into one, rewriting only the data written since the first delete."""
        first_delete = table.removals[0]
        base_files = TableFiles(table.schema, table.paths[: first_delete.reach])
        data_files = self.stage(table.without(base_files).read(self.spark))
        key_files = self.stage(
            union_all(
                delete.keys.read(self.spark) for delete in table.removals
            ).distinct()
        )
        return TableFiles(
            table.schema,
            base_files.paths + data_files.paths,
            (replace(first_delete, keys=key_files),),
        )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _encode(part: TableFiles | EqualityDelete | StructType) -> dict:
    return part.jsonValue() if isinstance(part, StructType) else vars(part)


def _decode(name: str, value):
    return _decode_files(value) if name.startswith("table:") else value


def _decode_files(entry: dict) -> TableFiles:
    deletes = (
        EqualityDelete(**{**item, "keys": _decode_files(item["keys"])})
        for item in entry.get("removals", ())
    )
    return TableFiles(
        StructType.fromJson(entry["schema"]), tuple(entry["paths"]), tuple(deletes)
    )
