"""Spark catalog tables as a sync side, and table discovery in catalog schemas and folders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evenkeel.errors import NotFound
from evenkeel.model import TableSpec, parse_names, table_name
from evenkeel.session import run_in_parallel
from evenkeel.sources.extracts import Extract
from evenkeel.sources.folders import Folder

# The primary key is stored as a comma-separated list in a table property or a hidden file in the table's folder.
KEY_PROPERTY = "primary_key"
KEY_FILE = "_primary_key"


@dataclass(frozen=True)
class CatalogTable:
    """A table that is read through the catalog, to take advantage of bucketing, and updated in place."""

    name: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table so that writes from other applications are visible."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def write(self, rows: DataFrame, overwrite: bool) -> None:
        """Append to or overwrite the table, creating it if missing. `rows` must match the table's columns."""
        if self.exists(rows.sparkSession):
            rows.write.option("partitionOverwriteMode", "static").insertInto(
                self.name, overwrite
            )
        else:
            rows.write.saveAsTable(self.name)


@dataclass(frozen=True)
class CatalogSchema:
    """A side consisting of all tables in a catalog schema, excluding views."""

    name: str

    def tables(self, spark: SparkSession) -> dict[str, CatalogTable]:
        if not spark.catalog.databaseExists(self.name):
            raise NotFound(f"the catalog has no schema {self.name}")
        physical_tables = [
            table
            for table in spark.catalog.listTables(self.name)
            if table.tableType not in ("VIEW", "TEMPORARY")
        ]
        return {
            table_name(table.name): self.place_for(table.name)
            for table in physical_tables
        }

    def place_for(self, name: str) -> CatalogTable:
        return CatalogTable(f"{self.name}.`{name.replace('`', '``')}`")

    def recorded_key(self, spark: SparkSession, table: CatalogTable) -> tuple[str, ...]:
        return parse_names(
            dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()).get(
                KEY_PROPERTY, ""
            )
        )


@dataclass(frozen=True)
class TableFolder:
    """A side consisting of all Parquet extracts in a folder, each named `name` or `name.parquet`."""

    path: str

    def tables(self, spark: SparkSession) -> dict[str, Extract]:
        visible_entries = [
            entry
            for entry in Folder(spark, self.path).names()
            if not entry.startswith(("_", "."))
        ]
        stems = {entry: entry.removesuffix(".parquet") for entry in visible_entries}
        return {
            table_name(stem): self.place_for(entry)
            for entry, stem in stems.items()
            if "." not in stem
        }

    def place_for(self, name: str) -> Extract:
        return Extract(f"{self.path}/{name}")

    def recorded_key(self, spark: SparkSession, table: Extract) -> tuple[str, ...]:
        folder = Folder(spark, table.path)
        return parse_names(
            folder.read_text(KEY_FILE) if folder.last_name(KEY_FILE) else ""
        )


TableGroup = CatalogSchema | TableFolder


def discover(
    spark: SparkSession, side_a: TableGroup, side_b: TableGroup
) -> tuple[list[TableSpec], dict, dict]:
    """Return specs with the declared keys of tables on either side, plus their actual or expected locations on A and B."""
    tables_by_group = {group: group.tables(spark) for group in (side_a, side_b)}
    names = sorted(tables_by_group[side_a] | tables_by_group[side_b])

    def build_spec(name: str) -> TableSpec:
        key_a, key_b = (
            (
                group.recorded_key(spark, tables_by_group[group][name])
                if name in tables_by_group[group]
                else ()
            )
            for group in (side_a, side_b)
        )
        return TableSpec(name, key_a, key_b=key_b)

    def resolve_sources(group: TableGroup) -> dict[str, CatalogTable | Extract]:
        return {
            name: tables_by_group[group].get(name) or group.place_for(name.lower())
            for name in names
        }

    return (
        run_in_parallel(spark, [partial(build_spec, name) for name in names]),
        resolve_sources(side_a),
        resolve_sources(side_b),
    )
