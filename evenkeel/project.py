"""Load TOML project files that define the warehouse, the tables and the source for each side."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from evenkeel.errors import InvalidParameter
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.sides import Source
from evenkeel.model import ForeignKey, Limit, TableSpec, parse_names, table_name
from evenkeel.plans.specs import build_table_specs
from evenkeel.sources.catalog import (
    CatalogSchema,
    CatalogTable,
    TableFolder,
    TableGroup,
    discover,
)
from evenkeel.sources.extracts import Extract
from evenkeel.sources.jdbc import Database, RemoteTable
from evenkeel.sources.warehouse import Warehouse

_SIDES = ("side_a", "side_b")
_NESTED_FIELD_TYPES = {"foreign_keys": ForeignKey, "limits_a": Limit, "limits_b": Limit}


def open_project(spark: SparkSession, path: str) -> Reconciler:
    try:
        project = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        warehouse_root = project["warehouse"]
        tables = project.get("tables", {})
        databases = {
            name: _parse_database(**fields)
            for name, fields in project.get("databases", {}).items()
        }
        table_groups = [
            _parse_table_group(project[side]) for side in _SIDES if side in project
        ]
        discovered_specs, *side_sources = (
            discover(spark, *table_groups) if table_groups else ([], {}, {})
        )
        specs = {spec.name: spec for spec in discovered_specs}
        dictionary = (
            spark.read.parquet(project["dictionary"])
            if "dictionary" in project
            else None
        )
        if dictionary is not None:
            specs |= {
                spec.name: spec
                for spec in build_table_specs(
                    dictionary, parse_names([*specs, *tables])
                )
            }
        for name, fields in zip(map(table_name, tables), tables.values()):
            specs[name] = _parse_spec(specs.get(name, TableSpec(name)), fields)
            for side, sources in zip(_SIDES, side_sources):
                if side in fields:
                    sources[name] = _parse_source(fields[side], databases)
    except (OSError, tomllib.TOMLDecodeError, KeyError, TypeError) as error:
        raise InvalidParameter(
            f"cannot use the project file {path}: {error!r}"
        ) from error
    return Reconciler(
        Warehouse(spark, warehouse_root), specs.values(), *side_sources, dictionary
    )


def _parse_database(
    url: str, properties: Mapping[str, str] | None = None, **settings
) -> Database:
    """Build a `Database`, expanding `$NAME` environment variables so passwords stay out of the project file."""
    expanded_properties = {
        name: os.path.expandvars(value) for name, value in (properties or {}).items()
    }
    return Database(os.path.expandvars(url), expanded_properties, **settings)


def _parse_table_group(group: str | Mapping) -> TableGroup:
    return (
        TableFolder(group) if isinstance(group, str) else CatalogSchema(group["schema"])
    )


def _parse_spec(base_spec: TableSpec, fields: Mapping) -> TableSpec:
    """Apply project file overrides to a spec derived from the data dictionary or source discovery."""
    overrides = {field: value for field, value in fields.items() if field not in _SIDES}
    for field in overrides.keys() & _NESTED_FIELD_TYPES.keys():
        overrides[field] = [
            _NESTED_FIELD_TYPES[field](**entry) for entry in overrides[field]
        ]
    return replace(base_spec, **overrides)


def _parse_source(source: str | Mapping, databases: Mapping[str, Database]) -> Source:
    if isinstance(source, str):
        return source
    if "database" in source:
        return RemoteTable(**{**source, "database": databases[source["database"]]})
    return CatalogTable(source["table"]) if "table" in source else Extract(**source)
