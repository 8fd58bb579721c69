"""Table reconciliation on Spark: detect, resolve, apply and audit differences between two copies of a table."""

from evenkeel.codes import (
    Backfill,
    CycleHandling,
    Direction,
    ErrorMode,
    Mode,
    RepeatedKeys,
    Rule,
    Side,
    Status,
    Strategy,
)
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.model import ForeignKey, Limit, Policy, RunOptions, TableConfig, TableSpec
from evenkeel.session import build_session
from evenkeel.sources.catalog import CatalogSchema, CatalogTable, TableFolder
from evenkeel.sources.extracts import Extract
from evenkeel.sources.jdbc import Database, RemoteTable
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin

__all__ = [
    "Backfill",
    "CatalogSchema",
    "CatalogTable",
    "CycleHandling",
    "Database",
    "Direction",
    "ErrorMode",
    "Extract",
    "ForeignKey",
    "Limit",
    "Mode",
    "Policy",
    "Reconciler",
    "RemoteTable",
    "RepeatedKeys",
    "Rule",
    "RunOptions",
    "Side",
    "Status",
    "Strategy",
    "TableConfig",
    "TableFolder",
    "TableSpec",
    "Twin",
    "Warehouse",
    "build_session",
]
