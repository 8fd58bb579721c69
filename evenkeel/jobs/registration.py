"""Populate the sync configuration. Registering tables from the data dictionaries never overwrites existing settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from evenkeel.codes import Severity, Side
from evenkeel.frames import as_struct
from evenkeel.history.trail import SYNC_CONFIG
from evenkeel.jobs.checks import CheckResult, store_check
from evenkeel.model import BACKFILL_CONFIG, TableConfig
from evenkeel.plans.configuration import as_record, with_registered_tables
from evenkeel.plans.dictionary import build_default_configuration, filter_side
from evenkeel.plans.gaps import compute_gap_details
from evenkeel.plans.lineage import build_enrolled_configuration, find_ancestor_issues
from evenkeel.sources.scratch import materialize
from evenkeel.sources.warehouse import Transaction, TableFiles, Warehouse


def store_settings(txn: Transaction, configs: Mapping[str, TableConfig]) -> None:
    """Upsert the configuration for the given tables."""
    if not configs:
        return
    records = [
        {"table_name": name, **as_record(config)} for name, config in configs.items()
    ]
    if txn.has(SYNC_CONFIG.name):
        SYNC_CONFIG.replace(
            txn, SYNC_CONFIG.read(txn).filter(~col("table_name").isin(list(configs)))
        )
    SYNC_CONFIG.append(txn, records)


def register_discovered(warehouse: Warehouse, dictionary: DataFrame) -> DataFrame:
    """Add the default configuration for unconfigured regular tables present on both sides; return the new rows."""
    with warehouse.draft() as txn:
        new_configs = build_default_configuration(dictionary).join(
            SYNC_CONFIG.read(txn), "table_name", "left_anti"
        )
        return SYNC_CONFIG.append(txn, new_configs).read(warehouse.spark)


def register_parents(warehouse: Warehouse, dictionary: DataFrame) -> CheckResult:
    """Register the unconfigured ancestors of enabled tables and warn about inactive parents.

    In the returned warnings, `detail_a` is the sync direction assigned to a newly registered table.
    """
    with warehouse.draft() as txn:
        ancestor_issues = materialize(
            find_ancestor_issues(dictionary, SYNC_CONFIG.read(txn))
        )
        SYNC_CONFIG.append(txn, build_enrolled_configuration(ancestor_issues))
        warnings = ancestor_issues.withColumns(
            {"severity": lit(Severity.WARNING), "detail_a": col("sync_direction")}
        )
        return store_check(txn, warnings)


def register_gaps(
    warehouse: Warehouse, dictionary: DataFrame, profile: TableConfig = BACKFILL_CONFIG
) -> DataFrame:
    """Register the tables whose row counts differ; return the full configuration with each row's `outcome`."""
    gaps = compute_gap_details(dictionary).filter("gap_flag = 'DIFF'")
    tables = filter_side(dictionary, Side.A).selectExpr(
        "table_name", "column_defs.column_name AS column_names"
    )
    with warehouse.draft() as txn:
        merged_configs = with_registered_tables(
            SYNC_CONFIG.read(txn), tables.join(gaps, "table_name", "left_semi"), profile
        )
        staged_files = txn.stage(merged_configs)
        txn.put(
            SYNC_CONFIG.name,
            TableFiles(as_struct(SYNC_CONFIG.schema), staged_files.paths),
        )
    return staged_files.read(warehouse.spark)
