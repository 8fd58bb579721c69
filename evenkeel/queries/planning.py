"""Validation and planning queries that read only the data dictionaries and the sync configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.codes import RunType, Side
from evenkeel.history.trail import SYNC_CONFIG
from evenkeel.jobs import checks, registration
from evenkeel.plans import clusters, dictionary, lineage, structure
from evenkeel.plans.configuration import is_active
from evenkeel.queries import shop
from evenkeel.sources.warehouse import Warehouse

# Maximum number of foreign key levels to traverse upwards from a requested table.
_MAX_ANCESTOR_DEPTH = 50


def check_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of enabled tables before a run and store each issue with its severity."""
    check = checks.check_structure(
        Warehouse.temporary(spark), *_read_metadata(spark, data_dir)
    )
    return check.issues.select("table_name", "column_name", "issue_type", "severity")


def blocking_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocking issues by type for each active table that a run would exclude."""
    tables_df, config_df = _read_metadata(spark, data_dir)
    return structure.blocking_summary(
        structure.find_structural_issues(tables_df, config_df.filter(is_active()))
    )


def effective_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's effective join key and the source of that key."""
    return dictionary.effective_keys(*_read_metadata(spark, data_dir))


def synced_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of the active tables as key, synced or excluded, with the reason."""
    return dictionary.classify_columns(*_read_metadata(spark, data_dir))


def fk_graph_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that differ between sides. Only side A's determine the write order."""
    return dictionary.find_foreign_key_drift(shop.read(spark, data_dir, "dict_tables"))


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a new default configuration for every regular table that exists on both sides."""
    config_df = registration.register_discovered(
        Warehouse.temporary(spark), shop.read(spark, data_dir, "dict_tables")
    )
    return config_df.drop("excluded_columns", "key_columns")


def requested_table_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table lists requested in past runs and report which sides each table exists on."""
    runs_df, tables_df = shop.read_all(spark, data_dir, "run_header", "dict_tables")
    return dictionary.with_presence(
        dictionary.parse_requested_tables(runs_df), tables_df
    )


def fk_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each requested table list to include all ancestor tables that must be synced with it."""
    runs_df, tables_df = shop.read_all(spark, data_dir, "run_header", "dict_tables")
    requests_df = dictionary.parse_requested_tables(
        runs_df.filter(col("run_type") == RunType.SYNC_TABLES)
    )
    return lineage.find_required_tables(requests_df, tables_df, _MAX_ANCESTOR_DEPTH)


def enrol_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the unconfigured ancestors of enabled tables and warn about inactive parents."""
    warehouse = shop.create_seeded_warehouse(spark, data_dir, SYNC_CONFIG)
    check = registration.register_parents(
        warehouse, shop.read(spark, data_dir, "dict_tables")
    )
    return check.issues.selectExpr(
        "table_name", "issue_type", "detail_a AS sync_direction"
    )


def fk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the active tables into clusters that are published together, ranked by mean priority."""
    tables_df, config_df = _read_metadata(spark, data_dir)
    return clusters.rank_clusters(tables_df, config_df.filter(is_active()))


def fk_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topological load level of each side A table, parents before children."""
    tables_df = shop.read(spark, data_dir, "dict_tables")
    return clusters.compute_load_order(
        tables_df, dictionary.filter_side(tables_df, Side.A)
    )


def fk_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables in or downstream of foreign key cycles, and how their clusters can be written."""
    return checks.check_cycles(
        Warehouse.temporary(spark), shop.read(spark, data_dir, "dict_tables")
    )


def plan_whole_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full run: add ancestor tables, exclude blocked tables and determine the write order."""
    return clusters.build_run_plan(*_read_metadata(spark, data_dir))


def register_gap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add tables with a row count gap to the configuration, excluding their audit columns."""
    warehouse = shop.create_seeded_warehouse(spark, data_dir, SYNC_CONFIG)
    merged_df = registration.register_gaps(
        warehouse, shop.read(spark, data_dir, "dict_tables")
    )
    return merged_df.drop("key_columns", "updated_by")


def _read_metadata(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return shop.read_all(spark, data_dir, "dict_tables", "sync_config")
