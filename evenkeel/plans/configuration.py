"""The configuration DataFrame, and its conversion to and from `TableConfig`."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    isnull,
    lit,
    sort_array,
    when,
)

from evenkeel.codes import Direction
from evenkeel.model import Policy, TableConfig


def is_enabled() -> Column:
    return col("enabled") == "Y"


def is_active() -> Column:
    return is_enabled() & (col("sync_direction") != Direction.DISABLED)


def as_record(config: TableConfig) -> dict[str, object]:
    return {
        "enabled": "Y" if config.enabled else "N",
        "sync_direction": config.policy.direction,
        "sync_mode": config.policy.mode,
        "conflict_strategy": config.policy.strategy,
        "priority": config.priority,
        "excluded_columns": list(config.excluded_columns),
        "key_columns": list(config.key_columns),
        "updated_by": config.updated_by,
    }


def as_columns(config: TableConfig) -> dict[str, Column]:
    return {
        name: (
            lit(value).cast("array<string>") if isinstance(value, list) else lit(value)
        )
        for name, value in as_record(config).items()
    }


def get_table_configs(
    config_df: DataFrame, table_names: Collection[str]
) -> dict[str, TableConfig]:
    """Return the `TableConfig` of each named table, omitting tables that are not configured."""
    rows = config_df.filter(col("table_name").isin(list(table_names))).collect()
    return {row.table_name: _config_from_row(row) for row in rows}


def _config_from_row(row: Row) -> TableConfig:
    policy = Policy(row.sync_direction, row.sync_mode, row.conflict_strategy)
    return TableConfig(
        policy,
        row.enabled == "Y",
        row.priority,
        row.excluded_columns,
        row.key_columns,
        row.updated_by,
    )


def with_registered_tables(
    config_df: DataFrame, tables_df: DataFrame, default_config: TableConfig
) -> DataFrame:
    """Return the configuration after registering `tables_df(table_name, column_names)`, with each row's `outcome`.

    A new table is ADDED with `default_config`. A configured table is KEPT with its settings, even if inactive. Both
    also get the excluded columns from `default_config` that exist in the table. All other rows are UNTOUCHED.
    """
    defaults = as_columns(default_config)
    new_exclusions = array_intersect(defaults.pop("excluded_columns"), "column_names")
    merged_df = config_df.join(
        tables_df.select("table_name", new_exclusions.alias("gained")),
        "table_name",
        "full",
    )
    exclusion_arrays = [
        coalesce(name, array().cast("array<string>"))
        for name in ("excluded_columns", "gained")
    ]
    outcome = (
        when(isnull("gained"), "UNTOUCHED")
        .when(isnull("enabled"), "ADDED")
        .otherwise("KEPT")
    )
    return merged_df.select(
        "table_name",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
        sort_array(array_union(*exclusion_arrays)).alias("excluded_columns"),
        outcome.alias("outcome"),
    )
