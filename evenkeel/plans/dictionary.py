"""Query the data dictionaries for each table's presence, key, columns and foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)

from evenkeel.codes import IssueType, Side
from evenkeel.functions.columns import column
from evenkeel.functions.names import split_names
from evenkeel.joins import lookup_join
from evenkeel.model import AUTO_DISCOVERY, TableConfig
from evenkeel.plans.configuration import as_columns, is_active

# Data dictionary values: table kinds that store user data, types that cannot be compared, and large object types.
ORDINARY_KINDS = ("HEAP", "IOT")
UNSUPPORTED_TYPES = ("LONG", "LONG RAW", "BFILE", "XMLTYPE")
LOB_TYPES = ("CLOB", "NCLOB", "BLOB")


def filter_side(dictionary_df: DataFrame, side: Side) -> DataFrame:
    return dictionary_df.filter(col("side") == side)


def join_dictionary_sides(
    dictionary_df: DataFrame, *column_names: str, how: str = "inner"
) -> DataFrame:
    """Return one row per table, with each side's named columns as `<name>_a` and `<name>_b`."""
    a_df, b_df = (
        filter_side(dictionary_df, side).select(
            "table_name", *(col(n).alias(f"{n}_{side.lower()}") for n in column_names)
        )
        for side in Side
    )
    return a_df.join(b_df, "table_name", how)


def get_foreign_key_links(dictionary_df: DataFrame) -> DataFrame:
    """Return `child`, `parent` and `is_deferrable` for side A's enabled foreign keys, which set every run's order."""
    foreign_keys_df = (
        filter_side(dictionary_df, Side.A)
        .select("table_name", inline("fk_defs"))
        .filter("is_enabled")
    )
    return foreign_keys_df.selectExpr(
        "table_name AS child", "parent_table AS parent", "is_deferrable"
    )


def declared_key(key_defs_col: str) -> Column:
    """Return the enabled primary key, falling back to the first enabled unique key by name, then to null."""
    enabled_keys = F.filter(key_defs_col, lambda key: key["is_enabled"])
    sort_fields = ("key_type", "key_name", "column_names")
    return array_min(
        transform(
            enabled_keys,
            lambda key: struct(*(key[name].alias(name) for name in sort_fields)),
        )
    )


def matching_key(key_def: Column) -> Column:
    """Return the join key: the declared key's columns, falling back to the configured ones, then to null."""
    return coalesce(
        key_def["column_names"], when(size("key_columns") > 0, col("key_columns"))
    )


def is_unsupported(definition: Column) -> Column:
    return definition["type_owner"].isNotNull() | definition["data_type"].isin(
        *UNSUPPORTED_TYPES
    )


def join_members_by_name(
    tables_df: DataFrame, array_prefix: str, name_field: str, *passthrough_cols: str
) -> DataFrame:
    """Full outer join the arrays `<array_prefix>_a` and `<array_prefix>_b` on `name_field`.

    Return one row per table and name, with structs `A` and `B`, which are null where the name is missing.
    """
    maps_by_name = [
        map_from_arrays(f"{array_prefix}_{side}.{name_field}", f"{array_prefix}_{side}")
        for side in "ab"
    ]
    pairs = map_zip_with(
        *maps_by_name,
        lambda key, a, b: struct(
            key.alias(name_field), a.alias(Side.A), b.alias(Side.B)
        ),
    )
    return tables_df.select(*passthrough_cols, inline(map_values(pairs)))


def effective_keys(dictionary_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Return the join key and its source for each table on side A."""
    declared_keys_df = filter_side(dictionary_df, Side.A).select(
        "table_name", declared_key("key_defs").alias("declared")
    )
    tables_df = declared_keys_df.join(
        config_df.select("table_name", "key_columns"), "table_name", "left"
    )
    join_key = matching_key(col("declared"))
    key_source = (
        when(col("declared.key_type") == "P", "PRIMARY")
        .when(col("declared.key_type") == "U", "UNIQUE")
        .when(join_key.isNotNull(), "CONFIGURED")
        .otherwise("NONE")
    )
    return tables_df.select(
        "table_name",
        key_source.alias("key_source"),
        "declared.key_name",
        array_join(join_key, ",").alias("key_list"),
    )


def classify_columns(dictionary_df: DataFrame, config_df: DataFrame) -> DataFrame:
    """Classify each column of the active shared tables by whether it is part of the join key, synced or skipped."""
    tables_df = join_dictionary_sides(dictionary_df, "column_defs", "key_defs").join(
        config_df.filter(is_active()), "table_name"
    )
    tables_df = tables_df.withColumn("key", matching_key(declared_key("key_defs_a")))
    column_name = col("column_name")
    treatment = (
        when(isnull(Side.A) | isnull(Side.B), "ONE_SIDED")
        .when(is_unsupported(column(Side.A)), "UNSUPPORTED")
        .when(array_contains("key", column_name), "KEY")
        .when(array_contains("excluded_columns", column_name), "EXCLUDED")
        .when(column(Side.A, "data_type").isin(*LOB_TYPES), "LARGE_VALUE")
        .otherwise("VALUE")
    )
    pairs_df = join_members_by_name(
        tables_df, "column_defs", "column_name", "table_name", "key", "excluded_columns"
    )
    return pairs_df.select("table_name", column_name, treatment.alias("treatment"))


def find_foreign_key_drift(dictionary_df: DataFrame) -> DataFrame:
    """Return the foreign keys that differ between sides, for tables that exist on both."""

    def field_differs(field: str) -> Column:
        return column(Side.A, field) != column(Side.B, field)

    drift = (
        when(isnull(Side.B), "ONLY_A")
        .when(isnull(Side.A), "ONLY_B")
        .when(
            field_differs("parent_table") | field_differs("column_names"),
            "OTHER_TARGET",
        )
        .when(field_differs("is_enabled"), "ENABLED_DIFFERS")
        .when(field_differs("is_deferrable"), "DEFERRABLE_DIFFERS")
    )
    pairs_df = join_members_by_name(
        join_dictionary_sides(dictionary_df, "fk_defs"),
        "fk_defs",
        "fk_name",
        "table_name",
    )
    parent_cols = [
        column(side, "parent_table").alias(f"parent_{side.lower()}") for side in Side
    ]
    return pairs_df.select(
        "table_name", "fk_name", drift.alias("drift"), *parent_cols
    ).filter("drift IS NOT NULL")


def build_default_configuration(dictionary_df: DataFrame) -> DataFrame:
    """Build a default configuration row for every ordinary table that exists on both sides."""
    shared_tables_df = join_dictionary_sides(
        dictionary_df.filter(col("table_kind").isin(*ORDINARY_KINDS))
    )
    return shared_tables_df.withColumns(
        as_columns(TableConfig(updated_by=AUTO_DISCOVERY))
    )


def parse_requested_tables(runs_df: DataFrame) -> DataFrame:
    """Return `run_id`, `table_name` and `first_position` for each distinct name in a run's `requested_tables`."""
    parsed_df = runs_df.select(
        "run_id", split_names(col("requested_tables")).alias("names")
    )
    exploded_df = parsed_df.select(
        "run_id", "names", explode(array_distinct("names")).alias("table_name")
    )
    position = array_position("names", col("table_name")).cast("int")
    return exploded_df.select("run_id", "table_name", position.alias("first_position"))


def with_presence(tables_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add a `presence` status showing which sides contain each `table_name`, and each side's row count."""
    sides_df = join_dictionary_sides(dictionary_df, "side", "num_rows", how="full")
    exists_in_a = isnotnull("side_a")
    exists_in_b = isnotnull("side_b")
    presence = (
        when(exists_in_a & exists_in_b, "SYNCABLE")
        .when(exists_in_b, IssueType.MISSING_IN_A)
        .when(exists_in_a, IssueType.MISSING_IN_B)
        .otherwise("MISSING_IN_BOTH")
    )
    joined_df = lookup_join(tables_df, sides_df, ["table_name"], "left")
    return joined_df.select(
        *tables_df.columns, presence.alias("presence"), "num_rows_a", "num_rows_b"
    )
