"""Derive table specs from the data dictionaries, so they do not have to be declared manually."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from evenkeel.codes import Rule
from evenkeel.model import ForeignKey, Limit, TableSpec
from evenkeel.plans.dictionary import LOB_TYPES, join_dictionary_sides, declared_key

# Data types whose declared length is a limit in bytes.
SIZED_TYPES = ("VARCHAR2", "CHAR", "RAW")


def build_table_specs(
    dictionary: DataFrame, table_names: Collection[str]
) -> list[TableSpec]:
    """Build specs for the named tables that exist on side A, using A's key, foreign keys and LOB columns, and each side's limits."""
    selected_df = dictionary.filter(col("table_name").isin(list(table_names)))
    keyed_df = selected_df.withColumn("key", declared_key("key_defs")["column_names"])
    return [
        _build_spec(table)
        for table in join_dictionary_sides(
            keyed_df, "key", "fk_defs", "column_defs", how="left"
        ).collect()
    ]


def _build_spec(table: Row) -> TableSpec:
    enabled_fks = [fk for fk in table.fk_defs_a if fk.is_enabled]
    return TableSpec(
        table.table_name,
        key=table.key_a or (),
        foreign_keys=[
            ForeignKey(fk.column_names, fk.parent_table, fk.is_deferrable)
            for fk in enabled_fks
        ],
        large_columns=[
            column.column_name
            for column in table.column_defs_a
            if column.data_type in LOB_TYPES
        ],
        limits_a=_derive_limits(table.column_defs_a),
        limits_b=_derive_limits(table.column_defs_b or ()),
    )


def _derive_limits(column_defs: Sequence[Row]) -> Iterator[Limit]:
    for column in column_defs:
        precision = column.data_precision
        scale = column.data_scale or 0
        if not column.is_nullable:
            yield Limit(column.column_name, Rule.NOT_NULL)
        if column.data_type in SIZED_TYPES:
            yield Limit(column.column_name, Rule.MAX_BYTES, column.data_length)
        if column.data_type == "NUMBER" and precision and 0 <= scale <= precision:
            yield Limit(
                column.column_name, Rule.FITS_TYPE, f"decimal({precision},{scale})"
            )
