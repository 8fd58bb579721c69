"""DataFrame utilities shared by all layers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.columns import column


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts, using Arrow to avoid Python workers. Missing fields are null."""
    struct_type = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by name; missing columns are null. A balanced tree keeps analysis fast for thousands of DataFrames."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match `schema`, filling missing columns with null and dropping extra ones."""
    existing_columns = {name.upper() for name in df.columns}
    return df.select(
        *(
            (column(f.name) if f.name.upper() in existing_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in as_struct(schema).toNullable()
        )
    )


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate same-schema structs of aggregates in one pass and return one row per struct, even for empty input."""
    return df.agg(array(*agg_structs).alias("structs")).select(inline("structs"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_columns = {col_name.lower() for col_name in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name
