"""Column profiling. Each function aggregates all columns in one scan and returns a row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

from evenkeel.codes import Side
from evenkeel.frames import aggregate_to_rows
from evenkeel.functions.columns import column, literal_columns
from evenkeel.functions.limits import violates_limit
from evenkeel.model import Limit
from evenkeel.operators.compare import differs, join_sides, hash_large_columns
from evenkeel.twin import Twin

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8 percent and use 16 KB per column.
_SKETCH_PRECISION = 14


def profile_columns(df: DataFrame, number_type: str = "decimal(38,3)") -> DataFrame:
    """Compute null count, maximum byte length, numeric range and maximum scale used, as applicable to each type."""

    def build_profile(field: StructField) -> Column:
        value, null = column(field.name), lit(None)
        has_length = isinstance(field.dataType, (StringType, BinaryType))
        is_exact_numeric = isinstance(field.dataType, (IntegralType, DecimalType))
        return _build_metrics_struct(
            field.name,
            row_count=count("*"),
            null_count=count_if(value.isNull()),
            max_bytes=(F.max(octet_length(value)) if has_length else null).cast("long"),
            min_number=(F.min(value) if is_exact_numeric else null).cast(number_type),
            max_number=(F.max(value) if is_exact_numeric else null).cast(number_type),
            max_scale=(
                F.max(_required_scale(value, field.dataType))
                if is_exact_numeric
                else null
            ).cast("int"),
        )

    return aggregate_to_rows(df, map(build_profile, df.schema))


def _required_scale(value: Column, data_type: DataType) -> Column:
    scale_expr = when(value.isNull(), None)
    declared_scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    for scale in range(declared_scale):
        scale_expr = scale_expr.when(value == floor(value, scale), scale)
    return scale_expr.otherwise(declared_scale)


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts, and approximate distinct counts from a mergeable HyperLogLog sketch."""

    def build_statistics(name: str) -> Column:
        value = column(name)
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_PRECISION
        )
        distinct_count = hll_sketch_estimate(sketch)
        return _build_metrics_struct(
            name,
            num_rows=count("*"),
            num_nulls=count_if(value.isNull()),
            num_distinct=distinct_count,
        )

    return aggregate_to_rows(df, map(build_statistics, df.columns))


def count_limit_violations(df: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    """Count the rows that each limit would reject or alter, as `lost_rows`."""
    column_types = {field.name.upper(): field.dataType for field in df.schema}

    def build_violation_metrics(limit: Limit) -> Column:
        violation_count = count_if(
            violates_limit(limit, column_types.get(limit.column.upper()))
        )
        return _build_metrics_struct(
            limit.column,
            limit=lit(str(limit)),
            row_count=count("*"),
            lost_rows=violation_count,
        )

    return aggregate_to_rows(df, map(build_violation_metrics, limits))


def compute_column_drift(twin: Twin) -> DataFrame:
    """Count how often each compared column differs in matched rows, and how often it is the only mismatch."""
    matched_df = join_sides(hash_large_columns(twin), "inner")
    flags_df = matched_df.select(
        array(*(differs(name) for name in twin.values)).alias("differs"),
        array(
            *(
                column(Side.A, n).isNull() != column(Side.B, n).isNull()
                for n in twin.values
            )
        ).alias("one_null"),
    ).withColumn("single_cause", size(array_remove("differs", False)) == 1)

    def build_drift_metrics(position: int, name: str) -> Column:
        is_mismatch = col("differs")[position]
        return _build_metrics_struct(
            name,
            matched_rows=count("*"),
            differing_rows=count_if(is_mismatch),
            null_on_one_side=count_if(col("one_null")[position]),
            sole_cause_rows=count_if(is_mismatch & col("single_cause")),
        )

    return aggregate_to_rows(
        flags_df,
        (
            build_drift_metrics(position, name)
            for position, name in enumerate(twin.values)
        ),
    )


def _build_metrics_struct(column_name: str, **aggregates: Column) -> Column:
    metric_cols = (value.alias(name) for name, value in aggregates.items())
    return struct(*literal_columns(column_name=column_name.upper()), *metric_cols)
