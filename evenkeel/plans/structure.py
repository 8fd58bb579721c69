"""Detect schema differences between the two data dictionaries and classify them as warnings or blocking issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    isnull,
    lit,
    when,
)

from evenkeel.codes import IssueType, Severity, Side
from evenkeel.frames import union_all
from evenkeel.functions.columns import column, columns
from evenkeel.joins import with_shuffle_hint
from evenkeel.operators.compare import differs
from evenkeel.plans.dictionary import (
    join_dictionary_sides,
    declared_key,
    is_unsupported,
    matching_key,
    join_members_by_name,
)


def find_structural_issues(dictionary: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return schema issues for `selected_df(table_name, key_columns)`: at most one per table and one per column.

    Column checks are skipped for tables that are missing on either side or have no key.
    """
    keyed_df = dictionary.withColumn("declared", declared_key("key_defs"))
    joined_df = join_dictionary_sides(
        with_shuffle_hint(keyed_df), "side", "column_defs", "declared", how="full"
    )
    tables_df = selected_df.select("table_name", "key_columns").join(
        with_shuffle_hint(joined_df), "table_name", "left"
    )
    tables_df = tables_df.withColumn("key", matching_key(col("declared_a")))
    needs_column_check = (col("column_defs_a") != col("column_defs_b")) | exists(
        "column_defs_a", is_unsupported
    )
    comparable_df = tables_df.filter(
        "side_a IS NOT NULL AND side_b IS NOT NULL AND key IS NOT NULL"
    ).filter(needs_column_check)
    return union_all(
        [_find_column_issues(comparable_df), _find_table_issues(tables_df)]
    ).filter("issue_type IS NOT NULL")


def blocking_summary(issues_df: DataFrame) -> DataFrame:
    """Count blocking issues by table and issue type."""
    blocking_df = issues_df.filter(col("severity") == Severity.BLOCKING)
    return blocking_df.groupBy("table_name", "issue_type").agg(
        count("*").alias("issue_count")
    )


def _find_table_issues(tables_df: DataFrame) -> DataFrame:
    join_key = col("key")
    declared_key_b = col("declared_b.column_names")
    blocking_issue = (
        when(isnull("side_a"), IssueType.MISSING_IN_A)
        .when(isnull("side_b"), IssueType.MISSING_IN_B)
        .when(join_key.isNull(), IssueType.PK_MISSING)
    )
    return tables_df.select(
        "table_name",
        blocking_issue.when(
            ~join_key.eqNullSafe(declared_key_b), IssueType.PK_MISMATCH
        ).alias("issue_type"),
        _severity(blocking_issue.isNotNull() | declared_key_b.isNotNull()),
        array_join(join_key, ",").alias("detail_a"),
        array_join(declared_key_b, ",").alias("detail_b"),
    )


def _find_column_issues(tables_df: DataFrame) -> DataFrame:
    exclusion_issue = (
        when(isnull(Side.A), IssueType.MISSING_IN_A)
        .when(isnull(Side.B), IssueType.MISSING_IN_B)
        .when(
            is_unsupported(column(Side.A)) | is_unsupported(column(Side.B)),
            IssueType.UNSUPPORTED_TYPE,
        )
    )
    data_type_issue = when(differs("data_type"), IssueType.TYPE_MISMATCH).when(
        differs("data_length", "data_precision", "data_scale"),
        IssueType.LENGTH_MISMATCH,
    )
    nullability_issue = when(differs("is_nullable"), IssueType.NULLABLE_MISMATCH)
    is_key_column = array_contains("key", col("column_name"))
    return join_members_by_name(
        tables_df, "column_defs", "column_name", "table_name", "key"
    ).select(
        "table_name",
        "column_name",
        coalesce(exclusion_issue, data_type_issue, nullability_issue).alias(
            "issue_type"
        ),
        _severity(
            when(exclusion_issue.isNotNull(), is_key_column).otherwise(
                data_type_issue.isNotNull()
            )
        ),
        *(_format_column_type(side).alias(f"detail_{side.lower()}") for side in Side),
    )


def _severity(is_blocking: Column) -> Column:
    return (
        when(is_blocking, Severity.BLOCKING)
        .otherwise(Severity.WARNING)
        .alias("severity")
    )


def _format_column_type(side: Side) -> Column:
    """Format a column's type, length, precision, scale and nullability, e.g. `NUMBER(22,12,2) NOT NULL`."""
    type_params = concat_ws(
        ",", *columns(["data_length", "data_precision", "data_scale"], side)
    )
    nullability_suffix = when(column(side, "is_nullable"), "").otherwise(" NOT NULL")
    return concat(
        column(side, "data_type"), lit("("), type_params, lit(")"), nullability_suffix
    )
