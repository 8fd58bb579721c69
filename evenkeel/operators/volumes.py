"""Low-cost drift checks: row counts and fingerprints, which shuffle one row per group rather than the whole table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    sha2,
    struct,
    substring,
    when,
)

from evenkeel.codes import DiffType, Side
from evenkeel.frames import from_records, union_all
from evenkeel.functions.columns import column, columns, literal_columns
from evenkeel.functions.digests import fast_hash
from evenkeel.functions.gaps import gap_columns, classify_count_gap
from evenkeel.joins import lookup_join
from evenkeel.operators.compare import (
    is_missing_from,
    diff_type,
    join_sides,
    side_counts,
    compact_for_shuffle,
    union_sides,
)
from evenkeel.session import run_in_parallel
from evenkeel.sources.scratch import materialize
from evenkeel.twin import Twin

# A job's query plan is sent to each of its tasks, so it must not grow with the number of tables.
_SCANS_PER_JOB = 256


def count_table_rows(spark: SparkSession, twins: Iterable[Twin]) -> DataFrame:
    """Return `table_name`, `side` and exact `num_rows` for both sides of every twin, computed eagerly.

    No columns are read, and scans are batched so that one job can count over a hundred tables.
    """
    scans = [(twin, side) for twin in twins for side in Side]

    def count_batch(offset: int) -> list[Row]:
        batch = enumerate(scans[offset : offset + _SCANS_PER_JOB], start=offset)
        tagged_df = union_all(
            twin.rows(side).select(*literal_columns(scan=scan_id))
            for scan_id, (twin, side) in batch
        )
        return tagged_df.groupBy("scan").count().collect()

    batches = run_in_parallel(
        spark,
        [
            partial(count_batch, offset)
            for offset in range(0, len(scans), _SCANS_PER_JOB)
        ],
    )
    counts = dict(row for batch in batches for row in batch)
    records = (
        {"table_name": twin.name, "side": side, "num_rows": counts.get(scan_id, 0)}
        for scan_id, (twin, side) in enumerate(scans)
    )
    return from_records(
        spark, records, "table_name string, side string, num_rows bigint"
    )


def volumes(counts_df: DataFrame) -> DataFrame:
    """Pivot the output of `count_table_rows` to one row per table: `rows_a`, `rows_b`, their gap and a `verdict`."""
    count_cols = [
        F.max(when(col("side") == s, col("num_rows"))).alias(f"rows_{s.lower()}")
        for s in Side
    ]
    tables_df = counts_df.groupBy("table_name").agg(*count_cols)
    return tables_df.withColumns(
        {
            **gap_columns("rows_a", "rows_b"),
            "verdict": classify_count_gap("rows_a", "rows_b"),
        }
    )


def gap_by_group(twin: Twin, group_exprs: Mapping[str, Column]) -> DataFrame:
    """Return the groups whose row counts differ. Each side is grouped by its own values."""
    counts_df = (
        union_sides(twin, twin.synced)
        .groupBy(*_alias_group_columns(group_exprs))
        .agg(*side_counts())
    )
    return counts_df.filter("rows_a != rows_b").withColumns(
        gap_columns("rows_a", "rows_b")
    )


def compare_gap_to_differences(twin: Twin, group_col: str) -> DataFrame:
    """Compare the row count gap with the row-level differences for each value of `group_col`.

    `hidden` flags groups that have differences despite equal counts. A differing row counts under side A's value.
    """
    compact_twin = compact_for_shuffle(twin, [group_col])
    side_structs = [
        struct(
            *literal_columns(_side=side),
            column(side, group_col).alias(group_col),
            is_missing_from(side).alias("_absent"),
        )
        for side in Side
    ]
    df = join_sides(compact_twin).select(
        diff_type(compact_twin), array(*side_structs).alias("sides")
    )
    df = df.select("diff_type", inline("sides")).filter("NOT _absent")
    diff_type_col = col("diff_type")
    counts_df = df.groupBy(column(group_col)).agg(
        *side_counts(),
        count_if(diff_type_col == DiffType.INSERT_TO_B).alias("only_a"),
        count_if(diff_type_col == DiffType.INSERT_TO_A).alias("only_b"),
        count_if(
            (diff_type_col == DiffType.CONFLICT_CANDIDATE) & (col("_side") == Side.A)
        ).alias("differing"),
    )
    count_gap = col("rows_b") - col("rows_a")
    is_hidden = (count_gap == 0) & (greatest("only_a", "only_b", "differing") > 0)
    return counts_df.select(
        column(group_col),
        "rows_a",
        "rows_b",
        count_gap.alias("diff"),
        "only_a",
        "only_b",
        "differing",
        is_hidden.alias("hidden"),
    )


def compute_table_fingerprint(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row with `row_count` and a `fingerprint` independent of row order, column order and file layout."""
    hashed_df = df.select(_row_hash(df, column_names))
    return hashed_df.agg(
        count("*").alias("row_count"), _fingerprint(col("_hash")).alias("fingerprint")
    )


def compute_group_fingerprints(
    twin: Twin, group_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute each side's row count and fingerprint per group. Groups that are `in_sync` need no row comparison."""
    hashed_df = union_sides(twin, twin.synced).select(
        "_side", *_alias_group_columns(group_exprs), _row_hash(twin.a, twin.synced)
    )

    def fingerprint_side(side: Side) -> Column:
        side_hash = when(col("_side") == side, col("_hash"))
        return when(count(side_hash) > 0, _fingerprint(side_hash)).alias(
            f"fingerprint_{side.lower()}"
        )

    fingerprints_df = hashed_df.groupBy(*group_exprs).agg(
        *side_counts(), *map(fingerprint_side, Side)
    )
    return fingerprints_df.withColumn(
        "in_sync", col("fingerprint_a").eqNullSafe(col("fingerprint_b"))
    )


def filter_changed_groups(twin: Twin, group_expr: Column) -> Twin:
    """Prune groups with matching fingerprints from the twin, preserving all of its differences.

    This costs an extra scan but avoids shuffling the in-sync groups, which pays off when old data rarely
    changes. A row that moved between groups changes both fingerprints, so both of its versions are kept.
    """
    changed_df = materialize(
        compute_group_fingerprints(twin, {"_group": group_expr})
        .filter("NOT in_sync")
        .select("_group")
    )

    def prune_groups(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("_group", group_expr),
            changed_df,
            ["_group"],
            "left_semi",
            True,
        ).drop("_group")

    return replace(twin, a=prune_groups(twin.a), b=prune_groups(twin.b))


def compute_key_fingerprints(
    versions: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Hash `value_cols` per key for every table version in one shuffle. The hash is null if a version lacks the key."""
    hashed_dfs = (
        df.select(*columns(key_cols), _row_hash(df, value_cols).alias(name))
        for name, df in versions.items()
    )
    return (
        union_all(hashed_dfs)
        .groupBy(*columns(key_cols))
        .agg(*(F.max(name).alias(name) for name in versions))
    )


def _alias_group_columns(group_exprs: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in group_exprs.items()]


def _row_hash(df: DataFrame, column_names: Sequence[str]) -> Column:
    return fast_hash(
        df.select(*columns(sorted(column_names, key=str.upper))).schema.fields
    ).alias("_hash")


def _fingerprint(row_hash: Column) -> Column:
    """Aggregate row hashes into a fingerprint. Unlike XOR, a sum detects duplicates; a wide decimal avoids overflow."""
    parts = (count(row_hash), F.sum(row_hash.cast("decimal(28,0)")))
    return substring(
        sha2(concat_ws(":", *(part.cast("string") for part in parts)), 256), 1, 32
    )
