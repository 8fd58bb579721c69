"""Row-level data quality checks on table pairs: keys, column values and foreign keys."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from evenkeel.codes import Direction, IssueType, Rule, Side
from evenkeel.frames import union_all
from evenkeel.functions.columns import columns, literal_columns
from evenkeel.history.trail import INTEGRITY_REPORT
from evenkeel.model import ForeignKey, Limit, Policy, RunOptions
from evenkeel.operators import integrity, profile
from evenkeel.operators.keys import describe_duplicate_keys, key_profile
from evenkeel.queries import shop
from evenkeel.session import run_in_parallel
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin

# Column constraints of a stricter target schema that side A might be loaded into.
_TARGET_LIMITS = {
    "BUYER": (
        Limit("full_name", Rule.MAX_BYTES, 20),
        Limit("notes", Rule.MAX_BYTES, 4000),
        Limit("email", Rule.NOT_NULL),
    ),
    "PURCHASE": (
        Limit("status", Rule.MAX_BYTES, 5),
        Limit("buyer_id", Rule.FITS_TYPE, "int"),
        Limit("placed_at", Rule.WHOLE_SECONDS),
        Limit("amount", Rule.FITS_TYPE, "decimal(6,2)"),
    ),
    "PURCHASE_LINE": (Limit("quantity", Rule.FITS_TYPE, "decimal(4,1)"),),
}

_CANDIDATE_KEYS = (
    ("BUYER", ("email",)),
    ("PURCHASE_LINE", ("purchase_id", "line_no")),
    ("PURCHASE_LINE", ("purchase_id", "article_id")),
    ("EVENT_JOURNAL", shop.JOURNAL_KEY),
)


def check_twin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas and data of the stored table pairs, reporting the affected row count per issue."""
    specs = [*shop.KEYED_TABLES, replace(shop.EVENT_JOURNAL, key=shop.JOURNAL_KEY)]
    check_result = shop.create_reconciler(
        Warehouse.temporary(spark), data_dir, specs
    ).check()
    return check_result.issues.select(
        "table_name", "column_name", "issue_type", "severity", "side", "affected_rows"
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact uniqueness check of the candidate keys on each side, before configuring one of them."""
    twins = shop.twins(
        spark, data_dir, [shop.BUYER, shop.PURCHASE_LINE, shop.EVENT_JOURNAL]
    )

    def profile_candidate_key(name: str, key: tuple[str, ...]) -> DataFrame:
        label_columns = literal_columns(table_name=name, key_list=",".join(key).upper())
        return key_profile(replace(twins[name], key=key)).select(*label_columns, "*")

    return union_all(profile_candidate_key(name, key) for name, key in _CANDIDATE_KEYS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate journal keys, distinguishing identical duplicates from rows with conflicting values."""
    journal_df = shop.read(spark, data_dir, "event_journal")
    return describe_duplicate_keys(
        journal_df, ["side", *shop.JOURNAL_KEY], shop.JOURNAL_VALUES, "received_at"
    )


def column_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, lengths, ranges and scales of every column on both sides, since files do not declare them."""
    return union_all(
        profile.profile_columns(twin.rows(side)).select(
            *literal_columns(table_name=name, side=side), "*"
        )
        for name, twin in shop.twins(spark, data_dir).items()
        for side in Side
    )


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values on side A that a stricter target schema would reject or alter."""
    source_dfs = shop.read_all(
        spark, data_dir, *(f"{name}_a" for name in _TARGET_LIMITS)
    )
    return union_all(
        profile.count_limit_violations(df, limits).select(
            *literal_columns(table_name=name), "column_name", "row_count", "lost_rows"
        )
        for df, (name, limits) in zip(source_dfs, _TARGET_LIMITS.items())
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows on each side and flag whether the missing parent exists on the other side."""
    twins = shop.twins(spark, data_dir)

    def build_orphan_report(child: Twin, foreign_key: ForeignKey) -> DataFrame:
        parent = twins[foreign_key.parent]
        return integrity.find_orphans(child, foreign_key, parent).select(
            "side",
            *literal_columns(table_name=child.name, column_name=foreign_key.label),
            concat_ws(",", *columns(child.key, "child_key")).alias("child_key"),
            col("parent_key")[parent.key[0]].alias("parent_id"),
            "on_other_side",
        )

    tasks = [
        partial(build_orphan_report, twins[spec.name], foreign_key)
        for spec in shop.KEYED_TABLES
        for foreign_key in spec.foreign_keys
    ]
    return union_all(run_in_parallel(spark, tasks))


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a sync, find the purchases and buyers that new purchase lines reference but side B lacks."""
    twins = shop.twins(spark, data_dir)
    new_lines_df = integrity.get_new_rows(twins["PURCHASE_LINE"])
    backfill_outcome = when(
        col("rows_on_a") > 0, IssueType.PARENT_BACKFILLED
    ).otherwise(IssueType.PARENT_BACKFILL_FAILED)
    return union_all(
        integrity.find_missing_parents(
            new_lines_df, [foreign_key], twins[foreign_key.parent]
        ).select(
            *literal_columns(parent_table=foreign_key.parent),
            col(twins[foreign_key.parent].key[0]).alias("parent_id"),
            "waiting_rows",
            backfill_outcome.alias("issue_type"),
        )
        for foreign_key in shop.PURCHASE_LINE.foreign_keys
    )


def post_sync_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync A to B and validate foreign keys on the staged data; the group is published only if it has no new orphans."""
    reconciler = shop.create_reconciler(
        Warehouse.temporary(spark), data_dir, shop.KEYED_TABLES
    )
    reconciler.configure(
        {
            spec.name: shop.config(spec, Policy(Direction.A_TO_B))
            for spec in shop.KEYED_TABLES
        }
    )
    reconciler.sync_all(options=RunOptions(verify_foreign_keys=True))
    return INTEGRITY_REPORT.read(reconciler.warehouse).drop(
        "run_id", "check_date", "side"
    )


def insert_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch new buyers in topological order, so each sponsor is inserted before the buyers that reference it."""
    return integrity.assign_insert_waves(
        shop.twin(spark, data_dir, shop.BUYER), shop.SPONSOR
    )


def row_commit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into connected components of the sponsor graph that can be reconciled and committed independently."""
    return integrity.assign_commit_groups(
        shop.twin(spark, data_dir, shop.BUYER), shop.SPONSOR
    )
