"""Single-table sync runs for each policy. Each query returns the rows that the run published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from evenkeel.codes import (
    Backfill,
    DiffType,
    Direction,
    Mode,
    RepeatedKeys,
    Side,
    Strategy,
)
from evenkeel.frames import union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.jobs.backfill import backfill_table_name
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.sides import side_table_name
from evenkeel.jobs.table_sync import (
    differences_table_name,
    quarantine_table_name,
    written_table_name,
)
from evenkeel.joins import lookup_join
from evenkeel.model import Policy, RunOptions, TableConfig, TableSpec
from evenkeel.operators.compare import coalesce_key_columns
from evenkeel.queries import shop
from evenkeel.sources.scratch import create_scratch_folder
from evenkeel.sources.warehouse import Warehouse


def sync_table_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync buyers bidirectionally, with side A winning conflicts. Side-specific columns are preserved."""
    reconciler = _run_table_sync(
        spark, data_dir, shop.BUYER, Policy(strategy=Strategy.SOURCE_A_WINS)
    )
    return _read_both_sides(reconciler, shop.BUYER)


def sync_table_a_to_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync purchase lines from side A to side B and label each row with the action taken."""
    reconciler = _run_table_sync(
        spark, data_dir, shop.PURCHASE_LINE, Policy(Direction.A_TO_B)
    )
    return _read_labelled_rows(
        reconciler, shop.PURCHASE_LINE, Side.B, action=_action_label(Side.B)
    )


def sync_table_b_to_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert side B's purchases into side A, preserving side A's update timestamps."""
    reconciler = _run_table_sync(
        spark, data_dir, shop.PURCHASE, Policy(Direction.B_TO_A)
    )
    return _read_labelled_rows(
        reconciler, shop.PURCHASE, Side.A, action=_action_label(Side.A)
    )


def sync_table_hold_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default policy: insert missing purchases on both sides and leave conflicts for manual review."""
    reconciler = _run_table_sync(spark, data_dir, shop.PURCHASE, Policy())
    conflicts_df = _read_differences(reconciler, shop.PURCHASE).filter(
        _has_diff_type(DiffType.CONFLICT_CANDIDATE)
    )
    df = _read_both_sides(reconciler, shop.PURCHASE)
    return df.join(conflicts_df, "purchase_id", "left").select(
        *df.columns, isnotnull("diff_type").alias("in_conflict")
    )


def sync_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync purchase lines with an insert-only mode override and return side A."""
    reconciler = _run_table_sync(
        spark,
        data_dir,
        shop.PURCHASE_LINE,
        Policy(strategy=Strategy.SOURCE_B_WINS),
        Mode.INSERT,
    )
    return _read_labelled_rows(
        reconciler,
        shop.PURCHASE_LINE,
        Side.A,
        inserted=_has_diff_type(DiffType.INSERT_TO_A),
    )


def sync_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync purchases with an update-only mode override and return side B."""
    reconciler = _run_table_sync(
        spark,
        data_dir,
        shop.PURCHASE,
        Policy(strategy=Strategy.SOURCE_A_WINS),
        Mode.UPDATE,
    )
    return _read_labelled_rows(
        reconciler,
        shop.PURCHASE,
        Side.B,
        updated=_has_diff_type(DiffType.CONFLICT_CANDIDATE),
    )


def sync_create_missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load side B's missing buyers table from side A's schema, excluding the audit timestamp."""
    side_a = {"BUYER": shop.extract(data_dir, shop.BUYER, Side.A)}
    side_b = {"BUYER": shop.path(create_scratch_folder(spark, "new-side").uri, "buyer")}
    reconciler = Reconciler(Warehouse.temporary(spark), [shop.BUYER], side_a, side_b)
    reconciler.configure(
        {
            "BUYER": TableConfig(
                Policy(Direction.A_TO_B), excluded_columns=shop.AUDIT_TIMESTAMP_COLUMNS
            )
        }
    )
    reconciler.sync_table(
        "BUYER", options=RunOptions(create_missing_table=True)
    ).raise_on_failure()
    return reconciler.read("BUYER", Side.B)


def sync_with_parent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only purchases to side B, first backfilling the buyers that new rows reference. Return B's buyers."""
    options = RunOptions(backfill=Backfill.PARENTS)
    reconciler = _run_table_sync(
        spark,
        data_dir,
        shop.PURCHASE,
        Policy(Direction.A_TO_B),
        None,
        options,
        [shop.BUYER],
    )
    buyers_df = reconciler.read("BUYER", Side.B)
    backfill_keys_df = reconciler.warehouse.read(
        backfill_table_name("PURCHASE", "BUYER"), "buyer_id bigint, rows_on_a bigint"
    )
    shared_columns = [
        name
        for name in reconciler.read("BUYER", Side.A).columns
        if name in buyers_df.columns
    ]
    column_order = dict.fromkeys(shared_columns + buyers_df.columns)
    return buyers_df.join(backfill_keys_df, "buyer_id", "left").select(
        *column_order, isnotnull("rows_on_a").alias("backfilled")
    )


def backfill_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all required ancestor rows, then insert new purchase lines into side B. Return the backfilled keys."""
    policy = Policy(Direction.A_TO_B, Mode.INSERT)
    options = RunOptions(backfill=Backfill.LINEAGE)
    parents = [shop.BUYER, shop.PURCHASE]
    warehouse = _run_table_sync(
        spark, data_dir, shop.PURCHASE_LINE, policy, None, options, parents
    ).warehouse

    def read_backfilled_keys(parent: TableSpec) -> DataFrame:
        (key,) = parent.key
        fallback_schema = f"{key} bigint, distance int, rows_on_a bigint"
        keys_df = warehouse.read(
            backfill_table_name("PURCHASE_LINE", parent.name), fallback_schema
        ).filter("rows_on_a > 0")
        return keys_df.select(
            *literal_columns(table_name=parent.name),
            col(key).alias("row_id"),
            "distance",
        )

    return union_all(map(read_backfilled_keys, parents))


def sync_configured_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the journal to side B on its configured key, quarantining duplicate keys instead of blocking the table."""
    options = RunOptions(repeated_keys=RepeatedKeys.SET_ASIDE)
    reconciler = _run_table_sync(
        spark, data_dir, shop.EVENT_JOURNAL, Policy(Direction.A_TO_B), None, options
    )
    journal_df = reconciler.read("EVENT_JOURNAL", Side.B)
    quarantined_df = reconciler.warehouse.read(
        quarantine_table_name("EVENT_JOURNAL"), journal_df.schema.toDDL()
    )
    actions_df = union_all(
        [
            _read_differences(reconciler, shop.EVENT_JOURNAL).select(
                *shop.JOURNAL_KEY, _action_label(Side.B).alias("action")
            ),
            quarantined_df.select(
                *shop.JOURNAL_KEY, *literal_columns(action="SET_ASIDE")
            ).distinct(),
        ]
    )
    return lookup_join(
        journal_df, actions_df, shop.JOURNAL_KEY, "left", null_safe=True
    ).fillna({"action": "KEPT"})


def _run_table_sync(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    policy: Policy,
    mode: Mode | None = None,
    options: RunOptions | None = None,
    parents: Sequence[TableSpec] = (),
) -> Reconciler:
    specs = [*parents, spec]
    reconciler = shop.create_reconciler(Warehouse.temporary(spark), data_dir, specs)
    reconciler.configure(
        {table_spec.name: shop.config(table_spec, policy) for table_spec in specs}
    )
    reconciler.sync_table(spec.name, sync_mode=mode, options=options).raise_on_failure()
    return reconciler


def _read_both_sides(reconciler: Reconciler, spec: TableSpec) -> DataFrame:
    return union_all(
        reconciler.read(spec.name, side).select(*literal_columns(side=side), "*")
        for side in Side
    )


def _read_differences(reconciler: Reconciler, spec: TableSpec) -> DataFrame:
    """Return the key columns and `diff_type` of every difference the run found."""
    diff_df = reconciler.warehouse.read(differences_table_name(spec.name))
    return diff_df.select(
        *coalesce_key_columns(spec.key or shop.JOURNAL_KEY), "diff_type"
    )


def _read_labelled_rows(
    reconciler: Reconciler, spec: TableSpec, side: Side, **labels: Column
) -> DataFrame:
    """Return a side's published rows with labels derived from the `diff_type` of the rows the run wrote.

    Written rows are stored in separate files, so the unchanged rows do not need to be joined.
    """
    warehouse = reconciler.warehouse
    written_files = warehouse.files(written_table_name(spec.name, side))
    stored_files = warehouse.files(side_table_name(spec.name, side))
    unchanged_df = (
        stored_files.without(written_files).read(warehouse.spark)
        if stored_files
        else reconciler.read(spec.name, side)
    )
    changed_df = written_files.read(warehouse.spark).join(
        _read_differences(reconciler, spec), list(spec.key)
    )
    return union_all([unchanged_df, changed_df]).withColumns(labels).drop("diff_type")


def _has_diff_type(diff_type: DiffType) -> Column:
    return col("diff_type").eqNullSafe(diff_type)


def _action_label(target: Side) -> Column:
    is_inserted = _has_diff_type(DiffType.insert_to(target))
    is_updated = _has_diff_type(DiffType.CONFLICT_CANDIDATE)
    return when(is_inserted, "INSERTED").when(is_updated, "UPDATED").otherwise("KEPT")
