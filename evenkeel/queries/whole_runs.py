"""Multi-table sync runs. All returned metrics are read from the run's published output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct, when

from evenkeel.codes import Direction, ErrorMode, Rule, Side, Strategy
from evenkeel.frames import aggregate_to_rows, union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.history.trail import RUN_LOG, SYNC_CONFIG
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.jobs.record import RunRecord
from evenkeel.jobs.workflows import sync_gaps, sync_table_list
from evenkeel.model import Limit, Policy, RunOptions, TableConfig, TableSpec
from evenkeel.operators.resolve import COUNTERS
from evenkeel.operators.volumes import compute_key_fingerprints
from evenkeel.plans.gaps import GapFilter
from evenkeel.queries import shop
from evenkeel.queries.results import get_blocking_issue_types, run_log, get_run_results
from evenkeel.session import run_in_parallel
from evenkeel.sources.warehouse import Warehouse

_PUSH_TO_B = Policy(Direction.A_TO_B)
_A_WINS = Policy(strategy=Strategy.SOURCE_A_WINS)
_BIDIRECTIONAL_COLUMNS = (
    "inserted_a_to_b",
    "inserted_b_to_a",
    "conflict_count",
    "rows_a",
    "rows_b",
)
_A_TO_B_COLUMNS = ("inserted_a_to_b", "updated_a_to_b", "rows_b")

# Table specs in which side B's status column is too narrow for some of side A's values.
_NARROW_STATUS_SPECS = (
    shop.BUYER,
    replace(shop.PURCHASE, limits_b=(Limit("status", Rule.MAX_CHARS, 5),)),
    shop.PURCHASE_LINE,
)


def sync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all active tables using the stored configuration and return one row of counters per table."""
    reconciler = shop.create_reconciler(
        shop.create_seeded_warehouse(spark, data_dir, SYNC_CONFIG),
        data_dir,
        shop.ALL_TABLES,
    )
    run = reconciler.sync_all(options=RunOptions(auto_configure=False))
    return get_run_results(reconciler, run).select(
        "table_name", "status", *COUNTERS, "rows_a", "rows_b"
    )


def sync_all_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sync in which side A wins conflicts. Changes are counted and logged but not applied."""
    reconciler = _create_configured_reconciler(spark, data_dir, _A_WINS)
    run = reconciler.sync_all(dry_run=True)
    return get_run_results(reconciler, run).select(
        "table_name", "status", *COUNTERS, "rows_a", "rows_b"
    )


def sync_all_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync without a configuration, registering shared tables with defaults that never overwrite rows."""
    warehouse = Warehouse.temporary(spark)
    reconciler = shop.create_reconciler(warehouse, data_dir, shop.ALL_TABLES)
    run = reconciler.sync_all()
    blocking_issues_df = get_blocking_issue_types(reconciler, run).selectExpr(
        "table_name", "blocking_issues[0] AS issue_type"
    )
    return (
        get_run_results(reconciler, run)
        .join(SYNC_CONFIG.read(warehouse), "table_name")
        .join(blocking_issues_df, "table_name", "left")
        .select(
            "table_name", "updated_by", "status", "issue_type", *_BIDIRECTIONAL_COLUMNS
        )
    )


def sync_list_with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request a sync of purchase lines only. Unconfigured ancestor tables are registered and synced first."""
    reconciler = shop.create_reconciler(
        Warehouse.temporary(spark), data_dir, shop.KEYED_TABLES
    )
    reconciler.configure({"PURCHASE_LINE": TableConfig(_PUSH_TO_B)})
    run = reconciler.sync_tables(" purchase_line ")
    results_df = get_run_results(reconciler, run).join(
        SYNC_CONFIG.read(reconciler.warehouse), "table_name"
    )
    run_order = col("cluster_order").alias("run_order")
    return results_df.select(
        "table_name",
        _origin_label(run, "REQUESTED"),
        run_order,
        "sync_direction",
        *_A_TO_B_COLUMNS,
    )


def sync_continue_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue syncing the other tables after the whole purchases table fails side B's status length limit."""
    reconciler = _create_configured_reconciler(
        spark, data_dir, _PUSH_TO_B, _NARROW_STATUS_SPECS
    )
    run = reconciler.sync_all(error_mode=ErrorMode.CONTINUE)
    run_status = literal_columns(run_status=run.status)
    return get_run_results(reconciler, run).select(
        "table_name", "status", *_A_TO_B_COLUMNS, *run_status, "error_message"
    )


def sync_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop when the purchases table fails, then rerun with side B's column widened to write only the remaining changes."""
    first_reconciler = _create_configured_reconciler(
        spark, data_dir, _PUSH_TO_B, _NARROW_STATUS_SPECS
    )
    stopped_run = first_reconciler.sync_all(error_mode=ErrorMode.STOP)
    second_reconciler = _reopen_reconciler(first_reconciler)
    resumed_run = second_reconciler.sync_all()
    return union_all(
        get_run_results(reconciler, run).select(
            *literal_columns(run_no=run_no),
            "table_name",
            "status",
            *_A_TO_B_COLUMNS,
            *literal_columns(run_status=run.status),
        )
        for run_no, reconciler, run in [
            (1, first_reconciler, stopped_run),
            (2, second_reconciler, resumed_run),
        ]
    )


def sync_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after the first table, rerun, and compare the post-crash and final snapshots."""
    first_reconciler = _create_configured_reconciler(spark, data_dir, _A_WINS)
    with closing(first_reconciler.prepare(error_mode=ErrorMode.STOP).steps()) as steps:
        next(steps)
    post_crash = _reopen_reconciler(first_reconciler)
    restarted = _reopen_reconciler(first_reconciler)
    restarted.sync_all()

    def compute_recovery_metrics(spec: TableSpec) -> DataFrame:
        post_crash_pair, final_pair = (
            reconciler.twin(spec.name, shop.config(spec))
            for reconciler in (post_crash, restarted)
        )
        snapshots = {
            "seen_A": post_crash_pair.a,
            "seen_B": post_crash_pair.b,
            "final_A": final_pair.a,
            "final_B": final_pair.b,
        }
        side_metrics = [
            struct(
                *literal_columns(table_name=spec.name, side=side),
                count(f"seen_{side}").alias("rows_after_crash"),
                count(f"final_{side}").alias("rows_final"),
                expr(
                    f"count(final_{side}) FILTER (WHERE NOT final_{side} <=> seen_{side})"
                ).alias("rows_changed"),
                expr("count_if(NOT final_A <=> final_B)").alias("keys_differing"),
            )
            for side in Side
        ]
        return aggregate_to_rows(
            compute_key_fingerprints(snapshots, final_pair.key, final_pair.values),
            side_metrics,
        )

    return union_all(
        run_in_parallel(
            spark,
            [partial(compute_recovery_metrics, spec) for spec in shop.KEYED_TABLES],
        )
    )


def sync_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync twice to show idempotency: the second run writes nothing and finds only conflicts awaiting manual review."""
    policies = {
        "BUYER": _A_WINS,
        "PURCHASE": Policy(),
        "PURCHASE_LINE": Policy(strategy=Strategy.SOURCE_B_WINS),
    }
    reconciler = _create_configured_reconciler(spark, data_dir, policies)
    reconciler.sync_all()
    reconciler.sync_all()
    run_no = col("run_id").cast("int").alias("run_no")
    return RUN_LOG.read(reconciler.warehouse).select(run_no, "table_name", *COUNTERS)


def guided_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the existence check, registration, dry run, sync and row count check for a user-supplied table list."""
    reconciler = shop.create_reconciler(
        Warehouse.temporary(spark), data_dir, shop.KEYED_TABLES
    )
    presence_df, outcome = sync_table_list(
        reconciler, "purchase_line, Buyer,,PURCHASE,buyer, no_such_table", real=True
    )
    planned_df = run_log(reconciler, outcome.rehearsal).selectExpr(
        "table_name", "inserted_a_to_b + inserted_b_to_a AS planned_inserts"
    )
    return (
        presence_df.join(planned_df, "table_name", "left")
        .join(get_run_results(reconciler, outcome.run), "table_name", "left")
        .select(
            "table_name",
            "presence",
            "planned_inserts",
            *_BIDIRECTIONAL_COLUMNS,
            "verdict",
        )
        .fillna(0)
        .fillna({"verdict": "ALIGNED"})
    )


def gap_then_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the table with the largest row count gap, excluding line tables, then dry-run and sync it."""
    reconciler = shop.create_reconciler(
        Warehouse.temporary(spark), data_dir, shop.KEYED_TABLES
    )
    report, outcome = sync_gaps(
        reconciler, GapFilter(exclude="%LINE", max_tables=1), real=True, recount=True
    )
    results_df = (
        get_run_results(reconciler, outcome.run)
        .drop("diff")
        .join(report.details, "table_name", "left")
    )
    return results_df.select(
        "table_name", _origin_label(outcome.run, "GAP"), "diff", *_BIDIRECTIONAL_COLUMNS
    ).fillna({"diff": 0})


def _create_configured_reconciler(
    spark: SparkSession,
    data_dir: str,
    policies: Policy | Mapping[str, Policy],
    specs: Sequence[TableSpec] = shop.KEYED_TABLES,
) -> Reconciler:
    if isinstance(policies, Policy):
        policies = {spec.name: policies for spec in specs}
    reconciler = shop.create_reconciler(Warehouse.temporary(spark), data_dir, specs)
    reconciler.configure(
        {spec.name: shop.config(spec, policies[spec.name]) for spec in specs}
    )
    return reconciler


def _reopen_reconciler(reconciler: Reconciler) -> Reconciler:
    """Create a reconciler from the published warehouse state only, as a new process would."""
    return Reconciler(
        Warehouse(reconciler.warehouse.spark, reconciler.warehouse.root),
        shop.KEYED_TABLES,
    )


def _origin_label(run: RunRecord | None, requested_label: str) -> Column:
    is_requested = col("table_name").isin(list(run.request.requested if run else ()))
    return when(is_requested, requested_label).otherwise("ENROLLED").alias("origin")
