"""Table specs, file layout and loaders for the shop dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evenkeel.codes import Side
from evenkeel.history.trail import ControlTable
from evenkeel.jobs.reconciler import Reconciler
from evenkeel.model import ForeignKey, Policy, TableConfig, TableSpec
from evenkeel.session import run_in_parallel
from evenkeel.sources.extracts import Extract
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin

EXTRACT_TIME = datetime(2026, 1, 1)

SPONSOR = ForeignKey("sponsor_id", "BUYER", deferrable=True)
BUYER = TableSpec("BUYER", ("buyer_id",), (SPONSOR,), large_columns=("notes", "badge"))
PURCHASE = TableSpec("PURCHASE", ("purchase_id",), (ForeignKey("buyer_id", "BUYER"),))
PURCHASE_LINE = TableSpec(
    "PURCHASE_LINE",
    ("purchase_id", "line_no"),
    (ForeignKey("purchase_id", "PURCHASE"), ForeignKey("recipient_id", "BUYER")),
)
EVENT_JOURNAL = TableSpec("EVENT_JOURNAL")

KEYED_TABLES = (BUYER, PURCHASE, PURCHASE_LINE)
ALL_TABLES = (*KEYED_TABLES, EVENT_JOURNAL)

# The journal has no primary key. This is its business key, which contains nulls and duplicates.
JOURNAL_KEY = ("terminal", "event_code")
JOURNAL_VALUES = ("caption", "logged_at")

# Timestamps that each side populates independently.
AUDIT_TIMESTAMP_COLUMNS = ("created_date", "updated_date", "received_at")


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table.lower()}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, table))


def read_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return run_in_parallel(
        spark, [partial(read, spark, data_dir, table) for table in tables]
    )


def extract(data_dir: str, spec: TableSpec, side: Side) -> Extract:
    if spec.name == EVENT_JOURNAL.name:
        return Extract(path(data_dir, spec.name), tag_column="side", tag=side)
    return Extract(path(data_dir, f"{spec.name}_{side}"))


def twin(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    excluded: tuple[str, ...] = AUDIT_TIMESTAMP_COLUMNS,
) -> Twin:
    a_df, b_df = run_in_parallel(
        spark, [partial(extract(data_dir, spec, side).read, spark) for side in Side]
    )
    return Twin(
        spec.name,
        a_df,
        b_df,
        spec.key or JOURNAL_KEY,
        excluded,
        spec.large_columns,
        primary_key=bool(spec.key),
    )


def twins(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = KEYED_TABLES,
    excluded: tuple[str, ...] = AUDIT_TIMESTAMP_COLUMNS,
) -> dict[str, Twin]:
    table_pairs = run_in_parallel(
        spark, [partial(twin, spark, data_dir, spec, excluded) for spec in specs]
    )
    return {pair.name: pair for pair in table_pairs}


def config(spec: TableSpec, policy: Policy = Policy()) -> TableConfig:
    """Return the default table config, which excludes audit timestamps and uses the journal's business key."""
    return TableConfig(
        policy,
        excluded_columns=AUDIT_TIMESTAMP_COLUMNS,
        key_columns=() if spec.key else JOURNAL_KEY,
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: ControlTable
) -> Warehouse:
    """Create a temporary warehouse seeded with the given control tables from the dataset."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.draft() as draft:
        run_in_parallel(
            spark,
            [
                partial(table.adopt, draft, path(data_dir, table.name))
                for table in tables
            ],
        )
    return warehouse


def create_reconciler(
    warehouse: Warehouse,
    data_dir: str,
    specs: Sequence[TableSpec],
    dictionary_df: DataFrame | None = None,
) -> Reconciler:
    side_a, side_b = (
        {spec.name: extract(data_dir, spec, side) for spec in specs} for side in Side
    )
    return Reconciler(warehouse, specs, side_a, side_b, dictionary_df)
