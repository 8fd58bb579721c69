"""A minimal pair of databases for testing reconciliation runs. All names are fictional."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from evenkeel import ForeignKey, Policy, Reconciler, TableConfig, TableSpec, Warehouse
from evenkeel.jobs.run import Run
from evenkeel.operators.resolve import COUNTERS
from tests.support import write_parquet

CLIENT = TableSpec("CLIENT", ["id"], [ForeignKey("sponsor", "CLIENT")])
INVOICE = TableSpec("INVOICE", ["id"], [ForeignKey("client", "CLIENT")])
ITEM = TableSpec("ITEM", ["invoice", "no"], [ForeignKey("invoice", "INVOICE")])
SPECS = (ITEM, INVOICE, CLIENT)

# Table name -> (schema, side A rows, side B rows).
TABLES = {
    "CLIENT": (
        "id bigint, name string, sponsor bigint, stamp string",
        [
            (1, "same", None, "a"),
            (2, "from a", None, "a"),
            (3, "only a", 5, "a"),
            (5, "sponsor", None, "a"),
        ],
        [(1, "same", None, "b"), (2, "from b", None, "b"), (4, "only b", None, "b")],
    ),
    "INVOICE": (
        "id bigint, client bigint, state string",
        [(10, 1, "PAID"), (11, 3, "OVERDUE")],
        [(10, 1, "OPEN")],
    ),
    "ITEM": (
        "invoice bigint, no int, amount int",
        [(10, 1, 5), (11, 1, 7), (11, 2, None)],
        [(10, 1, 5)],
    ),
}


def open_shop(
    warehouse: Warehouse,
    extract_dir: Path,
    policy: Policy | None = None,
    specs: Sequence[TableSpec] = SPECS,
    tables: Mapping[str, tuple] = TABLES,
) -> Reconciler:
    """Write both sides' extracts and return a reconciler. If `policy` is given, apply it to every table and exclude `stamp`."""
    side_a, side_b = {}, {}
    for spec in specs:
        schema, *rows_by_side = tables[spec.name]
        for sources, side, rows in zip((side_a, side_b), "ab", rows_by_side):
            if rows is not None:
                sources[spec.name] = write_parquet(
                    extract_dir / side / f"{spec.name}.parquet", schema, rows
                )
    reconciler = Reconciler(warehouse, specs, side_a, side_b)
    if policy:
        reconciler.configure(
            {
                spec.name: TableConfig(policy, excluded_columns=["stamp"])
                for spec in specs
            }
        )
    return reconciler


def reopen_reconciler(
    reconciler: Reconciler, specs: Sequence[TableSpec] = SPECS
) -> Reconciler:
    """Create a new reconciler to simulate another process that shares only the warehouse directory."""
    return Reconciler(
        Warehouse(reconciler.warehouse.spark, reconciler.warehouse.root), specs
    )


def get_counters(run: Run, table_name: str) -> tuple[int, ...]:
    """Return a table's counts of inserts to B, inserts to A, updates to B, updates to A, and conflicts."""
    return tuple(getattr(run.outcomes[table_name], counter) for counter in COUNTERS)


def get_statuses(run: Run) -> dict[str, str]:
    return {table_name: outcome.status for table_name, outcome in run.outcomes.items()}
