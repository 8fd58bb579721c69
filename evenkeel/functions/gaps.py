"""Metrics for the difference between two row counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit, nullif, when


def gap_columns(count_a: str, count_b: str) -> dict[str, Column]:
    """Return `diff` (B minus A) and `diff_pct` (absolute diff as a percent of the larger count; null if both are 0)."""
    diff = col(count_b) - col(count_a)
    max_count = nullif(greatest(count_a, count_b), lit(0)).cast("decimal(20,0)")
    # Integer division gives exact half-up rounding to basis points, regardless of the size of the counts.
    basis_points = call_function(
        "div", F.abs(diff).cast("decimal(20,0)") * 20_000 + max_count, max_count * 2
    )
    return {
        "diff": diff,
        "diff_pct": (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)"),
    }


def classify_count_gap(count_a: str, count_b: str) -> Column:
    """Classify two row counts as ALIGNED, B_MORE or A_MORE.

    B_MORE is expected, since rows are never deleted. A_MORE after a run should be investigated.
    """
    a, b = col(count_a), col(count_b)
    return when(a == b, "ALIGNED").when(a < b, "B_MORE").otherwise("A_MORE")
