"""Convert differences into writes and conflict records according to a policy.

`diff_df` is always the output of `compare.differences`: `diff_type` and the row structs `A` and `B`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from evenkeel.codes import DiffType, Direction, Mode, Side, Strategy
from evenkeel.functions.columns import column, columns, literal_columns
from evenkeel.functions.digests import exact_digest, key_hash
from evenkeel.functions.images import format_key, row_image
from evenkeel.model import Policy
from evenkeel.operators.compare import DETECTED_DIFF_TYPES, count_differences
from evenkeel.twin import Twin

Count = TypeVar("Count", int, Column)

WRITE_COUNTERS = (
    "inserted_a_to_b",
    "inserted_b_to_a",
    "updated_a_to_b",
    "updated_b_to_a",
)
COUNTERS = (*WRITE_COUNTERS, "conflict_count")


def compute_counters(
    diff_counts: Mapping[str, Count], policy: Policy
) -> dict[str, Count]:
    """Compute write and conflict counts from the row count of each `diff_type`.

    Under a bidirectional policy, every differing row counts as a conflict, even if the strategy resolves it.
    """
    mismatch_count = diff_counts[DiffType.CONFLICT_CANDIDATE]
    return {
        "inserted_a_to_b": diff_counts[DiffType.INSERT_TO_B]
        * int(policy.inserts_into(Side.B)),
        "inserted_b_to_a": diff_counts[DiffType.INSERT_TO_A]
        * int(policy.inserts_into(Side.A)),
        "updated_a_to_b": mismatch_count * int(policy.updates(Side.B)),
        "updated_b_to_a": mismatch_count * int(policy.updates(Side.A)),
        "conflict_count": mismatch_count * int(policy.two_way),
    }


def get_written_diff_types(policy: Policy, side: Side) -> list[DiffType]:
    """Return the diff types that the policy writes to `side`."""
    write_flags = {
        DiffType.insert_to(side): policy.inserts_into(side),
        DiffType.CONFLICT_CANDIDATE: policy.updates(side),
    }
    return [diff_type for diff_type, is_written in write_flags.items() if is_written]


def resolve_differences(diff_df: DataFrame, policy: Policy) -> DataFrame:
    """Filter to the differences the policy acts on, and add the `direction` of each write.

    A conflict candidate becomes UPDATE_TO_A or UPDATE_TO_B, or CONFLICT with no direction if the policy has no winner.
    """
    included_types = [
        diff_type for side in Side for diff_type in get_written_diff_types(policy, side)
    ]
    if policy.winner is None:
        included_types.append(DiffType.CONFLICT_CANDIDATE)
    resolved_type = (
        DiffType.update_to(policy.winner.other) if policy.winner else DiffType.CONFLICT
    )
    diff_type = col("diff_type")
    direction = when(diff_type.endswith("_TO_B"), Direction.A_TO_B).when(
        diff_type.endswith("_TO_A"), Direction.B_TO_A
    )
    return (
        diff_df.filter(diff_type.isin(included_types))
        .withColumn(
            "diff_type",
            when(diff_type == DiffType.CONFLICT_CANDIDATE, resolved_type).otherwise(
                diff_type
            ),
        )
        .withColumn("direction", direction)
    )


def build_change_set(twin: Twin, diff_df: DataFrame, policy: Policy) -> DataFrame:
    """Return the synced columns of every row to write, with its `diff_type` and `direction`."""
    writes_df = resolve_differences(diff_df, policy).filter("direction IS NOT NULL")
    from_a = col("direction") == Direction.A_TO_B
    values = [
        when(from_a, column(Side.A, name)).otherwise(column(Side.B, name)).alias(name)
        for name in twin.synced
    ]
    return writes_df.select(*values, "diff_type", "direction")


def get_rows_to_write(
    twin: Twin, diff_df: DataFrame, policy: Policy, side: Side
) -> DataFrame:
    """Return the rows to upsert into `side`, with that side's columns.

    Synced columns come from the other side. All others keep their value, which is null in a new row.
    """
    synced_cols = {name.upper() for name in twin.synced}
    source_sides = {
        name: side.other if name.upper() in synced_cols else side
        for name in twin.rows(side).columns
    }
    values = [column(source, name).alias(name) for name, source in source_sides.items()]
    return diff_df.filter(
        col("diff_type").isin(get_written_diff_types(policy, side))
    ).select(*values)


def filter_value_mismatches(diff_df: DataFrame) -> DataFrame:
    """Return the differences whose key exists on both sides."""
    return diff_df.filter(col("diff_type") == DiffType.CONFLICT_CANDIDATE)


def differing_keys(twin: Twin, diff_df: DataFrame) -> DataFrame:
    return filter_value_mismatches(diff_df).select(*columns(twin.key, Side.A))


def build_conflict_records(twin: Twin, diff_df: DataFrame, policy: Policy) -> DataFrame:
    """Return a record per value mismatch, with its key, both row images and resolution. Images omit large columns.

    Distinct keys that format identically can collide on the portable `pk_hash_key`, but never on `key_digest`.
    """
    image_cols = [*twin.key, *twin.small_values]
    return filter_value_mismatches(diff_df).select(
        *literal_columns(table_name=twin.name),
        key_hash(twin.key_fields, Side.A).alias("pk_hash_key"),
        format_key(twin.key_fields, Side.A).alias("pk_display"),
        row_image(image_cols, Side.A).alias("value_a"),
        row_image(image_cols, Side.B).alias("value_b"),
        *literal_columns(resolution_strategy=policy.resolution),
        _resolved_side(policy),
        F.hex(exact_digest(twin.key_fields, Side.A)).alias("key_digest"),
    )


def preview_policies(twin: Twin) -> DataFrame:
    """Compute the counters for every distinct policy from a single comparison."""
    diff_counts = {name: col(name) for name in DETECTED_DIFF_TYPES}
    one_way = [
        Policy(direction, mode)
        for direction in (Direction.A_TO_B, Direction.B_TO_A)
        for mode in Mode
    ]
    two_way = [
        Policy(Direction.BIDIRECTIONAL, mode, strategy)
        for strategy in Strategy
        for mode in Mode
    ]
    previews = [
        struct(
            *literal_columns(
                sync_direction=policy.direction,
                resolution=policy.resolution,
                sync_mode=policy.mode,
            ),
            _resolved_side(policy),
            *(
                count.alias(name)
                for name, count in compute_counters(diff_counts, policy).items()
            ),
        )
        for policy in one_way + two_way
    ]
    return count_differences(twin).select(inline(array(*previews)))


def _resolved_side(policy: Policy) -> Column:
    return lit(policy.winner).cast("string").alias("resolved_side")
