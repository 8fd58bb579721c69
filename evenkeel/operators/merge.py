"""Apply inserts and updates to DataFrames, for callers whose tables are stored outside a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from evenkeel.codes import Side
from evenkeel.functions.columns import columns
from evenkeel.joins import join_on, semi_join_keys, anti_join_keys
from evenkeel.model import Policy
from evenkeel.operators.compare import differences
from evenkeel.operators.resolve import differing_keys, get_rows_to_write
from evenkeel.sources.scratch import materialize
from evenkeel.twin import Twin


def apply_policy(twin: Twin, policy: Policy) -> Twin:
    """Return the twin with the policy's inserts and updates applied to both sides."""
    diff_df = materialize(differences(twin))

    def apply_writes(side: Side) -> DataFrame:
        unchanged_df = twin.rows(side)
        if policy.updates(side):
            unchanged_df = anti_join_keys(
                unchanged_df, differing_keys(twin, diff_df), twin.nullable_key
            )
        return get_rows_to_write(twin, diff_df, policy, side).unionByName(unchanged_df)

    return replace(twin, a=apply_writes(Side.A), b=apply_writes(Side.B))


def filter_new_rows(
    candidates_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key is not in `existing_df`, using null-safe equality.

    Candidate keys must be distinct. A direct anti join would shuffle all of `existing_df`, so a scan first
    filters it to the candidates' keys.
    """
    existing_keys_df = semi_join_keys(
        existing_df.select(*columns(key_cols)), candidates_df.select(*columns(key_cols))
    )
    return join_on(
        candidates_df,
        existing_keys_df.distinct(),
        key_cols,
        "left_anti",
        null_safe=True,
    )
