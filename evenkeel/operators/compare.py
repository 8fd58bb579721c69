"""Row-level comparison of the two sides of a table, using exact, null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from evenkeel.codes import DiffType, IssueType, Side
from evenkeel.errors import InvalidParameter
from evenkeel.frames import union_all
from evenkeel.functions.columns import all_of, any_of, column, columns, literal_columns
from evenkeel.functions.digests import exact_digest
from evenkeel.joins import join_on, apply_bloom_filter, semi_join_keys
from evenkeel.sources.scratch import materialize
from evenkeel.twin import Twin, is_unbounded_type

DETECTED_DIFF_TYPES = (
    DiffType.INSERT_TO_B,
    DiffType.INSERT_TO_A,
    DiffType.CONFLICT_CANDIDATE,
)
DIGEST_COLUMN = "row_digest"

# Hashing costs CPU time, and a second scan costs more. Up to this many columns, shuffling raw values is cheaper.
MANY_COLUMNS = 32


def join_sides(twin: Twin, how: str = "full") -> DataFrame:
    """Join both sides on the key. Columns in the result are qualified as `A.name` and `B.name`."""
    df_a, df_b = (
        twin.rows(side).withColumn("_present", lit(True)).alias(side) for side in Side
    )
    key_pairs = [(column(Side.A, name), column(Side.B, name)) for name in twin.key]
    return df_a.join(
        df_b,
        all_of(x.eqNullSafe(y) if twin.nullable_key else x == y for x, y in key_pairs),
        how,
    )


def is_missing_from(side: Side) -> Column:
    """Return a predicate for `join_sides` rows that have no match on `side`."""
    return column(side, "_present").isNull()


def differs(*names: str) -> Column:
    """Return a predicate for `join_sides` rows that differ in any of the given columns."""
    return any_of(
        ~column(Side.A, name).eqNullSafe(column(Side.B, name)) for name in names
    )


def coalesce_key_columns(key: Sequence[str]) -> list[Column]:
    """Return the key columns, coalesced across both sides."""
    return [
        coalesce(column(Side.A, name), column(Side.B, name)).alias(name) for name in key
    ]


def diff_type(twin: Twin) -> Column:
    """Build the `diff_type` column for `join_sides` rows. It is null where both sides match."""
    return (
        when(is_missing_from(Side.B), DiffType.INSERT_TO_B)
        .when(is_missing_from(Side.A), DiffType.INSERT_TO_A)
        .when(differs(*twin.values), DiffType.CONFLICT_CANDIDATE)
        .alias("diff_type")
    )


def diff_type_counts() -> dict[str, Column]:
    """Return a row count aggregate for each `diff_type`."""
    return {kind: count_if(col("diff_type") == kind) for kind in DETECTED_DIFF_TYPES}


def union_sides(twin: Twin, names: Sequence[str]) -> DataFrame:
    """Union the given columns from both sides, recording each row's source in `_side`."""
    return union_all(
        twin.rows(side).select(*literal_columns(_side=side), *columns(names))
        for side in Side
    )


def side_counts() -> list[Column]:
    """Return the `rows_a` and `rows_b` count aggregates for the output of `union_sides`."""
    return [
        count_if(col("_side") == side).alias(f"rows_{side.lower()}") for side in Side
    ]


def row_digests(
    rows: DataFrame, keep_columns: Sequence[str], fields: Sequence[StructField]
) -> DataFrame:
    """Select `keep_columns` and a single exact digest of `fields` that is independent of field order."""
    sorted_fields = sorted(fields, key=lambda field: field.name.upper())
    return rows.select(
        *columns(keep_columns), exact_digest(sorted_fields).alias(DIGEST_COLUMN)
    )


def hash_large_columns(twin: Twin, keep_columns: Sequence[str] = ()) -> Twin:
    """Replace each large string or binary column not in `keep_columns` with its SHA-256 digest."""
    candidates = set(twin.large_values).difference(keep_columns)
    names = [
        name
        for name, dtype in twin.a.dtypes
        if name in candidates and dtype in ("string", "binary")
    ]
    digests = {name: unhex(sha2(column(name), 256)) for name in names}
    return replace(twin, a=twin.a.withColumns(digests), b=twin.b.withColumns(digests))


def compact_for_shuffle(twin: Twin, keep_columns: Sequence[str] = ()) -> Twin:
    """Reduce shuffle size while preserving differences. `keep_columns` retain their original values.

    Large columns are hashed individually, and very wide rows are reduced to a single row digest.
    """
    if len(twin.values) <= MANY_COLUMNS:
        return hash_large_columns(twin, keep_columns)
    retained_columns = list(dict.fromkeys([*twin.key, *keep_columns]))
    df_a, df_b = (
        row_digests(twin.rows(side), retained_columns, twin.value_fields)
        for side in Side
    )
    return replace(twin, a=df_a, b=df_b, excluded=tuple(keep_columns), large=())


def classify_differences(twin: Twin) -> DataFrame:
    """Return the key and `diff_type` of every row that differs or is missing from one side."""
    compact = compact_for_shuffle(twin)
    return (
        join_sides(compact)
        .select(*coalesce_key_columns(twin.key), diff_type(compact))
        .filter("diff_type IS NOT NULL")
    )


def count_differences(twin: Twin) -> DataFrame:
    """Return a single row with one count column per `diff_type`."""
    return classify_differences(twin).agg(
        *(count.alias(kind) for kind, count in diff_type_counts().items())
    )


def differences(twin: Twin) -> DataFrame:
    """Return the `diff_type` and full row images, as structs `A` and `B`, for every difference.

    Narrow rows are compared in a single shuffle. Otherwise only keys and compared values are shuffled, with
    large values hashed, and a second scan fetches the full rows for the keys that differ.
    """
    if _is_bulky(twin):
        diff_keys = materialize(classify_differences(twin).drop("diff_type"))
        df_a, df_b = (
            semi_join_keys(twin.rows(side), diff_keys, twin.nullable_key)
            for side in Side
        )
        twin = replace(twin, a=df_a, b=df_b)
    row_images = [
        when(
            ~is_missing_from(side), struct(*columns(twin.rows(side).columns, side))
        ).alias(side)
        for side in Side
    ]
    return (
        join_sides(twin)
        .select(diff_type(twin), *row_images)
        .filter("diff_type IS NOT NULL")
    )


def _is_bulky(twin: Twin) -> bool:
    """Return whether full rows can be much larger than the data needed to compare them."""
    synced = {name.upper() for name in twin.synced}
    uncompared_fields = (
        field
        for side in Side
        for name, field in twin.fields(side).items()
        if name not in synced
    )
    can_compact = bool(twin.large_values) or len(twin.values) > MANY_COLUMNS
    return can_compact or any(
        is_unbounded_type(field.dataType) for field in uncompared_fields
    )


def build_state_view(twin: Twin, display_columns: Sequence[str]) -> DataFrame:
    """Return every key with its `state` and the `display_columns` from both sides as `name_a` and `name_b`."""
    compact = compact_for_shuffle(twin, display_columns)
    state = (
        when(is_missing_from(Side.A), IssueType.MISSING_IN_A)
        .when(is_missing_from(Side.B), IssueType.MISSING_IN_B)
        .when(differs(*compact.values), "DIVERGENT")
        .otherwise("IDENTICAL")
    )
    values = [
        column(side, name).alias(f"{name}_{side.lower()}")
        for name in display_columns
        for side in Side
    ]
    return join_sides(compact).select(
        *coalesce_key_columns(twin.key), state.alias("state"), *values
    )


def diff_against_digests(
    rows: DataFrame,
    remote_digests: DataFrame,
    key: Sequence[str],
    fields: Sequence[StructField],
) -> DataFrame:
    """Return side A rows that are missing or stale on side B, with a `diff_type`, using only B's `row_digests`."""
    digests = Twin(
        "digests", row_digests(rows, key, fields), remote_digests, tuple(key)
    )
    kind = when(is_missing_from(Side.B), DiffType.INSERT_TO_B).otherwise(
        DiffType.UPDATE_TO_B
    )
    stale = (
        join_sides(digests, "left")
        .filter(differs(DIGEST_COLUMN))
        .select(*columns(key, Side.A), kind.alias("diff_type"))
    )
    stale = materialize(stale)
    return join_on(
        apply_bloom_filter(rows, stale.drop("diff_type")),
        stale,
        key,
        "inner",
        null_safe=True,
    )


def diff_large_columns(twin: Twin) -> DataFrame:
    """Return one row per matched key and differing large column. Large values are shuffled as length and digest."""

    def summarise_large_columns(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                name: struct(
                    octet_length(column(name)).cast("long").alias("bytes"),
                    sha2(column(name), 256),
                )
                for name in twin.large_values
            }
        )

    def build_column_diff(name: str) -> Column:
        lengths = [
            column(side, name, "bytes").alias(f"bytes_{side.lower()}") for side in Side
        ]
        return when(
            differs(name), struct(*literal_columns(column_name=name.upper()), *lengths)
        )

    matched = join_sides(
        replace(
            twin, a=summarise_large_columns(twin.a), b=summarise_large_columns(twin.b)
        ),
        "inner",
    )
    return matched.filter(differs(*twin.large_values)).select(
        *columns(twin.key, Side.A),
        inline(array_compact(array(*map(build_column_diff, twin.large_values)))),
        (~differs(*twin.small_values)).alias("small_columns_equal"),
    )


def diff_array_columns(twin: Twin) -> DataFrame:
    """Return one row per matched key and compared array column that differs, locating the first mismatch.

    `first_position` is 1-based. For arrays of structs, `first_field` names the first differing field at
    that position; it is null if either element is out of bounds or null. If an array is null, its size
    and `first_position` are null.
    """
    array_fields = [
        field for field in twin.value_fields if isinstance(field.dataType, ArrayType)
    ]
    if not array_fields:
        raise InvalidParameter(f"{twin.name} has no compared column that holds lists")

    def build_column_diff(field: StructField) -> Column:
        a, b = (column(side, field.name) for side in Side)
        min_size = least(array_size(a), array_size(b))
        element_matches = F.slice(
            zip_with(a, b, lambda x, y: x.eqNullSafe(y)), 1, min_size
        )
        position = array_position(array_append(element_matches, False), False).cast(
            "int"
        )
        elem_a = get(a, position - 1)
        elem_b = get(b, position - 1)
        element_type = field.dataType.elementType
        names = element_type.names if isinstance(element_type, StructType) else []
        mismatches = [
            when(~elem_a.getField(name).eqNullSafe(elem_b.getField(name)), name.lower())
            for name in names
        ]
        first_field = when(
            elem_a.isNotNull() & elem_b.isNotNull(),
            coalesce(*mismatches, lit(None).cast("string")),
        )
        details = {
            "size_a": array_size(a),
            "size_b": array_size(b),
            "first_position": position,
        }
        diff_columns = literal_columns(
            column_name=field.name.upper(), **details, first_field=first_field
        )
        return when(differs(field.name), struct(*diff_columns))

    column_diffs = explode(array(*map(build_column_diff, array_fields))).alias(
        "_finding"
    )
    exploded = join_sides(twin, "inner").select(
        *columns(twin.key, Side.A), column_diffs
    )
    return exploded.filter("_finding IS NOT NULL").select(
        *columns(twin.key), "_finding.*"
    )


def diff_duplicate_counts(twin: Twin) -> DataFrame:
    """Return each distinct row whose count differs between the sides. Intended for tables without a usable key."""
    row_counts = (
        union_sides(twin, twin.synced)
        .groupBy(*columns(twin.synced))
        .agg(*side_counts())
    )
    return row_counts.withColumn("diff", col("rows_b") - col("rows_a")).filter(
        "diff != 0"
    )


def match_on_business_key(twin: Twin, business_key: Sequence[str]) -> DataFrame:
    """Match rows on a business key to find entities with a different ID on each side (state OTHER_ID)."""
    rows = union_sides(twin, [*business_key, *twin.key]).filter(
        all_of(c.isNotNull() for c in columns(business_key))
    )

    def get_id_if_unique(name: str, side: Side) -> Column:
        on_side = col("_side") == side
        return when(count_if(on_side) == 1, F.min(when(on_side, column(name)))).alias(
            f"{name}_{side.lower()}"
        )

    ids = [get_id_if_unique(name, side) for name in twin.key for side in Side]
    state = (
        when(greatest("rows_a", "rows_b") > 1, IssueType.KEY_NOT_UNIQUE)
        .when(col("rows_a") == 0, IssueType.MISSING_IN_A)
        .when(col("rows_b") == 0, IssueType.MISSING_IN_B)
        .when(
            all_of(
                column(f"{name}_a").eqNullSafe(column(f"{name}_b")) for name in twin.key
            ),
            "SAME_ID",
        )
        .otherwise("OTHER_ID")
    )
    return (
        rows.groupBy(*columns(business_key))
        .agg(*side_counts(), *ids)
        .withColumn("state", state)
    )


def estimate_differences(twin: Twin, sample_modulus: int = 8) -> DataFrame:
    """Estimate the count of each `diff_type` by sampling one in `sample_modulus` keys.

    Sampling by key hash selects the same keys on both sides, regardless of row order. For a true count n,
    the standard error is sqrt(n * (sample_modulus - 1)).
    """
    in_sample = pmod(xxhash64(*columns(twin.key)), lit(sample_modulus)) == 0
    counts = count_differences(
        replace(twin, a=twin.a.filter(in_sample), b=twin.b.filter(in_sample))
    )
    counts_by_type = counts.unpivot([], counts.columns, "diff_type", "sampled_rows")
    return counts_by_type.select(
        "diff_type", (col("sampled_rows") * sample_modulus).alias("estimated_rows")
    )
