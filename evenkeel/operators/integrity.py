"""Row-level referential integrity: orphan rows, missing parents and dependency-safe load order.

A foreign key with a null in any column references no row and is never a violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from evenkeel.codes import Side
from evenkeel.frames import union_all
from evenkeel.functions.columns import all_of, column, columns, literal_columns
from evenkeel.joins import join_on, lookup_join
from evenkeel.model import ForeignKey, TableSpec
from evenkeel.operators.compare import union_sides
from evenkeel.operators.graph import ancestors, connected_components, load_levels
from evenkeel.sources.scratch import materialize
from evenkeel.twin import Twin


def get_new_rows(twin: Twin) -> DataFrame:
    """Return side A rows whose key is missing from side B."""
    return join_on(
        twin.a,
        twin.b.select(*columns(twin.key)),
        twin.key,
        "left_anti",
        twin.nullable_key,
    )


def find_orphans(child: Twin, foreign_key: ForeignKey, parent: Twin) -> DataFrame:
    """Return child rows whose parent is missing on their `side`, and whether that parent exists `on_other_side`.

    Rows are identified by the `child_key` and `parent_key` structs. An aggregation finds the dangling keys
    first, so child rows are shuffled only when there are many such keys.
    """
    child_key = struct(*columns(child.key)).alias("child_key")
    fk_values = union_all(
        _select_fk_values(
            child.rows(s), foreign_key, parent, child_key, *literal_columns(_from=s)
        )
        for s in Side
    )
    all_keys = union_all([fk_values.drop("child_key"), union_sides(parent, parent.key)])

    def get_side_if_dangling(side: Side) -> Column:
        return when(
            (count_if(F.col("_from") == side) > 0)
            & (count_if(F.col("_side") == side) == 0),
            side,
        )

    key_status = all_keys.groupBy(*columns(parent.key)).agg(
        array(*map(get_side_if_dangling, Side)).alias("_from"),
        (count("_side") > 0).alias("on_other_side"),
    )
    dangling_keys = materialize(
        key_status.withColumn("_from", explode("_from")).filter("_from IS NOT NULL")
    )
    return lookup_join(fk_values, dangling_keys, [*parent.key, "_from"]).select(
        F.col("_from").alias("side"),
        "child_key",
        struct(*columns(parent.key)).alias("parent_key"),
        "on_other_side",
    )


def violation_counts(child: Twin, foreign_key: ForeignKey, parent: Twin) -> DataFrame:
    """Return one row of `find_orphans` counts, where side A is the state before a write and side B the state after.

    A violation is new unless the same row was already an orphan with the same foreign key value.
    """
    violations = (
        find_orphans(child, foreign_key, parent)
        .groupBy("child_key", "parent_key")
        .agg(
            bool_or(F.col("side") == Side.A).alias("before"),
            bool_or(F.col("side") == Side.B).alias("after"),
        )
    )
    return violations.agg(
        count_if("before").alias("violations_before"),
        count_if("after").alias("violations_after"),
        count_if(~F.col("before")).alias("new_violations"),
    )


def find_missing_parents(
    inserts: DataFrame, foreign_keys: Sequence[ForeignKey], parent: Twin
) -> DataFrame:
    """Return the `parent` keys that are referenced by `inserts` but missing from side B.

    `waiting_rows` is the number of references, and `rows_on_a` is 0 unless side A has the parent row to copy.
    """
    fk_values = union_all(
        _select_fk_values(inserts, foreign_key, parent) for foreign_key in foreign_keys
    )
    required_keys = fk_values.groupBy(*columns(parent.key)).agg(
        count("*").alias("waiting_rows")
    )
    return _find_keys_missing_on_b(required_keys, parent)


def find_missing_ancestors(
    inserts: DataFrame,
    child: TableSpec,
    specs: Mapping[str, TableSpec],
    twins: Mapping[str, Twin],
) -> dict[str, DataFrame]:
    """Return, for each table in `twins`, the keys to add to side B before loading the child rows in `inserts`.

    Foreign keys are followed transitively on side A, through rows missing from B. `distance` is the
    shortest path length from an inserted row, and `rows_on_a` is 0 unless A has the row to copy.
    """
    field_names = {name: f"table_{position}" for position, name in enumerate(twins)}

    def build_node_id(table: str, key: Sequence[str]) -> Column:
        """Build a struct with one field per table, holding the key for `table` and null for the others."""
        key_struct = struct(*columns(key))
        return struct(
            *(
                (key_struct if name == table else lit(None))
                .cast(_key_type(twins[name]))
                .alias(field_name)
                for name, field_name in field_names.items()
            )
        )

    def explode_parents(spec: TableSpec) -> Column:
        fks = [fk for fk in spec.foreign_keys if fk.parent in twins]
        return explode(
            array(
                *(
                    when(_is_fk_not_null(fk), build_node_id(fk.parent, fk.columns))
                    for fk in fks
                )
            )
        )

    starts = inserts.select(explode_parents(child).alias("node")).dropna()
    edges = [
        get_new_rows(twin).select(
            build_node_id(name, twin.key).alias("child"),
            explode_parents(specs[name]).alias("parent"),
        )
        for name, twin in twins.items()
        if any(fk.parent in twins for fk in specs[name].foreign_keys)
    ]
    reachable = (
        ancestors(starts, union_all(edges))
        if edges
        else starts.distinct().withColumn("distance", lit(0))
    )

    def find_missing_keys(name: str) -> DataFrame:
        rows = reachable.filter(column("node", field_names[name]).isNotNull())
        keys = rows.select(
            *columns(twins[name].key, "node", field_names[name]),
            (F.col("distance") + 1).alias("distance"),
        )
        return _find_keys_missing_on_b(keys, twins[name])

    return {name: find_missing_keys(name) for name in twins}


def assign_insert_waves(twin: Twin, self_fk: ForeignKey) -> DataFrame:
    """Return the key and insert `wave` of each new row in a self-referencing table, with parents before children.

    Rows in a cycle and their descendants have a null wave and can only be loaded with the constraint deferred.
    """
    new_rows = materialize(
        get_new_rows(twin).select(
            _key_to_node(twin.key).alias("node"),
            _key_to_node(self_fk.columns).alias("parent"),
        )
    )
    references = new_rows.filter("node != parent").withColumnRenamed("node", "child")
    dependencies = lookup_join(
        references, new_rows.selectExpr("node AS parent"), ["parent"], "left_semi"
    )
    waves = load_levels(new_rows.select("node"), dependencies)
    return waves.select(
        *_node_to_key_columns(twin),
        F.col("level").alias("wave"),
        isnull("level").alias("needs_deferral"),
    )


def assign_commit_groups(twin: Twin, self_fk: ForeignKey) -> DataFrame:
    """Split the rows from both sides of a self-referencing table into independent groups (connected components)."""
    edge_columns = [
        _key_to_node(twin.key).alias("child"),
        _key_to_node(self_fk.columns).alias("parent"),
    ]
    references = union_all(twin.rows(side).select(*edge_columns) for side in Side)
    nodes = materialize(
        references.groupBy(F.col("child").alias("node")).agg(
            (count("*") == 1).alias("one_sided")
        )
    )
    edges = lookup_join(
        references.dropna(), nodes.selectExpr("node AS parent"), ["parent"], "left_semi"
    )
    members = connected_components(nodes, edges).withColumnRenamed(
        "component", "group_id"
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_if("one_sided").alias("one_sided_rows")
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        *_node_to_key_columns(twin), *group_stats.columns
    )


def _select_keys(twin: Twin, side: Side) -> DataFrame:
    return twin.rows(side).select(*columns(twin.key))


def _key_type(twin: Twin) -> StructType:
    return StructType(twin.key_fields).toNullable()


def _is_fk_not_null(foreign_key: ForeignKey) -> Column:
    return all_of(col.isNotNull() for col in columns(foreign_key.columns))


def _select_fk_values(
    rows: DataFrame, foreign_key: ForeignKey, parent: Twin, *extra_columns: Column
) -> DataFrame:
    """Select non-null foreign key values, aliased to the parent's key column names."""
    renamed = [
        column(fk_col).alias(key_col)
        for fk_col, key_col in zip(foreign_key.columns, parent.key, strict=True)
    ]
    return rows.filter(_is_fk_not_null(foreign_key)).select(*renamed, *extra_columns)


def _find_keys_missing_on_b(required_keys: DataFrame, parent: Twin) -> DataFrame:
    missing_keys = required_keys.join(
        _select_keys(parent, Side.B), list(parent.key), "left_anti"
    )
    joined = missing_keys.join(
        _select_keys(parent, Side.A).withColumn("_on_a", lit(True)),
        list(parent.key),
        "left",
    )
    return joined.groupBy(*columns(required_keys.columns)).agg(
        count("_on_a").alias("rows_on_a")
    )


def _key_to_node(names: Sequence[str]) -> Column:
    """Combine key columns into a node ID. A single column is used as is: it aggregates much faster than a struct."""
    if len(names) == 1:
        return column(names[0])
    return struct(
        *(column(name).alias(f"part_{position}") for position, name in enumerate(names))
    )


def _node_to_key_columns(twin: Twin) -> list[Column]:
    if len(twin.key) == 1:
        return [F.col("node").alias(twin.key[0])]
    return [
        column("node", f"part_{position}").alias(name)
        for position, name in enumerate(twin.key)
    ]
