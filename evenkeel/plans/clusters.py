"""Group tables into clusters that are published together, and compute the load order within each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    sort_array,
    when,
)

from evenkeel.codes import CycleHandling, IssueType, Severity
from evenkeel.frames import union_all
from evenkeel.joins import with_shuffle_hint
from evenkeel.operators.graph import connected_components, graph_join, load_levels
from evenkeel.operators.ranking import with_row_number, with_group_row_number
from evenkeel.plans.configuration import is_active
from evenkeel.plans.dictionary import get_foreign_key_links
from evenkeel.plans.lineage import build_enrolled_configuration, find_ancestor_issues
from evenkeel.plans.structure import find_structural_issues
from evenkeel.session import run_in_parallel
from evenkeel.sources.scratch import materialize


def rank_clusters(dictionary_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return each table in `tables_df(table_name, priority)` with its cluster's name, size, mean priority and rank."""
    nodes_df = tables_df.selectExpr("table_name AS node", "priority")
    members_df = materialize(
        connected_components(
            nodes_df,
            _filter_links_to_nodes(get_foreign_key_links(dictionary_df), nodes_df),
        )
    )
    clusters_df = with_row_number(
        _aggregate_clusters(members_df), ["avg_priority", "component"], "cluster_rank"
    )
    return graph_join(members_df, clusters_df, "component").selectExpr(
        "node AS table_name",
        "component AS cluster_name",
        "cluster_size",
        "avg_priority",
        "cluster_rank",
    )


def compute_load_order(dictionary_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return each table's `load_level` and its number of distinct parents.

    The level is null for tables in or downstream of a cycle. A self-referencing table counts as a cycle, as it
    does in a database that checks constraints row by row.
    """
    nodes_df = tables_df.selectExpr("table_name AS node")
    links_df = _filter_links_to_nodes(get_foreign_key_links(dictionary_df), nodes_df)
    parent_counts_df = links_df.groupBy(col("child").alias("node")).agg(
        count_distinct("parent").alias("parents")
    )
    levels_df = load_levels(nodes_df, links_df).join(
        with_shuffle_hint(parent_counts_df), "node", "left"
    )
    return levels_df.selectExpr(
        "node AS table_name",
        "level AS load_level",
        "int(coalesce(parents, 0)) AS parent_count",
    )


def find_cycle_dependent_tables(
    dictionary_df: DataFrame,
    tables_df: DataFrame,
    cycle_handling: CycleHandling = CycleHandling.DISABLE_FK,
) -> DataFrame:
    """Return the tables without a `load_level`, in a deterministic order per cluster, with the cluster's cycle issue.

    A blocking cycle excludes the whole cluster, so its other tables are then listed too, without a `cycle_order`.
    """
    members_df = _with_component_and_level(
        get_foreign_key_links(dictionary_df), tables_df.selectExpr("table_name AS node")
    )
    clusters_df = members_df.groupBy("component").agg(
        count("*").alias("cluster_size"), _cycle_issue(cycle_handling)
    )
    is_cycle_dependent = isnull("level")
    is_blocked = col("cycle_issue") == IssueType.FK_CYCLE_NOT_DEFERRABLE
    affected_df = graph_join(members_df, clusters_df, "component").filter(
        is_cycle_dependent | is_blocked
    )
    return with_group_row_number(
        affected_df, ["component"], [is_cycle_dependent.desc(), "node"], "place"
    ).selectExpr(
        "node AS table_name",
        "component AS cluster_name",
        "cluster_size",
        "if(level IS NULL, place, NULL) AS cycle_order",
        "cycle_issue AS issue_type",
    )


def build_run_plan(
    dictionary_df: DataFrame,
    config_df: DataFrame,
    cycle_handling: CycleHandling = CycleHandling.DISABLE_FK,
) -> DataFrame:
    """Build the plan for a full run, with one row per active or newly enrolled table.

    `action` is RUN or EXCLUDE, with the blocking issue types in `excluded_for`. Tables that run have a
    `run_order`: clusters by mean priority, and within each, parents first and cycle-dependent tables last.
    A run writes all rows of a table in one step, so self-references do not count as cycles here.
    """
    enrolled_df = build_enrolled_configuration(
        find_ancestor_issues(dictionary_df, config_df)
    )
    tables_df = materialize(
        union_all(
            [
                config_df.filter(is_active()).withColumn("origin", lit("CONFIGURED")),
                enrolled_df.withColumn("origin", lit("ENROLLED")),
            ]
        )
    )
    blocking_issues_df = find_structural_issues(dictionary_df, tables_df).filter(
        col("severity") == Severity.BLOCKING
    )
    issue_types = array_join(sort_array(collect_set("issue_type")), ",")
    exclusions_df = blocking_issues_df.groupBy("table_name").agg(
        issue_types.alias("excluded_for")
    )
    checked_df = materialize(
        tables_df.join(
            with_shuffle_hint(exclusions_df), "table_name", "left"
        ).withColumnRenamed("table_name", "node")
    )

    members_df = _with_component_and_level(
        get_foreign_key_links(dictionary_df).filter("child != parent"),
        checked_df.filter("excluded_for IS NULL"),
    )
    clustered_df = graph_join(
        members_df,
        _aggregate_clusters(members_df, _cycle_issue(cycle_handling)),
        "component",
    )
    cycle_exclusion = when(
        col("cycle_issue") == IssueType.FK_CYCLE_NOT_DEFERRABLE, col("cycle_issue")
    )
    plan_df = union_all(
        [
            clustered_df.withColumn("excluded_for", cycle_exclusion),
            checked_df.filter("excluded_for IS NOT NULL"),
        ]
    )

    is_runnable = isnull("excluded_for")
    order_by = [
        is_runnable.desc(),
        "avg_priority",
        "component",
        asc_nulls_last("level"),
        "node",
    ]
    return with_row_number(plan_df, order_by, "place").select(
        col("node").alias("table_name"),
        "origin",
        "sync_direction",
        when(is_runnable, "RUN").otherwise("EXCLUDE").alias("action"),
        "excluded_for",
        col("component").alias("cluster_name"),
        "cluster_size",
        "avg_priority",
        "cycle_issue",
        col("level").alias("load_level"),
        when(is_runnable, col("place")).alias("run_order"),
    )


def _filter_links_to_nodes(links_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    outgoing_links_df = links_df.join(
        with_shuffle_hint(nodes_df.selectExpr("node AS child")), "child", "left_semi"
    )
    return graph_join(
        outgoing_links_df, nodes_df.selectExpr("node AS parent"), "parent", "left_semi"
    )


def _with_component_and_level(links_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add each node's `component`, its `level`, and whether all its foreign keys are `deferrable`."""
    links_df = materialize(_filter_links_to_nodes(links_df, nodes_df))
    graph_jobs = [
        partial(connected_components, nodes_df, links_df),
        partial(load_levels, nodes_df.select("node"), links_df),
    ]
    components_df, levels_df = run_in_parallel(nodes_df.sparkSession, graph_jobs)
    deferrable_df = links_df.groupBy(col("child").alias("node")).agg(
        bool_and("is_deferrable").alias("deferrable")
    )
    return materialize(
        components_df.join(with_shuffle_hint(levels_df), "node").join(
            with_shuffle_hint(deferrable_df), "node", "left"
        )
    )


def _aggregate_clusters(members_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    aggregates = [
        count("*").alias("cluster_size"),
        avg("priority").alias("avg_priority"),
        *extra_aggregates,
    ]
    return members_df.groupBy("component").agg(*aggregates)


def _cycle_issue(cycle_handling: CycleHandling) -> Column:
    """Aggregate a cluster's `level` and `deferrable` values into its issue type; null if no table depends on a cycle."""
    is_blocking = CycleHandling(cycle_handling) is CycleHandling.BLOCK
    non_deferrable_issue = (
        IssueType.FK_CYCLE_NOT_DEFERRABLE
        if is_blocking
        else IssueType.FK_CYCLE_HANDLED_BY_DISABLE
    )
    all_deferrable = bool_and(when(isnull("level"), col("deferrable")))
    return (
        when(all_deferrable, IssueType.FK_CYCLE_DEFERRABLE)
        .when(~all_deferrable, non_deferrable_issue)
        .alias("cycle_issue")
    )
