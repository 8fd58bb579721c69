"""Find the foreign key ancestors that must be synced with a table, and enroll those not yet configured."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from evenkeel.codes import Direction, IssueType
from evenkeel.frames import union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.joins import lookup_join, with_shuffle_hint
from evenkeel.model import AUTO_FK_LINEAGE, TableConfig
from evenkeel.operators.graph import ancestors, graph_join
from evenkeel.plans.configuration import as_columns, is_active, is_enabled
from evenkeel.plans.dictionary import get_foreign_key_links
from evenkeel.session import run_in_parallel


def find_required_tables(
    requests_df: DataFrame, dictionary: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Expand `requests_df(run_id, table_name)` to all ancestors, each with its `distance` from the nearest requested table.

    The graph is traversed once per distinct table name, regardless of how many runs request it.
    """
    start_nodes_df = requests_df.selectExpr("table_name", "table_name AS node")
    lineage_df = ancestors(start_nodes_df, get_foreign_key_links(dictionary), max_depth)
    run_lineage_df = lookup_join(
        requests_df.select("run_id", "table_name"), lineage_df, ["table_name"]
    )
    return run_lineage_df.groupBy("run_id", col("node").alias("table_name")).agg(
        F.min("distance").alias("distance")
    )


def find_ancestor_issues(dictionary: DataFrame, configuration: DataFrame) -> DataFrame:
    """Return `table_name`, `issue_type` and `sync_direction` for unconfigured or inactive ancestors of enabled tables.

    An unconfigured ancestor is FK_PARENT_ENROLLED. It inherits the direction of its nearest active
    descendants if they agree, and is BIDIRECTIONAL otherwise. An inactive parent is only reported,
    as FK_PARENT_DISABLED.
    """
    edges_df = (
        get_foreign_key_links(dictionary)
        .filter("child != parent")
        .select("child", "parent")
    )
    configured_df = configuration.withColumnRenamed("table_name", "node")
    unconfigured_edges_df = graph_join(
        edges_df, configured_df.selectExpr("node AS parent"), "parent", "left_anti"
    )
    traversals = [
        partial(ancestors, configured_df.filter(is_enabled()).select("node"), edges_df),
        partial(
            ancestors,
            configured_df.filter(is_active()).select("node", "sync_direction"),
            unconfigured_edges_df,
        ),
    ]
    required_df, directions_df = run_in_parallel(dictionary.sparkSession, traversals)

    inherited_df = directions_df.groupBy("node").agg(
        when(count("*") == 1, F.min("sync_direction")).alias("inherited")
    )
    enrolled_df = (
        required_df.join(with_shuffle_hint(configured_df), "node", "left_anti")
        .join(with_shuffle_hint(inherited_df), "node", "left")
        .select(
            "node",
            *literal_columns(issue_type=IssueType.FK_PARENT_ENROLLED),
            coalesce("inherited", lit(Direction.BIDIRECTIONAL)).alias("sync_direction"),
        )
    )
    parents_df = edges_df.join(
        with_shuffle_hint(required_df.selectExpr("node AS child")), "child", "left_semi"
    ).selectExpr("parent AS node")
    disabled_df = (
        configured_df.filter(~is_active())
        .join(with_shuffle_hint(parents_df.distinct()), "node", "left_semi")
        .select("node", *literal_columns(issue_type=IssueType.FK_PARENT_DISABLED))
    )
    return union_all([enrolled_df, disabled_df]).withColumnRenamed("node", "table_name")


def build_enrolled_configuration(issues_df: DataFrame) -> DataFrame:
    """Build configuration rows for the tables that `find_ancestor_issues` marks as enrolled."""
    defaults = as_columns(TableConfig(updated_by=AUTO_FK_LINEAGE))
    del defaults["sync_direction"]
    enrolled_df = issues_df.filter(col("issue_type") == IssueType.FK_PARENT_ENROLLED)
    return enrolled_df.select("table_name", "sync_direction").withColumns(defaults)
