"""Ancestors, load levels and connected components over `edges(child, parent)`, for table and row graphs.

Pointer jumping doubles the distance covered per iteration, so a chain of a million edges takes dozens of
iterations rather than a million. Levels and ancestors fall back to one edge per iteration only where paths
branch and overlap. Each iteration is checkpointed to a table, high-degree nodes (hubs) are salted, and graph
data is never broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from evenkeel.frames import union_all
from evenkeel.joins import (
    estimated_bytes,
    fits_broadcast,
    join_on,
    lookup_join,
    compute_hot_key_salts,
    with_shuffle_hint,
)
from evenkeel.session import run_in_parallel
from evenkeel.sources.scratch import IterationCheckpoint, materialize

# Walks around a cycle grow without bound, so lengths are capped at this value, which no real path reaches.
_INFINITY = 2**60

# Pruning converged components costs about one iteration, so wait until the active node count drops by this factor.
_SHRINK_FACTOR = 2

# Up to this size on disk, running an iteration in a single task is faster than scheduling its shuffles.
_TINY_BYTES = 1 << 20


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes(node, ...)`: the smallest node in its weakly connected component.

    Hubs are detected once up front. Whenever the active node count has dropped enough, converged
    components and their edges are pruned from later iterations.
    """
    non_loop_edges = edges.filter(col("child") != col("parent"))
    both_directions = array(
        *(
            _node_via_struct(node, via)
            for node, via in [("child", "parent"), ("parent", "child")]
        )
    )
    neighbours = materialize(non_loop_edges.select(inline(both_directions)).distinct())
    hubs = {} if _is_tiny(neighbours) else compute_hot_key_salts(neighbours, ["via"])
    initial_labels = _group_by_key(neighbours, "node").agg(
        least("node", F.min("via")).alias("component")
    )
    labels = IterationCheckpoint(initial_labels)
    converged = []
    baseline_count = labels.advance(initial_labels, lit(True))
    while active_count := labels.advance(
        _lower_labels(labels.rows, neighbours, hubs), col("restless")
    ):
        if active_count * _SHRINK_FACTOR <= baseline_count and not _is_tiny(neighbours):
            active_labels = materialize(
                labels.rows.filter("restless")
                .selectExpr("before", "true AS busy")
                .distinct()
            )
            flagged = materialize(
                graph_join(labels.rows, active_labels, "before", "left")
            )
            converged.append(flagged.filter("busy IS NULL"))
            labels.rows, baseline_count = flagged.filter("busy"), active_count
            neighbours = materialize(
                graph_join(neighbours, labels.rows.select("node"), "node", "left_semi")
            )
    labelled = nodes.join(
        with_shuffle_hint(
            union_all([*converged, labels.rows]).select("node", "component")
        ),
        "node",
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _is_tiny(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= _TINY_BYTES and fits_broadcast(rows)


def _group_by_key(rows: DataFrame, *key: Column | str) -> GroupedData:
    """Group by `key`, coalescing tiny inputs to one partition to save a Spark job per iteration."""
    return (rows.coalesce(1) if _is_tiny(rows) else rows).groupBy(*key)


def graph_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salts: dict[int, int] | None = None,
) -> DataFrame:
    """Join like `lookup_join` but without broadcasting, which would route the graph through the driver each iteration.

    Two tiny inputs are joined in a single task. Otherwise a shuffle join is used, with hot keys salted.
    """
    if _is_tiny(rows) and _is_tiny(lookup):
        return join_on(
            rows.coalesce(1),
            lookup.coalesce(1).hint("shuffle_hash"),
            [key],
            how,
            null_safe=False,
        )
    salts = compute_hot_key_salts(rows, [key]) if salts is None else salts
    return lookup_join(rows, with_shuffle_hint(lookup), [key], how, salts=salts)


def _node_via_struct(node: str, via: str) -> Column:
    return struct(col(node).alias("node"), col(via).alias("via"))


def _lower_labels(
    labels: DataFrame, neighbours: DataFrame, hubs: dict[int, int]
) -> DataFrame:
    """Run one iteration of Shiloach-Vishkin style hooking and shortcutting.

    Each node takes the minimum label of its neighbours and its current representative, and propagates it
    to itself and that representative. `before` is the node's previous label, and `restless` marks it as
    active if it saw any other label. Nodes sharing a label form a complete component once none is active.
    """
    label_edges = labels.selectExpr("node", "component AS via", "component AS before")
    label_lookup = labels.selectExpr("node AS via", "component")
    salts = (
        hubs
        if _is_tiny(label_lookup)
        else compute_hot_key_salts(label_edges, ["via"]) | hubs
    )
    adjacent_labels = graph_join(
        union_all([neighbours, label_edges]), label_lookup, "via", salts=salts
    )
    min_labels = _group_by_key(adjacent_labels, "node").agg(
        expr("min(component) AS offer"),
        expr("min(before) AS before"),
        expr(
            "min(component) != min(before) OR max(component) != min(before) AS restless"
        ),
    )
    targets_expr = "stack(2, node, before, restless, before, NULL, false) AS (node, before, restless)"
    candidate_labels = min_labels.selectExpr(targets_expr, "offer")
    return _group_by_key(candidate_labels, "node").agg(
        F.min("offer").alias("component"),
        F.min("before").alias("before"),
        F.max("restless").alias("restless"),
    )


def load_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a topological `level` to `nodes(node, ...)`: 0 for roots, otherwise the maximum parent level plus 1.

    The level is null for nodes in a cycle, including self-loops, and for all their descendants.
    """
    walks = IterationCheckpoint(_edges_to_walks(edges))
    # Stop when an iteration ends no walk: every open walk then leads to another, so none can ever end.
    while walks.advance(_contract_walks(walks.rows, F.max), col("ended")):
        pass
    max_spans = walks.rows.groupBy("node").agg(
        F.max("span").alias("_span"), (count("top") > 0).alias("_endless")
    )
    level = when(col("_endless"), None).otherwise(coalesce("_span", lit(0))).cast("int")
    return (
        nodes.join(with_shuffle_hint(max_spans), "node", "left")
        .withColumn("level", level)
        .drop("_span", "_endless")
    )


def ancestors(
    starts: DataFrame, edges: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Return the ancestors of `starts(node, ...)`, with the shortest path length as `distance`.

    The start nodes are included at distance 0. Any additional columns in `starts` identify independent
    searches, each with its own result rows.
    """
    spark = starts.sparkSession
    search_columns = [name for name in starts.columns if name != "node"]
    limit = _INFINITY if max_distance is None else max_distance
    initial_frontier = starts.distinct().selectExpr(
        "*", "0L AS distance", "true AS closer"
    )
    direct_edges, initial_frontier = run_in_parallel(
        spark, [partial(_edges_to_walks, edges), partial(materialize, initial_frontier)]
    )
    visited = IterationCheckpoint(initial_frontier)
    walks = IterationCheckpoint(direct_edges)
    expanding = contracting = True
    while expanding:
        hops = direct_edges.unionByName(
            walks.rows.filter("span > 1").select(*direct_edges.columns)
        )
        steps = [
            partial(
                visited.advance,
                _expand_frontier(visited.rows, search_columns, hops, limit),
                col("closer"),
            )
        ]
        if contracting:
            shortcuts = _contract_walks(walks.rows, F.min).filter("top IS NOT NULL")
            steps.append(partial(walks.advance, shortcuts, col("span") < limit))
        expanding, *open_walk_counts = run_in_parallel(spark, steps)
        contracting = any(open_walk_counts)
    return visited.rows.select(*search_columns, "node", col("distance").cast("int"))


def _expand_frontier(
    visited: DataFrame, search_columns: list[str], hops: DataFrame, limit: int
) -> DataFrame:
    """Relax direct edges from nodes whose distance just improved, and the latest shortcuts from all visited nodes."""
    candidates = (
        graph_join(visited, hops, "node")
        .filter("closer OR span > 1")
        .selectExpr(*search_columns, "top AS node", "distance + span AS distance")
        .filter(col("distance") <= limit)
    )
    current = visited.selectExpr(
        *search_columns, "node", "distance", "distance AS before"
    )
    improved = ~F.min("distance").eqNullSafe(F.min("before"))
    by_node = _group_by_key(union_all([current, candidates]), *search_columns, "node")
    return by_node.agg(F.min("distance").alias("distance"), improved.alias("closer"))


def _edges_to_walks(edges: DataFrame) -> DataFrame:
    """Convert edges to walks of length `span` from `node` to `top`. `top` becomes null once a walk ends at a root."""
    valid_edges = edges.select("child", "parent").dropna().distinct()
    return materialize(
        valid_edges.selectExpr("child AS node", "parent AS top", "1L AS span")
    )


def _contract_walks(walks: DataFrame, span_agg: Callable[[str], Column]) -> DataFrame:
    """Run one iteration of Miller-Reif style rake and compress. The number of open walks never increases.

    A walk ends if its `top` node has no open walks, is extended if that node has exactly one, and is
    otherwise unchanged. Walks with the same endpoints are deduplicated, using `span_agg` to pick the span.
    """
    endpoint_stats = _group_by_key(walks, col("node").alias("top")).agg(
        expr("count(top) AS exits"),
        expr("min(top) AS exit"),
        expr("min(span) FILTER (WHERE top IS NOT NULL) AS exit_span"),
        expr("min(span) FILTER (WHERE top IS NULL) AS root_span"),
    )
    open_walks = graph_join(
        walks.filter("top IS NOT NULL").select("node", "top", "span"),
        endpoint_stats,
        "top",
        "left",
    )
    extend_expr = f"exits > 0, if(exits = 1, exit, top), least(span + if(exits = 1, exit_span, 0), {_INFINITY})"
    to_root_expr = f"coalesce(exits, 0) <= 1, NULL, least(span + coalesce(root_span, 0), {_INFINITY})"
    extended = open_walks.selectExpr(
        "node",
        f"stack(2, {extend_expr}, {to_root_expr}) AS (applies, top, span)",
        "coalesce(exits, 0) = 0 AS ended",
    )
    finished = walks.filter("top IS NULL").select("node", "top", "span")
    by_endpoints = _group_by_key(
        union_all([extended.filter("applies"), finished]), "node", "top"
    )
    return by_endpoints.agg(
        span_agg("span").alias("span"), F.max("ended").alias("ended")
    )
