"""Connected components, computed by running union-find on bounded partitions and iteratively merging the forests."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from evenkeel.joins import lookup_join
from evenkeel.llm.batches import ship_package
from evenkeel.llm.steps import Checkpointer

_FOREST_SCHEMA = "node long, root long"


def find_connected_components(
    checkpointer: Checkpointer, edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    `edges` is read more than once. Each iteration partitions edges by their larger endpoint to avoid skew on
    the root of a large component, runs union-find per partition, and points each node to its grandparent.
    """
    ship_package(edges.sparkSession)
    forest = edges.select(*(col(name).cast("long") for name in edges.columns)).toDF(
        "node", "root"
    )
    while (num_partitions := math.ceil(forest.count() / links_per_task)) > 1:
        partitioned = forest.mapInArrow(
            _union_find_per_batch, _FOREST_SCHEMA
        ).repartition(num_partitions, "node")
        merged = checkpointer.store(
            partitioned.mapInArrow(_union_find, _FOREST_SCHEMA).distinct()
        )
        parents = merged.groupBy("node").agg(
            F.min("root").alias("above"), count("*").alias("roots")
        )
        parents = checkpointer.store(parents.withColumnRenamed("node", "root"))
        with_grandparents = checkpointer.store(
            lookup_join(merged, parents.drop("roots"), ["root"], "left")
        )
        if (
            parents.filter("roots > 1").isEmpty()
            and with_grandparents.filter("above IS NOT NULL").isEmpty()
        ):
            return merged
        forest = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
    return checkpointer.store(
        forest.coalesce(1).mapInArrow(_union_find, _FOREST_SCHEMA)
    )


def _union_find_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch before the shuffle, reducing a high-degree node to one edge per batch."""
    for batch in batches:
        yield from _union_find(iter([batch]))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each edge's larger root to the smaller, then apply path compression."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    (left, right), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (needs_union := parent[left] != parent[right]).any():
        left = parent[left[needs_union]]
        right = parent[right[needs_union]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    is_non_root = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
