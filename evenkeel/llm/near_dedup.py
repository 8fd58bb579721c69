"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

Candidate generation avoids all-pairs expansion without truncating any bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's smallest node, which merges duplicate clusters of any size.
3. Only members that remain in different groups are compared further. Small buckets are paired directly. In
   large buckets, such as those caused by a shared template, members are joined only on their rarest shingles.
   Any similar pair must share one of these (the prefix and positional filters of Xiao et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from evenkeel.errors import InvalidParameter
from evenkeel.joins import lookup_join, apply_bloom_filter, anti_join_keys
from evenkeel.llm.batches import lengths_to_offsets, make_text_udf
from evenkeel.llm.frequent import most_frequent
from evenkeel.llm.steps import Checkpointer
from evenkeel.llm.superminhash import band_keys, shingle_sets, compute_signatures
from evenkeel.llm.union_find import find_connected_components
from evenkeel.sources.scratch import materialize

_SLICE_BYTES = 1 << 22
_COMMONEST_SHINGLES = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings.

    Two documents match if the Jaccard similarity of their shingle sets is at least `min_percent`. The
    default banding has a false-negative rate of about three in a million at 80 percent similarity, and far
    less for more similar pairs. Buckets larger than `crowd` use prefix filtering instead of direct pairing.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    crowd: int = 12

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise InvalidParameter(
                f"sizes must be positive and min_percent at most 100, got {self}"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the connected component, and that document is the one kept.
    Rows with a null `doc_id`, a null text or no words match nothing and are always kept. Duplicate rows are
    treated as one document and get the same result.
    """
    with Checkpointer(documents.sparkSession) as checkpointer:
        sketches = checkpointer.store(_compute_sketches(documents, config))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("keys").alias("keys")
        )
        nodes = checkpointer.store(nodes)
        roots = _find_components(checkpointer, documents, nodes, config)
        groups = checkpointer.store(
            _with_group(nodes.select("digest", "node"), roots).drop("node")
        )
        grouped = lookup_join(sketches.drop("keys"), groups, ["digest"], "left")
        component = when(col("doc_id").isNotNull(), coalesce("group", "doc_id"))
        is_kept = component.eqNullSafe(col("doc_id"))
        return materialize(
            grouped.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that `near_duplicate_groups` marks as `kept`, unchanged."""
    return anti_join_keys(
        documents,
        near_duplicate_groups(documents, config).filter("NOT kept").select("doc_id"),
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, config.shingle_words)
        keys = band_keys(
            compute_signatures(sets, config.bands * config.band_rows), config.bands
        )
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "keys": _to_list_array(list(keys)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_shingles long, digest binary, keys array<long>"
    sketch = make_text_udf(documents.sparkSession, sketch_batch, schema, _SLICE_BYTES)(
        "text"
    )
    return documents.select("doc_id", sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _build_shingle_sets(
    documents: DataFrame, doc_ids: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build the shingle sets for `doc_ids`.

    Shingle sets are larger than their texts, so they are recomputed on demand instead of stored for every node.
    """

    def shingle_batch(texts: pa.Array) -> pa.ListArray:
        return _to_list_array(shingle_sets(texts, config.shingle_words))

    shingle_udf = make_text_udf(
        documents.sparkSession, shingle_batch, "array<long>", _SLICE_BYTES
    )
    texts = (
        apply_bloom_filter(documents, doc_ids)
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sets = texts.join(doc_ids, "doc_id").select(
        col("doc_id").alias("node"), shingle_udf("text").alias("shingles")
    )
    return sets.withColumn("size", F.size("shingles").cast("long"))


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(values) for values in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _find_components(
    checkpointer: Checkpointer,
    documents: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the component `root` of every node that is connected to a smaller node."""
    entries = nodes.select("node", explode("keys").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("other"), count("*").alias("members")
    )
    shared_buckets = checkpointer.store(buckets.filter("members > 1").drop("members"))
    collisions = checkpointer.store(
        lookup_join(entries, shared_buckets, ["key"]).filter("node != other")
    )
    star_edges = checkpointer.store(collisions.select("node", "other").distinct())
    doc_ids = checkpointer.store(
        star_edges.select(explode(array("node", "other")).alias("doc_id")).distinct()
    )
    sets = checkpointer.store(_build_shingle_sets(documents, doc_ids, config))
    roots = find_connected_components(
        checkpointer, checkpointer.store(_verify_pairs(star_edges, sets, config))
    )

    members = checkpointer.store(
        _with_group(collisions.drop("other").join(sets.drop("shingles"), "node"), roots)
    )
    unresolved = checkpointer.store(_filter_mixed_buckets(checkpointer, members))
    is_large_bucket = col("members") > config.crowd
    postings = unresolved.filter(~is_large_bucket).withColumn("reach", col("size"))
    large_bucket_nodes = checkpointer.store(
        unresolved.filter(is_large_bucket).select("node", "group").distinct()
    )
    if not large_bucket_nodes.isEmpty():
        node_sets = checkpointer.store(
            apply_bloom_filter(sets, large_bucket_nodes.select("node")).join(
                large_bucket_nodes, "node"
            )
        )
        prefix_postings = _filter_mixed_buckets(
            checkpointer, _prefix_filter_shingles(checkpointer, node_sets, config)
        )
        postings = checkpointer.store(postings.unionByName(prefix_postings))
    pairs = checkpointer.store(_cross_group_candidate_pairs(postings, config))
    if pairs.isEmpty():
        return roots
    return find_connected_components(
        checkpointer,
        roots.union(checkpointer.store(_verify_pairs(pairs, sets, config))),
    )


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("group", coalesce("root", "node"))
        .drop("root")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold.

    Only the `other` join key may be skewed.
    """
    other_sets = sets.selectExpr(
        "node AS other", "shingles AS other_shingles", "size AS other_size"
    )
    with_other = lookup_join(
        pairs, apply_bloom_filter(other_sets, pairs.select("other")), ["other"]
    )
    joined = with_other.join(apply_bloom_filter(sets, pairs.select("node")), "node")
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    threshold = config.min_percent * (col("size") + col("other_size"))
    return joined.filter((100 + config.min_percent) * overlap >= threshold).select(
        "node", "other"
    )


def _filter_mixed_buckets(checkpointer: Checkpointer, entries: DataFrame) -> DataFrame:
    """Keep entries whose key spans multiple groups, adding the bucket's size `members` and largest group `main`."""
    group_counts = entries.groupBy("key", "group").count()
    buckets = group_counts.groupBy("key").agg(
        count("*").alias("groups"),
        F.sum("count").alias("members"),
        max_by("group", struct("count", "group")).alias("main"),
    )
    return lookup_join(
        entries,
        checkpointer.store(buckets.filter("groups > 1").drop("groups")),
        ["key"],
    )


def _prefix_filter_shingles(
    checkpointer: Checkpointer, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return postings for each set's prefix: its rarest shingles, whose `reach` can still meet the threshold.

    `reach` is an upper bound on the overlap, counting the shingle and all more frequent ones in its set.
    The most frequent shingles, which make up the bulk of a template, are ranked within the row using a
    top-k list. Only the remaining shingles are shuffled to join with their counts.
    """
    counts = sets.select(explode("shingles").alias("key")).groupBy("key").count()
    repeated = checkpointer.store(counts.filter("count > 1"))
    frequency_order = [desc("count"), "key"]
    top_keys = most_frequent(repeated, _COMMONEST_SHINGLES)
    top_shingles = expr(f"array({', '.join(f'{key}L' for key in top_keys)})").cast(
        "array<long>"
    )
    with_common = sets.withColumn("common", array_intersect(top_shingles, "shingles"))
    min_overlap = ceil(config.min_percent * col("size") / 100)

    common_in_prefix = F.slice("common", min_overlap.cast("int"), _COMMONEST_SHINGLES)
    common = with_common.select(
        "node", "group", "size", posexplode(common_in_prefix).alias("beyond", "key")
    )
    common = common.withColumn("reach", min_overlap + col("beyond")).drop("beyond")

    with_count = with_common.withColumn("commoner", F.size("common"))
    rare = with_count.withColumn(
        "key", explode(array_except("shingles", "common"))
    ).drop("shingles", "common")
    max_overlap = col("commoner") + row_number().over(
        Window.partitionBy("node").orderBy(*frequency_order)
    )
    ranked = (
        lookup_join(rare, repeated, ["key"])
        .withColumn("reach", max_overlap)
        .filter(col("reach") >= min_overlap)
    )
    return checkpointer.store(common.unionByName(ranked.drop("commoner", "count")))


def _cross_group_candidate_pairs(
    postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair nodes from different groups that share a key and whose overlap bound `reach` meets the threshold.

    A key's largest group is never joined with itself. At least one entry in each pair must be `early`, meaning
    its `reach` is enough to match a set of its own size. This must hold for the smaller set of a similar pair.
    """
    entries = postings.withColumn(
        "early", config.reached(col("reach"), col("size"), col("size"))
    )
    early_key = explode(
        when(col("early"), lit([True, False])).otherwise(lit([True]))
    ).alias("early")
    probe = struct("node", "group", "size", "reach").alias("seeker")
    probes = entries.filter("group != main").select("key", probe, early_key)
    joined = lookup_join(entries, probes, ["key", "early"]).filter(
        "group = main OR seeker.group < group"
    )
    can_match = config.reached(
        least("reach", "seeker.reach"), col("size"), col("seeker.size")
    )
    return (
        joined.filter(can_match).selectExpr("node", "seeker.node AS other").distinct()
    )
