"""Detect short benchmark items in long documents, using only Spark expressions.

Jaccard similarity approaches zero when a document is much longer than an item, but containment does not: each
of an item's smallest shingle hashes appears in a document with probability equal to the containment. Items are
therefore indexed by their bottom-k MinHash sketches. As in LSH Ensemble (Zhu et al., 2016), they are
partitioned by size, and each partition is tuned to its own bounds:

- k exceeds the number of missing shingles allowed for the largest item, so there are no false negatives;
- a document probes a partition only with hashes up to the partition's maximum sketch hash, and only if it has
  enough shingles to contain the smallest item.

Candidates are then verified against the actual shingles. The search scans the corpus once, and only candidate
documents are shingled again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from evenkeel.errors import InvalidParameter
from evenkeel.functions.columns import any_of
from evenkeel.joins import join_on, lookup_join, apply_bloom_filter, anti_join_keys
from evenkeel.llm.expressions import extract_matches, null_to_empty, index_range
from evenkeel.llm.steps import Checkpointer
from evenkeel.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it contains at least `min_percent` of the item's distinct shingles.

    A shingle is `shingle_words` consecutive words, and words are lowercased runs of letters and digits.
    Shorter items form a single shingle, but those under `min_item_words` are ignored as they occur by chance.
    Item hashes are broadcast if their count is at most `max_broadcast_hashes`; otherwise a shuffle join is used.
    """

    shingle_words: int = 5
    min_percent: int = 80
    min_item_words: int = 4
    max_broadcast_hashes: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.min_item_words) < 1
        ):
            raise InvalidParameter(
                f"sizes must be positive and min_percent at most 100, got {self}"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Match documents against `benchmark(item_id, text)`, returning `doc_id`, `item_id` and `containment` per pair.

    Null and empty texts never match. Rows with the same `doc_id`, including null, are treated as one
    document. For items with the same `item_id`, the highest containment is reported.
    """
    texts = documents.select("doc_id", "text")
    with Checkpointer(documents.sparkSession) as checkpointer:
        items = checkpointer.store(_prepare_benchmark_items(benchmark, rule))
        # There is one partition per shingle width and power-of-two size bound.
        partitions = (
            items.groupBy("width", "size_bound")
            .agg(
                F.min("size").alias("smallest"),
                F.max(array_max("sketch")).alias("ceiling"),
                F.sum("size").alias("hashes"),
            )
            .collect()
        )
        widths = sorted(
            {partition.width for partition in partitions} or {rule.shingle_words}
        )
        can_broadcast = (
            sum(partition.hashes for partition in partitions)
            <= rule.max_broadcast_hashes
        )

        def filter_by_hash(shingles: DataFrame, hashes: DataFrame) -> DataFrame:
            distinct_hashes = hashes.select("hash").distinct()
            if can_broadcast:
                return shingles.join(broadcast(distinct_hashes), "hash", "left_semi")
            return lookup_join(
                shingles, checkpointer.store(distinct_hashes), ["hash"], "left_semi"
            )

        within_bounds = any_of(
            (col("width") == partition.width)
            & (col("hash") <= partition.ceiling)
            & (100.0 * col("places") >= rule.min_percent * partition.smallest)
            for partition in partitions
        )
        index = items.select("item", explode("sketch").alias("hash"))
        sketches = (
            _explode_shingles(texts, widths)
            .filter(within_bounds)
            .select("doc_id", "hash")
        )
        hits = checkpointer.store(filter_by_hash(sketches, index).distinct())
        candidates = checkpointer.store(
            lookup_join(hits, index, ["hash"]).select("doc_id", "item").distinct()
        )

        item_shingles = items.select(inline("shingles"))
        candidate_docs = apply_bloom_filter(texts, candidates.select("doc_id"))
        doc_shingles = filter_by_hash(
            _explode_shingles(candidate_docs, widths).select(
                "doc_id", "hash", "shingle"
            ),
            item_shingles,
        ).distinct()
        expected_shingles = lookup_join(
            candidates, items.drop("sketch"), ["item"]
        ).select("*", inline("shingles"))
        shared_shingles = join_on(
            expected_shingles,
            checkpointer.store(doc_shingles),
            ["doc_id", "shingle"],
            "left_semi",
            null_safe=True,
        )
        counts = shared_shingles.groupBy("doc_id", "item", "item_id", "size").count()
        matches = counts.filter(100 * col("count") >= rule.min_percent * col("size"))
        return materialize(
            matches.groupBy("doc_id", "item_id").agg(
                expr("max(count / size) AS containment")
            )
        )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Add a `contaminated` flag, the number of matched items (`n_items`) and the maximum `containment` to each row."""
    matches = find_contamination(documents, benchmark, rule)
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = join_on(
        documents.drop("n_items", "containment"),
        doc_stats,
        ["doc_id"],
        "left",
        null_safe=True,
    )
    return flagged.fillna(0, ["n_items", "containment"]).withColumn(
        "contaminated", col("n_items") > 0
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the other rows unchanged."""
    return anti_join_keys(
        documents, find_contamination(documents, benchmark, rule).select("doc_id")
    )


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus a row, with the same `item_id`, for each line too long to occur by chance.

    This detects documents that contain only some of the lines of a multiline item.
    """
    items = benchmark.select("item_id", "text")
    lines = items.filter(col("text").contains("\n")).withColumn(
        "text", explode(split("text", "\n"))
    )
    return items.union(lines.filter(size(_words()) >= min_words))


def _words() -> Column:
    return extract_matches(lower(null_to_empty("text")), _WORD_PATTERN).alias("words")


def _shingle_at(start: Column) -> list[Column]:
    ngram = F.slice("words", start + 1, col("width"))
    return [xxhash64(ngram).alias("hash"), array_join(ngram, " ").alias("shingle")]


def _prepare_benchmark_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute each item's distinct `shingles`, shingle count (`size`), partition `size_bound` and `sketch`."""
    tokenized = benchmark.select("item_id", _words()).filter(
        size("words") >= rule.min_item_words
    )
    with_width = tokenized.withColumn(
        "width", least(size("words"), lit(rule.shingle_words))
    )
    starts = index_range(size("words") - col("width") + 1)
    shingles = array_distinct(
        transform(starts, lambda start: struct(*_shingle_at(start)))
    )
    max_missing = (col("size_bound") * (100 - rule.min_percent) / 100).cast("int")
    return (
        with_width.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "width",
            shingles.alias("shingles"),
        )
        .withColumn("size", size("shingles").cast("long"))
        .withColumn("size_bound", F.pow(2, ceil(log2("size"))).cast("long"))
        .withColumn("sketch", F.slice(sort_array("shingles.hash"), 1, max_missing + 1))
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per shingle. Exploding positions supports code generation, unlike transforming an array."""
    with_width = texts.select("doc_id", _words()).withColumn(
        "width", explode(lit(widths))
    )
    with_count = with_width.withColumn("places", size("words") - col("width") + 1)
    exploded = with_count.withColumn("start", explode(index_range(col("places"))))
    return exploded.select("doc_id", "width", "places", *_shingle_at(col("start")))
