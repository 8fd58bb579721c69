"""Record linkage: find unmatched rows that are the same entity under different keys, before a run duplicates them.

Two unmatched rows form a candidate pair if they share a blocking key that no other unmatched row has: one value,
all values, or one value combined with a prefix or suffix of another. As a result, placeholders and common names
produce no pairs on their own, large blocks are split, and no block is ever cross joined. Match weights are
learned from the rows that do match by key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    exp,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    levenshtein,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    right,
    row_number,
    size,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
    zip_with,
)

from evenkeel.codes import Side
from evenkeel.frames import union_all
from evenkeel.functions.columns import column, columns
from evenkeel.joins import lookup_join
from evenkeel.operators.compare import union_sides
from evenkeel.sources.scratch import materialize
from evenkeel.twin import Twin

AGREEMENT_LEVELS = ("EQUAL", "SIMILAR", "DIFFERENT", "UNKNOWN")
_MAX_EDIT_DISTANCE = 2
_AFFIX_LENGTH = 3


def match_rekeyed_rows(
    twin: Twin, attributes: Sequence[str], min_probability: float = 0.8
) -> DataFrame:
    """Link rows whose key exists on only one side, using the identifying `attributes`. No row appears twice.

    A result with `outcome` PROPOSED pairs the keys `<name>_a` and `<name>_b`, with a `<name>_agreement` per
    attribute and a `match_probability`. An AMBIGUOUS result identifies one unpaired row that shares a value with
    rows on the other side, in a block of size `block_rows` that no blocking key could split.
    """
    records_df = union_sides(twin, [*twin.key, *attributes]).select(
        "_side",
        struct(*columns(twin.key)).alias("key"),
        array(*map(_normalise_text, attributes)).alias("traits"),
    )
    records_df = materialize(
        records_df.withColumn("shared", count("*").over(Window.partitionBy("key")) > 1)
    )
    log_odds = _fit_naive_bayes(records_df.filter("shared"), len(attributes))

    blocks_df = materialize(_build_blocks(records_df, len(attributes)))
    scored_df = (
        _generate_candidate_pairs(blocks_df)
        .withColumn("match_probability", 1 / (1 + exp(-log_odds)))
        .filter(col("match_probability") >= min_probability)
    )
    # A row has at most one candidate per blocking key, so these window partitions are small.
    order_by = [desc("match_probability"), "A.key", "B.key"]
    ranks = {
        f"place_{s}": row_number().over(
            Window.partitionBy(f"{s}.key").orderBy(*order_by)
        )
        for s in Side
    }
    pairs_df = materialize(
        scored_df.withColumns(ranks).filter("place_A = 1 AND place_B = 1")
    )
    ambiguous_df = _find_ambiguous_rows(
        records_df.filter("NOT shared"), blocks_df, pairs_df
    )
    return union_all([pairs_df, ambiguous_df]).select(
        *(
            column(side, "key", name).alias(f"{name}_{side.lower()}")
            for side in Side
            for name in twin.key
        ),
        *(
            col("agreement")[position].alias(f"{name}_agreement")
            for position, name in enumerate(attributes)
        ),
        "match_probability",
        when(isnull("block_rows"), "PROPOSED").otherwise("AMBIGUOUS").alias("outcome"),
        "block_rows",
    )


def _normalise_text(name: str) -> Column:
    text = lower(trim(regexp_replace(column(name).cast("string"), r"\s+", " ")))
    return nullif(text, lit(""))


def _build_blocks(records_df: DataFrame, num_attributes: int) -> DataFrame:
    """Return the blocking keys with unmatched rows on both sides, with each side's count and first such row.

    The first `num_attributes` values of `kind` denote single attributes. A blocking key is flagged `telling`
    if it consists of complete values and does not occur in any row matched by key.
    """
    values = [col("traits")[position] for position in range(num_attributes)]
    composite_keys = [
        concat(value, lit("\n"), affix_fn(other, lit(_AFFIX_LENGTH)))
        for value, other in permutations(values, 2)
        for affix_fn in (left, right)
    ]
    blocking_keys = posexplode(
        array(*values, to_json("traits"), *composite_keys)
    ).alias("kind", "clue")
    exploded_df = (
        records_df.filter(exists("traits", isnotnull))
        .select("*", blocking_keys)
        .filter("clue IS NOT NULL")
    )
    is_unmatched = {side: (col("_side") == side) & ~col("shared") for side in Side}
    blocks_df = exploded_df.groupBy("kind", "clue").agg(
        *(count_if(is_unmatched[side]).alias(f"rows_{side.lower()}") for side in Side),
        *(
            F.min(when(is_unmatched[side], struct("key", "traits"))).alias(side)
            for side in Side
        ),
        ((col("kind") <= num_attributes) & ~F.max("shared")).alias("telling"),
    )
    return blocks_df.filter("rows_a > 0 AND rows_b > 0")


def _generate_candidate_pairs(blocks_df: DataFrame) -> DataFrame:
    """Pair rows `A` and `B` from one-to-one blocks and compute their `agreement`.

    A pair without a blocking key flagged `telling` needs at least two equal or similar attributes.
    """
    pairs_df = (
        blocks_df.filter("rows_a = 1 AND rows_b = 1")
        .groupBy(*Side)
        .agg(F.max("telling").alias("telling"))
    )
    agreement_count = size(
        F.filter("agreement", lambda level: level.isin("EQUAL", "SIMILAR"))
    )
    compared_df = pairs_df.withColumn(
        "agreement", zip_with("A.traits", "B.traits", _agreement_level)
    )
    return compared_df.filter(col("telling") | (agreement_count >= 2))


def _find_ambiguous_rows(
    unmatched_df: DataFrame, blocks_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Find unpaired rows in single-attribute blocks of more than two rows.

    Each is returned as `A` or `B`, with the size of its smallest such block.
    """
    unpaired_df = unmatched_df.join(
        pairs_df.select(explode(array("A.key", "B.key")).alias("key")),
        "key",
        "left_anti",
    )
    large_blocks_df = blocks_df.selectExpr(
        "kind", "clue", "rows_a + rows_b AS block_rows"
    ).filter("block_rows > 2")
    exploded_df = unpaired_df.select("*", posexplode("traits").alias("kind", "clue"))
    side_cols = [
        when(col("_side") == side, struct("key", "traits")).alias(side) for side in Side
    ]
    return (
        lookup_join(exploded_df, large_blocks_df, ["kind", "clue"])
        .groupBy(*side_cols)
        .agg(F.min("block_rows").alias("block_rows"))
    )


def _agreement_level(a: Column, b: Column) -> Column:
    return (
        when(a.isNull() | b.isNull(), "UNKNOWN")
        .when(a == b, "EQUAL")
        .when(levenshtein(a, b, _MAX_EDIT_DISTANCE) >= 0, "SIMILAR")
        .otherwise("DIFFERENT")
    )


def _fit_naive_bayes(matched_df: DataFrame, num_attributes: int) -> Column:
    """Return the naive Bayes log odds that a candidate pair is a match, as an expression over its `agreement`.

    Rows matched by key are split into a labelled training set: a third of the keys appear on A only, a third
    on B only, and the rest on both. A candidate pair from that set is a match if and only if its keys are equal.
    """
    fold = pmod(xxhash64("key"), lit(3))
    training_df = matched_df.filter(
        fold != when(col("_side") == Side.A, 1).otherwise(2)
    )
    candidates_df = _generate_candidate_pairs(
        _build_blocks(training_df.withColumn("shared", lit(False)), num_attributes)
    )
    labelled_df = candidates_df.select(
        expr("A.key = B.key AS same"), posexplode("agreement")
    )
    level_counts = Counter(
        {
            tuple(row[:3]): row["count"]
            for row in labelled_df.groupBy("same", "pos", "col").count().collect()
        }
    )
    class_counts = {
        is_match: sum(level_counts[is_match, 0, level] for level in AGREEMENT_LEVELS)
        for is_match in (True, False)
    }

    def likelihood(is_match: bool, position: int, level: str) -> float:
        return (level_counts[is_match, position, level] + 1) / (
            class_counts[is_match] + len(AGREEMENT_LEVELS)
        )

    log_odds = lit(math.log((class_counts[True] + 1) / (class_counts[False] + 1)))
    for position in range(num_attributes):
        for level in AGREEMENT_LEVELS:
            weight = math.log(
                likelihood(True, position, level) / likelihood(False, position, level)
            )
            log_odds += when(col("agreement")[position] == level, weight).otherwise(0.0)
    return log_odds
