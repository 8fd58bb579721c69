"""Joins and row numbering stay correct on skewed data without sending all rows of a hot key to one task."""

import random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from evenkeel.joins import (
    join_on,
    lookup_join,
    apply_bloom_filter,
    semi_join_keys,
    anti_join_keys,
)
from evenkeel.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    with_group_row_number,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
    session_settings,
)

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed():
    """A third of the rows have key 0, a third have a null key, and the rest are spread evenly over 1,000 keys."""
    ids = random.Random(2).sample(range(ROW_COUNT), ROW_COUNT)
    return [(n, (0, None, n % 1000)[n % 3]) for n in ids]


@pytest.fixture
def rows(spark, skewed):
    with session_settings(spark, LARGE_DATA_CONF):
        yield create_df(spark, "id int, k int", skewed)


@pytest.fixture
def lookup(spark):
    even_keys = [(k, str(k)) for k in range(0, 1000, 2)]
    return create_df(
        spark, "k int, label string", [(None, "null"), (0, "again"), *even_keys]
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how, null_safe):
    assert_same_rows(
        lookup_join(rows, lookup, ["k"], how, null_safe),
        join_on(rows, lookup, ["k"], how, null_safe),
    )


def test_salted_join_matches_int_and_bigint_keys(rows, lookup):
    bigint_lookup_df = lookup.withColumn("k", col("k").cast("bigint"))
    assert (
        lookup_join(rows, bigint_lookup_df, ["k"]).count()
        == rows.join(bigint_lookup_df, "k").count()
    )


def test_salted_join_balances_hot_keys_across_partitions(rows, lookup):
    joined_df = lookup_join(rows, lookup, ["k"], "left_semi", null_safe=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, rows, lookup):
    duplicates_df = spark.range(0, ROW_COUNT, numPartitions=64).selectExpr(
        "int(id DIV 100000) AS k", "map(1, 1) AS tags"
    )
    partition_counts_df = (
        lookup_join(duplicates_df, lookup, ["k"], "left_semi")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < ROW_COUNT / 3


def test_small_lookup_is_broadcast_without_salt(spark, skewed, lookup):
    plan = get_executed_plan(
        lookup_join(create_df(spark, "id int, k int", skewed), lookup, ["k"], "left")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_join_handles_empty_input(rows, lookup):
    assert lookup_join(rows.filter("id < 0"), lookup, ["k"]).isEmpty()


def test_bloom_filter_false_positives_do_not_affect_join_results(
    rows, lookup, monkeypatch
):
    keys_df = lookup.select(col("k").cast("bigint"))
    matched_rows = join_on(rows, keys_df, ["k"], "left_semi", null_safe=True).collect()
    assert_same_rows(apply_bloom_filter(rows, keys_df), matched_rows)
    monkeypatch.setattr("evenkeel.joins._BLOOM_WORDS", 16)
    assert len(matched_rows) < apply_bloom_filter(rows, keys_df).count() < ROW_COUNT
    assert_same_rows(semi_join_keys(rows, keys_df), matched_rows)
    assert_same_rows(anti_join_keys(rows, keys_df).collect() + matched_rows, rows)


def test_row_numbers_are_consecutive_across_partitions(rows):
    assert_same_rows(
        with_row_number(rows, [desc("id")], "place").drop("k"),
        [(n, ROW_COUNT - n) for n in range(ROW_COUNT)],
    )
    assert with_row_number(rows.filter("id < 0"), ["id"], "place").isEmpty()


def test_row_numbers_within_skewed_groups(rows, skewed):
    counts_by_key, expected = {}, []
    for n, key in sorted(skewed):
        counts_by_key[key] = counts_by_key.get(key, 0) + 1
        expected.append((n, key, counts_by_key[key]))
    assert_same_rows(with_group_row_number(rows, ["k"], ["id"], "place"), expected)


def test_latest_row_per_key(rows, skewed):
    assert_same_rows(
        get_latest_per_key(rows, ["k"], ["id"]),
        {key: (n, key) for n, key in sorted(skewed)}.values(),
    )
