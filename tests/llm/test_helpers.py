"""Tests for the helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from evenkeel.llm.batches import text_slices
from evenkeel.llm.frequent import most_frequent
from evenkeel.llm.sampling import balanced_sample
from evenkeel.llm.steps import Checkpointer
from tests.support import assert_same_rows, create_df


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = (
        [(n, "common") for n in range(2000)]
        + [(7, "common")] * 1000
        + [(1, "rare"), (2, "rare"), (3, None)]
    )
    df = create_df(spark, "n int, label string", rows)
    sample = balanced_sample(df, "label", 40)
    assert sample.class_sizes == {"common": 3000, "rare": 2}
    assert_same_rows(
        sample.rows.groupBy("label").count(), [("common", 20), ("rare", 2)]
    )
    assert_same_rows(sample.rows, balanced_sample(df.repartition(3), "label", 40).rows)


@pytest.mark.parametrize("keys, size", [(0, 5), (30, 50), (20_000, 3), (20_000, 60)])
def test_most_frequent_matches_full_sort(spark, keys, size):
    counts_df = spark.range(keys, numPartitions=3).selectExpr(
        "id AS key", "1 + 40 DIV (id + 1) AS count"
    )
    expected_df = counts_df.orderBy(
        desc("count"), pmod(xxhash64("key"), lit(2**40))
    ).limit(size)
    assert most_frequent(counts_df, size) == [row.key for row in expected_df.collect()]


def test_checkpointer_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Checkpointer(spark) as checkpointer:
        checkpoint_file = Path(
            urlparse(checkpointer.store(spark.range(3)).inputFiles()[0]).path
        )
        assert checkpoint_file.exists() and checkpoint_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not checkpoint_file.exists()


def test_slices_do_not_split_texts():
    slices = text_slices(pa.array(["ab", None, "cd", "far too long", "e"]), 4)
    assert [batch.to_pylist() for batch in slices] == [
        [b"ab", b"", b"cd"],
        [b"far too long"],
        [b"e"],
    ]
