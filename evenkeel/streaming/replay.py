"""Replay stored rows through a streaming job to backfill history or rebuild its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.columns import columns
from evenkeel.sources.scratch import create_scratch_folder


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows through a file source in several batches, in no particular order.

    The query is started for each batch and stops once it has processed the available data, as it would
    under a scheduler, so every batch after the first resumes from the query's checkpoint.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "feed")
    batch_col = pmod(xxhash64(*columns(df.columns)), lit(num_batches))
    df.withColumn("_delivery", batch_col).write.partitionBy("_delivery").parquet(
        folder.uri
    )
    partition_dirs = set(folder.names())
    for batch_index in range(num_batches):
        if f"_delivery={batch_index}" in partition_dirs:
            folder.rename(f"_delivery={batch_index}", f"arrived-{batch_index}")
        start_query(
            spark.readStream.schema(df.schema).parquet(f"{folder.uri}/arrived-*")
        ).awaitTermination()
