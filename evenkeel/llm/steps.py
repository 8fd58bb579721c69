"""Temporary storage for an operator's intermediate DataFrames in the shared checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Checkpointer:
    """Context manager for Parquet checkpoints that survive executor loss and are deleted on exit.

    Shuffle files are no longer needed once a checkpoint is written, so they are cleaned up immediately. Use
    `materialize` for results that must outlive the context. A small `page_rows` makes page skipping more
    precise, so a filter on a sorted column reads little more than the matching rows.
    """

    def __init__(self, spark: SparkSession, page_rows: int | None = None):
        self._spark = spark
        self._options = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
        self._folder = create_scratch_folder(spark, "steps")
        self._stored = 0

    def __enter__(self) -> Checkpointer:
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._cleanup_before)
        for checkpoint_id in range(self._stored):
            self._folder.remove(str(checkpoint_id))

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder.uri}/{self._stored}"
        self._stored += 1
        df.write.options(**self._options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
