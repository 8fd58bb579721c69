"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics for choosing between a broadcast and a shuffle join.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from evenkeel.errors import InvalidParameter
from evenkeel.sources.folders import ManagedFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InvalidParameter(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
        checkpoint_dir = sc.getCheckpointDir()
    return ManagedFolder(
        spark, f"{checkpoint_dir.rstrip('/')}/evenkeel/{sc.applicationId}", purpose
    )


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> dict[str, object]:
    """Write Parquet to a new folder and compute aggregate metrics over the written rows in the same job."""
    if not metrics:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    ).write.parquet(path)
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage once and return a DataFrame that reads them back."""
    path = create_scratch_folder(rows.sparkSession, "table").uri
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for a DataFrame that is rewritten on every iteration. Only the last two versions are retained."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder = create_scratch_folder(rows.sparkSession, "loop")
        self._step = 0

    def advance(self, rows: DataFrame, not_converged: Column) -> int:
        """Checkpoint the next version and return the number of rows matching `not_converged`."""
        self._step += 1
        path = f"{self._folder.uri}/{self._step}"
        metrics = write_with_metrics(rows, path, unsettled=count_if(not_converged))
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
        if self._step > 2:
            self._folder.remove(str(self._step - 2))
        return metrics["unsettled"]
