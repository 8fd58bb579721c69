"""Predict a table's sync duration from its row count and planned writes.

Duration is modeled as fixed overhead plus scan cost plus write cost, with multiplicative noise.
Log duration is therefore regressed on the logs of that sum at several cost ratios. The least-squares
fit needs only a single pass over the run log.
"""

from __future__ import annotations

import uuid
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from evenkeel.history.runs import total_write_count
from evenkeel.joins import lookup_join
from evenkeel.sources.warehouse import Warehouse

_MODEL_METADATA_KEY = "duration_model"
_DEFAULT_DURATION_SECONDS = 1.0

# Clamp predictions to these bounds, since extrapolating far beyond the training data can yield zero or infinity.
_SHORTEST_SECONDS, _LONGEST_SECONDS = 1e-6, 1e9

# Candidate costs of the fixed overhead and of one write, in scanned rows. The regression learns their weights.
_ROWS_PER_OVERHEAD = (1e2, 1e4, 1e6)
_ROWS_PER_WRITE = (0, 30, 300, 3000)


def with_workload(
    log_df: DataFrame, headers_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    """Add `table_rows`, `writes` and `dry_run` to the run log. Unknown values are null and no rows are dropped."""
    sizes_df = stats_df.groupBy("table_name").agg(avg("num_rows").alias("table_rows"))
    enriched_df = lookup_join(
        log_df.withColumn("writes", total_write_count()),
        headers_df.select("run_id", "dry_run"),
        ["run_id"],
        "left",
    )
    return lookup_join(enriched_df, sizes_df, ["table_name"], "left")


def train_duration_model(warehouse: Warehouse, workloads_df: DataFrame) -> None:
    """Fit and save the model on workloads with known `seconds`. Empty input leaves the saved model unchanged."""
    if workloads_df.isEmpty():
        return
    training_df = workloads_df.select(
        _build_feature_vector(), log("seconds").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(training_df)
    path = f"{warehouse.root}/models/{uuid.uuid4().hex}"
    model.save(path)
    with warehouse.draft() as draft:
        draft.set_note(_MODEL_METADATA_KEY, path)


def predict_durations(warehouse: Warehouse, workloads_df: DataFrame) -> DataFrame:
    """Add `predicted_seconds` using the saved model, defaulting to 1 if no model has been trained."""
    path = warehouse.note(_MODEL_METADATA_KEY)
    if path is None:
        return workloads_df.withColumn(
            "predicted_seconds", lit(_DEFAULT_DURATION_SECONDS)
        )
    predictions_df = LinearRegressionModel.load(path).transform(
        workloads_df.select("*", _build_feature_vector())
    )
    seconds = greatest(
        least(exp("prediction"), lit(_LONGEST_SECONDS)), lit(_SHORTEST_SECONDS)
    )
    return predictions_df.select(
        *workloads_df.columns, seconds.alias("predicted_seconds")
    )


def _build_feature_vector() -> Column:
    is_dry_run = col("dry_run").eqNullSafe("Y")
    row_count = greatest("table_rows", lit(0.0))
    write_count = when(is_dry_run, 0.0).otherwise(
        greatest(col("writes").cast("double"), lit(0.0))
    )
    cost_ratios = product(_ROWS_PER_OVERHEAD, _ROWS_PER_WRITE)
    log_costs = [
        log1p((row_count + write_count * per_write) / per_overhead)
        for per_overhead, per_write in cost_ratios
    ]
    flags = [flag.cast("double") for flag in (is_dry_run, isnull("table_rows"))]
    return array_to_vector(array(*log_costs, *flags)).alias("features")
