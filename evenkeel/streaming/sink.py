"""Structured Streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenkeel.frames import as_struct
from evenkeel.sources.warehouse import Transaction, TableFiles, Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint in the warehouse.

    Each batch's changes are committed atomically with its ID, so a batch that Spark replays after a failure
    is detected and skipped. With `trigger_interval` (such as "1 minute") the stream keeps running; otherwise
    it stops after processing all available data.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(progress_key, -1):
            # A stateful query saves its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.draft() as txn:
            apply_batch(txn, batch_df, batch_id)
            txn.set_note(progress_key, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this block, unless a provider is already set."""
    missing_conf = {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def ensure_table(warehouse: Warehouse, name: str, schema: StructType | str) -> None:
    """Create an empty table if it does not exist, so that it can be read before the first batch arrives."""
    if not warehouse.has(name):
        with warehouse.draft() as txn:
            txn.put(name, TableFiles(as_struct(schema).toNullable()))
