"""Spark session creation and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings do not affect results; the library works with any session.
SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every shuffle partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run repeats the same few plans for every table, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for reconciliation. `settings` override the tuning defaults."""
    conf = (
        SparkConf()
        .setAppName("evenkeel")
        .setAll(list({**SPARK_TUNING_CONF, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits background tasks, which inherit the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield lambda task: pool.submit(inheritable_thread_target(spark)(task))
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks that launch Spark jobs concurrently, so stragglers in one job do not leave the cluster idle."""
    with job_pool(spark) as submit:
        return [future.result() for future in [submit(task) for task in tasks]]
