"""SparkSession setup and concurrent execution of independent Spark actions."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session-scoped classes are added, and looking them up slows down all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loading one table generates dozens of classes, which later tables and batches can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams that handle late data hold too much state to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit supplies it.

    Config precedence, highest first: `settings`, spark-submit, `DEFAULT_SETTINGS`.
    """
    builder = SparkSession.builder.appName("shiftproof")
    if master:
        builder = builder.master(master)
    merged_settings = {
        **DEFAULT_SETTINGS,
        **_get_submitted_settings(),
        **(settings or {}),
    }
    return builder.config(map=merged_settings).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Apply `func` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group and scheduler pool, so cancelling the group also cancels
    their Spark jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_submitted_settings() -> dict[str, str]:
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return {}
    # SparkConf only sees these settings once Python has connected to spark-submit's JVM.
    SparkContext._ensure_initialized()
    return {
        name: value for name, value in SparkConf().getAll() if name in DEFAULT_SETTINGS
    }
