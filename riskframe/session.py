"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Streaming queries keep state for every request and applicant, so store it on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Fraction of executor storage memory to use for caching. The rest is left for concurrent jobs' sorts and shuffles.
_CACHED_SHARE = 0.6

_cache_reservations: list[int] = []
_cache_freed = threading.Condition()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, so that straggler tasks do not leave the cluster idle.

    Each action inherits the caller's job group and scheduler pool. Results keep the order of `items`. After a
    failure, actions that have not started are cancelled.
    """
    spark = SparkSession.active()
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap the action per item: each wrapper copies Spark's local properties once, and threads must not share a copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run the given actions concurrently and return their results in order."""
    return map_concurrently(lambda action: action(), actions)


def cache_capacity(spark: SparkSession) -> float:
    """Estimate the total cache capacity of the current executors, in bytes."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [info.totalOnHeapStorageMemory() for info in executor_infos] or [0]
    # Assume executors are equally sized. On a cluster the driver is listed too, but caches nothing.
    return _CACHED_SHARE * median_low(storage_bytes) * max(len(storage_bytes) - 1, 1)


@contextmanager
def cache_room(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve `n_bytes` of cache capacity, blocking until available. A request above total capacity runs exclusively."""
    with _cache_freed:
        _cache_freed.wait_for(
            lambda: not _cache_reservations
            or sum(_cache_reservations) + n_bytes <= cache_capacity(spark)
        )
        _cache_reservations.append(n_bytes)
    try:
        yield
    finally:
        with _cache_freed:
            _cache_reservations.remove(n_bytes)
            _cache_freed.notify_all()
