"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Semaphore
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from parcelcast import limits

Item = TypeVar("Item")
Result = TypeVar("Result")

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs thousands of small aggregations, each of which zeroes a full memory page first.
    "spark.buffer.pageSize": "2m",
    # Experiments use more distinct query plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and projections of wide tables can exceed this limit.
    _HUGE_METHOD_LIMIT_KEY: "8000",
}
# TCP adds about 40 ms to each Python task, and training incurs that overhead on every pass.
# On clusters the temp directory path can be too long for a Unix socket, so this is left to cluster admins.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}
_get_semaphore = cache(Semaphore)
_matrix_executor = ThreadPoolExecutor(1, "parcelcast-matrices")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    local_settings = _LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("parcelcast").config(
        map=_DEFAULT_SETTINGS | local_settings | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set the recommended codegen method size limit, unless the session already configures one.

    With Spark's default, a stage with more than about 60 columns generates a single method that is
    too large to JIT-compile, so the JVM interprets it.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(
            _HUGE_METHOD_LIMIT_KEY, _DEFAULT_SETTINGS[_HUGE_METHOD_LIMIT_KEY]
        )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the cluster's default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_fit_semaphore(spark: SparkSession) -> Semaphore:
    """Return the semaphore that limits concurrent model fits, bounding memory even with nested thread pools."""
    return _get_semaphore(limits.CONCURRENT_JOBS.read(spark))


def run_on_matrix_thread(func: Callable[..., Result], *args: Any) -> Result:
    """Run a driver-side computation on large arrays on a single shared thread and return its result.

    ``func`` must not start a Spark job. The allocator retains freed memory per thread, so the peak
    memory usage of many fits would otherwise accumulate.
    """
    return _matrix_executor.submit(func, *args).result()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark stages run concurrently.

    Results are returned in input order, and threads inherit the caller's job group and tags.
    """

    def run_with_active_session(item: Item) -> Result:
        # A new thread has no active session, and PySpark would look one up under a global lock.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return func(item)

    with ThreadPoolExecutor(limits.CONCURRENT_JOBS.read(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_active_session), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
