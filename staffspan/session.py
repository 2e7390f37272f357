"""Spark session defaults, size estimation and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results. Capturing a Python call site for every column expression
# slows plan construction significantly, and a streaming job generates more classes per
# micro-batch than Spark's default codegen cache holds.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SMALL_TABLE_THRESHOLD_BYTES = 10 * 2**20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    name: str = "staffspan", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The caller sets master and resources."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the small-table and broadcast limits."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= min(
        _SMALL_TABLE_THRESHOLD_BYTES, broadcast_threshold
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless already configured.

    Otherwise shuffle files remain until garbage collection and accumulate in multi-step jobs.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Submit independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    After a failure, jobs that have not started are cancelled and the error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
