"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Day and month boundaries and timestamp strings are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents file skipping for high-water-mark filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs and loops repeat the same plans, but generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, setting name) to the original value, followed by the active overrides.
_temporary_values: dict[tuple[SparkSession, str], list[str]] = {}
_temporary_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stayflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting within a ``with`` block. Blocks in different threads may exit in any order."""
    with _temporary_lock:
        original = spark.conf.get(name)
        spark.conf.set(name, value)
        values = _temporary_values.setdefault((spark, name), [original])
        values.append(value)
    try:
        yield
    finally:
        with _temporary_lock:
            del values[-1 - values[::-1].index(value)]
            spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _temporary_values[spark, name]


def long_expression_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits codegen method size, for plans that evaluate a large expression many times.

    The JVM does not JIT-compile methods over 8,000 bytes, so such expressions must stay out of whole-stage codegen.
    """
    return temporary_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Exceptions are raised only after all jobs have finished, so that no write is still running when the caller retries.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
