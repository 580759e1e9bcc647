"""SparkSession defaults and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every dimension partition is below this size, to avoid sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Also sets the minimum split size. With the default, a few highly compressed megabytes are read by one core.
    "spark.sql.files.openCostInBytes": "512k",
    # Skip the sort when writing a few partitions, such as valid and rejected lines or a few order years.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A build generates several hundred classes. Cache and share them with streaming sessions so they compile once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column operation takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the recommended defaults."""
    builder = SparkSession.builder.appName("tierhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit all tasks to a thread pool, so that small Spark jobs don't queue behind a large one.

    Tasks inherit the caller's job group and tags. Exiting the context blocks until all of them finish.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks concurrently and return their results in order."""
    with concurrently(spark, tasks) as futures:
        return [future.result() for future in futures]
