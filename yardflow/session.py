"""Helpers for creating and configuring a Spark session and running concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Targets for `bounded_tasks`: input rows per shuffle partition, and the advisory size for AQE coalescing.
TASK_INPUT_ROWS = 1_000_000
TASK_SHUFFLE_SIZE = "8m"

# Performance tuning only: job results do not depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("yardflow").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily scale shuffle partitions with the row count of `tables` to keep task size bounded.

    This runs a count on each table, so they should already be materialized.
    """
    min_partitions = sum(table.count() for table in tables) // TASK_INPUT_ROWS
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SHUFFLE_SIZE,
    }
    with session_settings(spark, settings):
        yield


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs can use task slots a large one leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
