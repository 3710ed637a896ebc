"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RUNTIME_DEFAULTS = {
    # Without this, AQE skips skew join optimization when the next step reuses the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Label rows compress to a few bytes, so Spark's default size thresholds can leave a large job
    # with too few partitions to use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    # Limit off-heap memory for long texts: the executor holds each Arrow batch once and its
    # Python worker holds it twice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

STARTUP_DEFAULTS = {
    # Jobs run many short queries in one session; these settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "trendlift",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Resources and ``spark.checkpoint.dir`` come from cluster config."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a session without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
