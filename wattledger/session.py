"""Spark session configuration, and helpers for concurrent jobs and input split sizing."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Results don't depend on the time zone; this only makes timestamps display in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions in joins too large to broadcast, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has statistics, so time range filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # After a rebalance each task writes few partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Readings compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Reports repeat the same transformations many times, so cache more of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# A Parquet split of this size holds about two million readings.
_SMALL_SPLIT_BYTES = 8 << 20

_splits_lock = Lock()
_small_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONFIG, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small jobs don't leave executors idle.

    Their jobs inherit the caller's job group and scheduler pool. Exceptions are raised only after
    all steps have finished, so no write is still in progress when the caller retries.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each scan task can sort its rows in memory.

    A default-sized split holds tens of millions of readings. Contexts may overlap across threads;
    the original size is restored when the last one exits. A size already below the cap is kept.
    """
    with _splits_lock:
        if not _small_split_ref_counts[spark]:
            original_size = _original_split_sizes[spark] = spark.conf.get(
                _SPLIT_SIZE_KEY
            )
            spark.conf.set(
                _SPLIT_SIZE_KEY,
                min(_parse_byte_size(original_size), _SMALL_SPLIT_BYTES),
            )
        _small_split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _splits_lock:
            _small_split_ref_counts[spark] -= 1
            if not _small_split_ref_counts[spark]:
                del _small_split_ref_counts[spark]
                spark.conf.set(_SPLIT_SIZE_KEY, _original_split_sizes.pop(spark))


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
