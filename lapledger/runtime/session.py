"""Utilities for working with the caller's Spark session."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.catalog import struct_type

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# The JVM does not JIT-compile methods over 8000 bytes, which halves throughput on wide tables.
# This limit makes Spark generate several smaller methods for such tables.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# By default, each task sorts all its rows before a partitioned write, which spills on large inputs. This setting keeps
# one writer open per partition instead, and falls back to sorting only when the writer limit is exceeded.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# By default, shuffle files stay on disk until garbage collection finds them unused. This setting deletes them as soon
# as the action that created them finishes, which suits pipelines that materialize each step.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Performance settings. They never affect results.
RECOMMENDED_SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    # A refresh generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

log = logging.getLogger(__name__)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within the block, then restore the previous values, unsetting keys that had none."""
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


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Plan or run Spark work for each key in a thread pool, so that small tables don't leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())


def with_retries(step: Callable[[], Result], max_retries: int) -> Result:
    """Run an idempotent step, retrying up to ``max_retries`` times. If all attempts fail, raise the last exception."""
    for retries_left in range(max_retries, 0, -1):
        try:
            return step()
        except Exception as exc:
            log.warning(
                "step failed and is tried again (retries left: %d): %s",
                retries_left,
                exc,
            )
    return step()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if it has too few splits to use them; otherwise avoid the shuffle.

    A few megabytes of compressed data can hold millions of values, but Spark sizes tasks by bytes on disk.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str | StructType
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few metadata rows, such as table names."""
    schema = struct_type(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, columns: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], columns)
