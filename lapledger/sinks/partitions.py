"""Parquet tables that are updated incrementally with Spark's dynamic partition overwrite.

New files are fully written before the old ones are deleted, so a failed task or lost executor leaves the table intact.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType, StructType

from lapledger.functions.sql_text import identifier, is_in
from lapledger.operators.membership import BloomFilter
from lapledger.runtime import storage
from lapledger.runtime.session import create_empty_df

BYTES_PER_BUCKET = 512 << 20
MAX_BUCKETS = 4096

# Maximum number of keys to push down to the Parquet reader as a filter. Larger key sets use a Bloom filter.
MAX_LISTED_KEYS = 10_000

_BUCKET_PREFIX = "bucket_of_"


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits large partitions across tasks."""
    return df.hint("rebalance", col(partition_col))


def overwrite_partitions(df: DataFrame, folder: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        folder, "overwrite", partition_col
    )


def estimate_bucket_count(expected_bytes: int) -> int:
    """Return a suitable bucket count for a table of the expected size."""
    return min(MAX_BUCKETS, expected_bytes // BYTES_PER_BUCKET + 1)


class BucketLayout(NamedTuple):
    """A table's bucket count, and the number of consecutive integer keys in each key range (``span``)."""

    buckets: int
    span: int = 64


def compute_range_layout(df: DataFrame, key: str, expected_bytes: int) -> BucketLayout:
    """Return a layout that splits the current range of an integer key into a suitable number of buckets."""
    buckets = estimate_bucket_count(expected_bytes)
    if buckets == 1:
        return BucketLayout(buckets)
    min_key, max_key = df.select(F.min(key), F.max(key)).fillna(0).first()
    return BucketLayout(buckets, (max_key - min_key) // buckets + 1)


class BucketedTable:
    """A table bucketed by one key column, so that an update lists, reads and writes only the affected buckets.

    Integer keys are range-partitioned, since IDs that arrive together tend to be close in value; keys beyond the
    last bucket wrap around to the first. Other keys are hash-partitioned. The layout is encoded in the partition
    folder names, so ``buckets``, a count or a :class:`BucketLayout`, only applies to a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        buckets: int | BucketLayout,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        layout = buckets if isinstance(buckets, BucketLayout) else BucketLayout(buckets)
        layout_params = (
            layout if isinstance(schema[key].dataType, IntegralType) else layout[:1]
        )
        existing_partition = storage.first_match(
            spark, storage.child(storage.exactly(folder), _BUCKET_PREFIX + "*")
        )
        self._column = (
            existing_partition.partition("=")[0]
            if existing_partition
            else _BUCKET_PREFIX + "_by_".join(map(str, layout_params))
        )
        num_buckets, _, span = self._column.removeprefix(_BUCKET_PREFIX).partition(
            "_by_"
        )
        self.buckets = int(num_buckets)
        self._span = int(span or 0)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the buckets that may contain the keys in ``df``."""
        if self.buckets == 1:
            return [0]
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def stored_buckets(self) -> list[int]:
        """Return the buckets that exist in storage, including empty ones."""
        return [
            int(folder.rpartition("=")[2])
            for folder in storage.list_glob_matches(self.spark, self._folders(None))
        ]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the table, or only the given buckets. Returns an empty DataFrame if the table was never written."""
        if buckets == [] or not storage.first_match(self.spark, self._folders(buckets)):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folders(buckets))

    def append_new(self, df: DataFrame, keys: DataFrame) -> None:
        """Append the distinct rows that aren't already in the table. This operation is idempotent.

        ``keys`` is any DataFrame that is cheap to compute and whose key column contains every key in ``df``.
        """
        existing_df = self.read(self.buckets_of(keys))
        key_values = [
            key
            for (key,) in keys.select(self.key)
            .distinct()
            .limit(MAX_LISTED_KEYS + 1)
            .collect()
        ]
        if len(key_values) <= MAX_LISTED_KEYS:
            existing_df = existing_df.filter(is_in(identifier(self.key), key_values))
        else:
            existing_df = BloomFilter(keys, col(self.key)).possible(
                existing_df, col(self.key)
            )
        combined_df = df.withColumn("is_stored", lit(False)).unionByName(
            existing_df.withColumn("is_stored", lit(True))
        )
        deduplicated_df = combined_df.groupBy(*map(identifier, self.schema.names)).agg(
            bool_or("is_stored").alias("is_stored")
        )
        new_df = deduplicated_df.filter("NOT is_stored").drop("is_stored")
        self._placed(new_df).write.parquet(self.folder, "append", self._column)

    def replace(self, df: DataFrame, buckets: Sequence[int]) -> None:
        """Overwrite ``buckets`` with ``df``. Every row of ``df`` must belong to one of those buckets."""
        if not buckets:
            return
        data_files_glob = storage.child(self._folders(buckets), "*.parquet")
        files_before = storage.list_glob_matches(self.spark, data_files_glob)
        overwrite_partitions(self._placed(df), self.folder, self._column)
        rewritten_partitions = {
            file.split("/")[-2]
            for file in storage.list_glob_matches(self.spark, data_files_glob)
            - files_before
        }
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        for partition in {
            f"{self._column}={bucket}" for bucket in buckets
        } - rewritten_partitions:
            create_empty_df(self.spark, self.schema).write.parquet(
                storage.child(self.folder, partition), "overwrite"
            )

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys`` on all of its columns (null-safe), and insert ``df``."""
        buckets = self.buckets_of(keys)
        join_condition = " AND ".join(
            f"stored.{name} <=> outdated.{name}"
            for name in map(identifier, keys.columns)
        )
        unchanged_df = (
            self.read(buckets)
            .alias("stored")
            .join(keys.alias("outdated"), expr(join_condition), "left_anti")
        )
        self.replace(unchanged_df.unionByName(df), buckets)

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket number."""
        range_or_hash = (
            expr(f"coalesce({identifier(self.key)} DIV {self._span}, 0)")
            if self._span
            else xxhash64(self.key)
        )
        return pmod(range_or_hash, lit(self.buckets))

    def _folders(self, buckets: Sequence[int] | None) -> str:
        bucket_glob = (
            "*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}"
        )
        return storage.child(
            storage.exactly(self.folder), f"{self._column}={bucket_glob}"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn(self._column, self.bucket())
        return (
            rebalance_for_write(bucketed_df, self._column)
            if self.buckets > 1
            else bucketed_df
        )
