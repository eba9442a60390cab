"""Join pit stops to the laps they occurred on, when the two arrive as separate streams.

A watermarked stream-stream join would drop out-of-order rows and would hold every lap in executor state. Instead,
both sides are stored as Parquet partitioned by week, and each micro-batch lists only the partitions it can match.
Few laps have a stop, so the rest are filtered out at scan time, before the join shuffles them.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lapledger.catalog import ARRIVAL_COLUMN, RACE_ENTRY_KEY, ROW_TABLES, struct_type
from lapledger.functions import wall_clock
from lapledger.operators.conform import conform_schema
from lapledger.operators.membership import BloomFilter
from lapledger.runtime import storage
from lapledger.runtime.scratch import resolve_output_folder
from lapledger.runtime.session import (
    UNSORTED_WRITE_SETTINGS,
    create_empty_df,
    temporary_settings,
    run_concurrently,
)
from lapledger.sinks.partitions import BucketedTable, BucketLayout, compute_range_layout
from lapledger.sinks.snapshots import get_table_folder
from lapledger.sources.landed import Landing
from lapledger.streaming.replay import replay

# A stop and a lap match only if their arrival times differ by at most this interval.
MAX_ARRIVAL_GAP = datetime.timedelta(days=7)

_LAP_KEY = [*RACE_ENTRY_KEY, "lap"]
_MATCH_SCHEMA = struct_type(
    "race_id bigint, driver_id bigint, lap int, stop int, stop_ms int, lap_ms int, driving_ms bigint"
)

# Spread a heavily duplicated lap across many tasks, even though this adds a shuffle of the join output.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Every micro-batch broadcasts two Bloom filters of stops, so they are kept small. With 6 million stops, this size
# gives a false positive rate of about 1 in 60.
_STOP_FILTER_WORDS = 1 << 20

# Bucket arrival times into slots of length MAX_ARRIVAL_GAP, so a row can only match its own or an adjacent slot.
_TIME_SLOT_EXPR = f"floor({wall_clock.seconds_between(wall_clock.EPOCH, ARRIVAL_COLUMN)} / {int(MAX_ARRIVAL_GAP.total_seconds())})"


class _JoinSideState(NamedTuple):
    """State for one side of the join (stops or laps), stored under ``folder`` and partitioned by slot and batch.

    ``slots`` holds the time slots written by the current micro-batch.
    """

    spark: SparkSession
    schema: StructType
    folder: str
    slots: set[int]

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        uris = (storage.child(self.folder, partition) for partition in partitions)
        existing_uris = [
            storage.exactly(uri) for uri in uris if storage.exists(self.spark, uri)
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return (
            reader.parquet(*existing_uris)
            if existing_uris
            else create_empty_df(self.spark, self.schema)
        )

    def new(self, batch_id: int) -> DataFrame:
        """Read the rows written by the current micro-batch."""
        return self._read(f"slot={slot}/batch={batch_id}" for slot in self.slots)

    def near(self, other: _JoinSideState) -> DataFrame:
        """Read the rows in slots that the other side's new rows can match."""
        return self._read(
            {f"slot={slot + offset}" for slot in other.slots for offset in (-1, 0, 1)}
        )


def get_match_store(
    spark: SparkSession, root: str, buckets: int | BucketLayout
) -> BucketedTable:
    """Return the bucketed table of stop-lap matches under ``root``."""
    return BucketedTable(
        spark,
        get_table_folder(root, "stops_with_laps"),
        _MATCH_SCHEMA,
        "race_id",
        buckets,
    )


def _conform_batch(batch_df: DataFrame, table: str, *columns: str) -> DataFrame:
    source_df = batch_df.filter(col("source") == table).select(
        *_LAP_KEY, *columns, ARRIVAL_COLUMN
    )
    return (
        conform_schema(source_df, ROW_TABLES[table])
        .dropna(subset=[*_LAP_KEY, ARRIVAL_COLUMN])
        .withColumn("slot", expr(_TIME_SLOT_EXPR))
    )


def _compute_match_windows(stops_df: DataFrame) -> DataFrame:
    """For each distinct stop, compute the time windows in which a lap must arrive to match it.

    Duplicates in the same ``MAX_ARRIVAL_GAP`` slot are merged into one window, which limits join fan-out
    however often a stop is redelivered.
    """
    grouped_stops = stops_df.groupBy(
        *_LAP_KEY, "stop", col("milliseconds").alias("stop_ms"), "slot"
    )
    return grouped_stops.agg(
        (F.min(ARRIVAL_COLUMN) - MAX_ARRIVAL_GAP).alias("open_from"),
        (F.max(ARRIVAL_COLUMN) + MAX_ARRIVAL_GAP).alias("open_to"),
    )


def _write_join_state(df: DataFrame, folder: str, batch_id: int) -> _JoinSideState:
    """Write one side of a micro-batch idempotently, overwriting the output of any earlier attempt."""
    spark = df.sparkSession
    state_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
    writer = state_df.write.options(
        partitionOverwriteMode="dynamic", compression="zstd"
    )
    writer.parquet(folder, "overwrite", ["slot", "batch"])
    partition_uris = storage.list_glob_matches(
        spark, storage.child(storage.exactly(folder), "slot=*", f"batch={batch_id}")
    )
    return _JoinSideState(
        spark,
        state_df.schema,
        folder,
        {int(uri.split("/")[-2].removeprefix("slot=")) for uri in partition_uris},
    )


def _join_stops_to_laps(stops_df: DataFrame, laps_df: DataFrame) -> DataFrame:
    lap_key_hash = xxhash64(*_LAP_KEY)
    return (
        stops_df.join(
            BloomFilter(stops_df, lap_key_hash, _STOP_FILTER_WORDS).possible(
                laps_df, lap_key_hash
            ),
            _LAP_KEY,
        )
        .filter(f"{ARRIVAL_COLUMN} BETWEEN open_from AND open_to")
        .selectExpr(
            *_LAP_KEY,
            "stop",
            "stop_ms",
            "milliseconds AS lap_ms",
            "bigint(milliseconds) - stop_ms AS driving_ms",
        )
    )


def append_matches(
    stops_df: DataFrame, laps_df: DataFrame, root: str, buckets: int | BucketLayout
) -> DataStreamWriter:
    """Return a stream writer that appends each distinct stop-lap match once, regardless of arrival order."""
    store = get_match_store(stops_df.sparkSession, root, buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stop_windows_df = _compute_match_windows(
            _conform_batch(batch_df, "pit_stops", "stop", "milliseconds")
        )
        lap_times_df = _conform_batch(batch_df, "lap_times", "milliseconds")
        with temporary_settings(batch_df.sparkSession, UNSORTED_WRITE_SETTINGS):
            stop_state, lap_state = run_concurrently(
                batch_df.sparkSession,
                lambda: _write_join_state(
                    stop_windows_df, storage.child(root, "_stops_seen"), batch_id
                ),
                lambda: _write_join_state(
                    lap_times_df, storage.child(root, "_laps_seen"), batch_id
                ),
            )
        new_stops_df = stop_state.new(batch_id)
        prior_stops_df = stop_state.near(lap_state).filter(col("batch") != batch_id)
        matches_df = _join_stops_to_laps(
            new_stops_df, lap_state.near(stop_state)
        ).union(_join_stops_to_laps(prior_stops_df, lap_state.new(batch_id)))
        with temporary_settings(batch_df.sparkSession, _SKEW_JOIN_SETTINGS):
            store.append_new(
                matches_df,
                keys=new_stops_df.select("race_id").union(
                    prior_stops_df.select("race_id")
                ),
            )

    combined_df = stops_df.withColumn("source", lit("pit_stops")).unionByName(
        laps_df.withColumn("source", lit("lap_times")), allowMissingColumns=True
    )
    return combined_df.select(
        "source", *_LAP_KEY, "stop", "milliseconds", ARRIVAL_COLUMN
    ).writeStream.foreachBatch(process_batch)


def stream_stops_with_laps(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stream stops and laps into a table of matches, including driving time, and return the table."""
    landing = Landing(spark, data_dir)
    root = resolve_output_folder(spark, destination)
    buckets = compute_range_layout(
        landing.raw("races"), "race_id", landing.size("pit_stops")
    )
    replay(
        landing,
        ["pit_stops", "lap_times"],
        lambda stops_df, laps_df: append_matches(stops_df, laps_df, root, buckets),
    )
    return get_match_store(spark, root, buckets).read()
