"""Replay of landed data through a streaming job, to backfill its tables and verify that it recovers from restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from lapledger.runtime import storage
from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import (
    UNSORTED_WRITE_SETTINGS,
    map_concurrently,
    temporary_settings,
)
from lapledger.sources.landed import Landing

NUM_DELIVERIES = 3


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume the query from ``checkpoint``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    source: Landing,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    n_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of ``tables`` through a streaming job in hash-partitioned deliveries, ignoring time order.

    ``build_writer`` takes one stream per table. The query is stopped after each delivery and restarted from its
    checkpoint for the next.
    """
    spark = source.spark
    with ScratchFolder(spark, "replay") as scratch:
        replay_landing = Landing(spark, scratch.child("inbox"))

        def stage_table(table: str) -> None:
            raw_df = source.raw(table)
            delivery_id = pmod(
                xxhash64(*raw_df.drop("content").columns), lit(n_deliveries)
            )
            staged_df = raw_df.withColumn("part", delivery_id)
            staged_df.write.parquet(
                scratch.child("held", table), partitionBy="part", compression="zstd"
            )
            storage.make_folder(spark, replay_landing.path(table))

        with temporary_settings(spark, UNSORTED_WRITE_SETTINGS):
            map_concurrently(spark, stage_table, tables)
        for delivery_id in range(n_deliveries):
            for table in tables:
                if storage.exists(
                    spark, scratch.child("held", table, f"part={delivery_id}")
                ):
                    scratch.rename(
                        f"held/{table}/part={delivery_id}",
                        f"inbox/{table}.parquet/delivery-{delivery_id}",
                    )
            run_until_caught_up(
                build_writer(*map(replay_landing.stream, tables)),
                scratch.child("checkpoint"),
            )
