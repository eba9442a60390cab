"""Maintain tables of the latest row per key by upserting new batches and late-arriving data."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, to_date

from lapledger.catalog import ARRIVAL_COLUMN, RACE_ENTRY_KEY
from lapledger.functions.sql_text import is_in
from lapledger.operators.skew import find_hot_keys, skew_aware_lookup
from lapledger.operators.versions import (
    get_latest_raw_rows,
    merge_small_batch,
    to_mergeable,
)
from lapledger.runtime.scratch import materialize, resolve_output_folder
from lapledger.sinks.partitions import (
    BucketedTable,
    rebalance_for_write,
    compute_range_layout,
    overwrite_partitions,
)
from lapledger.sinks.snapshots import get_table_folder, write_snapshot
from lapledger.sources.landed import Landing

BATCH_STARTS = (datetime.date(2024, 2, 15), datetime.date(2024, 3, 21))

# A lap is late if it arrives more than this long after the first lap received for its race.
GRACE_PERIOD = datetime.timedelta(hours=24)


def upsert(target: BucketedTable, batch_df: DataFrame, table: str) -> list[int]:
    """Upsert a batch of an event table into ``target`` and return the buckets that were rewritten."""
    buckets = target.buckets_of(batch_df)
    target.replace(merge_small_batch(target.read(buckets), batch_df, table), buckets)
    return buckets


def write_laps_by_season(laps_df: DataFrame, root: str) -> DataFrame:
    """Write the latest version of each raw lap, partitioned by ``year``, and return the table as read back."""
    latest_df = to_mergeable(get_latest_raw_rows(laps_df, "lap_times"), "lap_times")
    return write_snapshot(
        rebalance_for_write(latest_df, "year"), root, "lap_times", partition_by=["year"]
    )


def merge_laps_by_season(laps_df: DataFrame, root: str) -> DataFrame:
    """Upsert raw laps, overwriting only the affected ``year`` partitions, and return the full table as read back."""
    reader = laps_df.sparkSession.read.schema(to_mergeable(laps_df, "lap_times").schema)
    folder = get_table_folder(root, "lap_times")
    years = [year for (year,) in laps_df.select("year").distinct().collect()]
    merged_df = merge_small_batch(
        reader.parquet(folder).filter(is_in("year", years)), laps_df, "lap_times"
    )
    overwrite_partitions(rebalance_for_write(merged_df, "year"), folder, "year")
    return reader.parquet(folder)


def upsert_results(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    batch_starts: Sequence[datetime.date] = BATCH_STARTS,
    order: Sequence[int] = (0, 1, 2, 1),
) -> DataFrame:
    """Upsert results batch by batch into a table with one row per race entry, and return its rows.

    Batches are split by arrival date and merged in ``order``. The default ends by replaying a batch, which is a no-op.
    """
    landing = Landing(spark, data_dir)
    results_df = landing.raw("results")
    arrival_date = to_date(ARRIVAL_COLUMN)
    batches = [
        results_df.filter(
            (arrival_date >= start if start else lit(True))
            & (arrival_date < end if end else lit(True))
        )
        for start, end in pairwise([None, *batch_starts, None])
    ]
    folder = get_table_folder(resolve_output_folder(spark, destination), "results")
    schema = to_mergeable(results_df, "results").schema
    layout = compute_range_layout(
        landing.raw("races"), "race_id", landing.size("results")
    )
    target = BucketedTable(spark, folder, schema, "race_id", layout)
    for batch_index in order:
        upsert(target, batches[batch_index], "results")
    output_columns = [
        "result_id",
        "constructor_id",
        "position",
        "position_text",
        "points",
        "laps",
        "milliseconds",
        "status_id",
    ]
    return target.read().select(*RACE_ENTRY_KEY, *output_columns, ARRIVAL_COLUMN)


def late_laps_backfill(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write on-time laps partitioned by season, backfill late-arriving laps, and report the changes per season."""
    landing = Landing(spark, data_dir)
    root = resolve_output_folder(spark, destination)
    raw_df = landing.raw("lap_times")
    deadlines_df = raw_df.groupBy("race_id").agg(
        (F.min(ARRIVAL_COLUMN) + GRACE_PERIOD).alias("deadline")
    )
    races_df = materialize(
        deadlines_df.join(landing.race_years(), "race_id", "left"), "deadlines"
    )
    laps_df = skew_aware_lookup(
        raw_df, races_df, find_hot_keys(raw_df, ["race_id"])
    ).selectExpr("* EXCEPT (deadline)", f"{ARRIVAL_COLUMN} > deadline AS is_late")

    on_time_df = write_laps_by_season(laps_df.filter("NOT is_late"), root)
    before_df = materialize(
        on_time_df.groupBy("year").agg(count("*").alias("rows_before")),
        "seasons-before",
    )
    merged_df = merge_laps_by_season(
        materialize(laps_df.filter("is_late"), "late-laps"), root
    )
    after_df = merged_df.groupBy("year").agg(
        count("*").alias("rows_after"),
        count_if("is_late").alias("n_late"),
        F.sum("milliseconds").alias("total_ms"),
    )
    # Each late row in the merged table was either an insert or an update.
    return (
        after_df.join(
            before_df.toDF("year_before", "rows_before"),
            expr("year <=> year_before"),
            "left",
        )
        .fillna(0, ["rows_before", "total_ms"])
        .selectExpr(
            "year",
            "rows_before",
            "rows_after",
            "n_late - (rows_after - rows_before) AS rows_replaced",
            "total_ms",
        )
    )
