"""Streaming jobs for lap times: deduplicated loading and data quality profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructField
from pyspark.sql.streaming import DataStreamWriter

from lapledger.catalog import ARRIVAL_COLUMN, ROW_TABLES, struct_type
from lapledger.functions.conversions import is_null_marker
from lapledger.operators.conform import conform_schema, conform_cell, is_text
from lapledger.operators.profile import per_column
from lapledger.runtime import storage
from lapledger.runtime.scratch import resolve_output_folder
from lapledger.runtime.session import SHUFFLE_PARTITIONS_SETTING, temporary_settings
from lapledger.sinks.partitions import BucketedTable, BucketLayout, compute_range_layout
from lapledger.sinks.snapshots import get_table_folder, write_snapshot
from lapledger.sources.landed import Landing
from lapledger.streaming.replay import replay

LAP_COLUMNS = ROW_TABLES["lap_times"]
PROFILE_TABLE = "lap_times_daily_profile"

# A streaming query keeps one state store per shuffle partition and commits all of them in every micro-batch.
# Start the profile query with few partitions, since each task shuffles only one row per day.
PROFILE_STATE_PARTITIONS = 2


def get_lap_store(
    spark: SparkSession, root: str, buckets: int | BucketLayout
) -> BucketedTable:
    """Return the table of deduplicated, typed laps under ``root``."""
    return BucketedTable(
        spark,
        get_table_folder(root, "lap_times"),
        struct_type(LAP_COLUMNS),
        "race_id",
        buckets,
    )


def append_distinct_laps(laps_df: DataFrame, store: BucketedTable) -> DataStreamWriter:
    """Build a writer that appends typed laps, skipping duplicates of stored rows however late they arrive.

    No watermark can bound how late a duplicate arrives, so streaming state would grow into a second copy of the table.
    Instead, each micro-batch is deduplicated against the stored rows for its races, which also makes it idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.append_new(conform_schema(batch_df, LAP_COLUMNS), keys=batch_df)

    return laps_df.drop(ARRIVAL_COLUMN).writeStream.foreachBatch(process_batch)


def compute_daily_profile(laps_df: DataFrame) -> DataFrame:
    """Count rows, nulls, null markers and failed casts per delivery date and column, for batch or streaming input."""

    def build_metrics(column: str, field: StructField) -> dict[str, str]:
        n_marker = f"count_if({is_null_marker(column)})" if is_text(field) else "0L"
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_marker": n_marker,
            "n_failed": f"count({column}) - {n_marker} - count({conform_cell(column, field, LAP_COLUMNS[field.name])})",
        }

    with_date_df = laps_df.withColumn("delivery_date", to_date(ARRIVAL_COLUMN))
    return per_column(
        with_date_df, build_metrics, list(LAP_COLUMNS), by=["delivery_date"]
    )


def write_daily_profile(laps_df: DataFrame, root: str) -> DataStreamWriter:
    """Build a writer that updates the stored daily profile. State is one row per day, so no watermark is needed."""
    writer = compute_daily_profile(laps_df).writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda profile_df, _: write_snapshot(profile_df, root, PROFILE_TABLE)
    )


def stream_load_lap_times(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stream the laps into a typed table, dropping redelivered duplicates, and return the table."""
    landing = Landing(spark, data_dir)
    layout = compute_range_layout(
        landing.raw("races"), "race_id", landing.size("lap_times")
    )
    store = get_lap_store(spark, resolve_output_folder(spark, destination), layout)
    replay(landing, ["lap_times"], lambda laps_df: append_distinct_laps(laps_df, store))
    return store.read()


def stream_daily_null_profile(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stream the laps into a data quality profile per delivery date and column, and return the stored profile."""
    landing = Landing(spark, data_dir)
    root = resolve_output_folder(spark, destination)
    folder = get_table_folder(root, PROFILE_TABLE)
    storage.make_folder(spark, folder)
    with temporary_settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(PROFILE_STATE_PARTITIONS)}
    ):
        replay(
            landing, ["lap_times"], lambda laps_df: write_daily_profile(laps_df, root)
        )
    return spark.read.schema(
        compute_daily_profile(landing.raw("lap_times")).schema
    ).parquet(folder)
