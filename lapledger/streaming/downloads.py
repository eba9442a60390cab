"""Streaming refresh of the published tables as downloads land, instead of once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.streaming import DataStreamWriter

from lapledger.catalog import CATALOG
from lapledger.operators.selection import fetch_rows_by_key
from lapledger.plans.ingest import audit
from lapledger.runtime.scratch import ScratchFolder, resolve_output_folder
from lapledger.sinks.feed_tables import FILE_KEY, FeedTables
from lapledger.sinks.partitions import estimate_bucket_count
from lapledger.sources import exports
from lapledger.sources.archives import get_latest_readable_archives, unpack_table_files
from lapledger.sources.landed import Landing
from lapledger.streaming.replay import replay

_LEDGER_SCHEMA = "fetched_at timestamp, archive_id bigint"


def _find_newer_archives(archives_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each feed's latest readable archive, if it is newer than the loaded one.

    ``tables`` lists the archive's tables and ``old_tables`` lists those currently loaded for the feed.
    """
    version = struct("fetched_at", "archive_id")
    loaded_df = ledger_df.groupBy("feed").agg(
        F.max(version).alias("loaded"), collect_list("table_name").alias("had")
    )
    paths_expr = f"filter(filled_members, path -> {exports.is_table_path('path')})"
    tables_expr = f"transform({paths_expr}, path -> {exports.table_name('path')})"
    return (
        get_latest_readable_archives(archives_df)
        .join(loaded_df, "feed", "left")
        .filter(col("loaded").isNull() | (version > col("loaded")))
        .selectExpr(
            "feed",
            "fetched_at",
            "archive_id",
            f"{tables_expr} AS tables",
            "coalesce(had, array()) AS old_tables",
        )
    )


def load_newer_archives(archives_df: DataFrame, dataset: FeedTables) -> None:
    """Overwrite each feed for which ``archives_df`` has a readable archive newer than the loaded one.

    The ledger is written last, so a retry after a failure reloads the same archives. An archive with no
    tables gets a ledger row with a null table name, which still prevents older archives from being loaded.
    """
    ledger = dataset.ledger(_LEDGER_SCHEMA)
    with ScratchFolder(archives_df.sparkSession, "newer-archives") as scratch:
        newer_df = scratch.materialize(
            _find_newer_archives(archives_df, ledger.read()), "feeds"
        )
        if newer_df.isEmpty():
            return
        selected_df = fetch_rows_by_key(
            archives_df, newer_df, ["archive_id"], "fetched_at"
        )
        changed_keys_df = newer_df.selectExpr(
            "feed", "explode(array_union(tables, old_tables)) AS table_name"
        )
        dataset.replace(changed_keys_df, unpack_table_files(selected_df, verified=True))
        ledger_rows_df = newer_df.selectExpr(
            "feed", "explode_outer(tables) AS table_name", "fetched_at", "archive_id"
        )
        ledger.replace_keys(newer_df.select("feed"), ledger_rows_df)


def build_refresh_writer(
    archives_df: DataFrame, dataset: FeedTables
) -> DataStreamWriter:
    """Build a writer that runs :func:`load_newer_archives` on each micro-batch. Archives may arrive out of order."""
    return archives_df.writeStream.foreachBatch(
        lambda batch_df, _: load_newer_archives(batch_df, dataset)
    )


def get_loaded_files(dataset: FeedTables) -> DataFrame:
    """Return the ``feed``, ``table_name`` and ``archive_id`` of each table file currently loaded in the dataset."""
    return (
        dataset.ledger(_LEDGER_SCHEMA)
        .read()
        .select(*FILE_KEY, "archive_id")
        .dropna(subset="table_name")
    )


def stream_ingest_archives(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stream the archives into one table per table name and return the final totals per feed and table."""
    landing = Landing(spark, data_dir)
    dataset = FeedTables(
        spark,
        resolve_output_folder(spark, destination),
        CATALOG,
        estimate_bucket_count(landing.size("zip_archives")),
    )
    replay(
        landing,
        ["zip_archives"],
        lambda archives_df: build_refresh_writer(archives_df, dataset),
    )
    return audit.add_row_totals(
        dataset.read(), CATALOG, get_loaded_files(dataset)
    ).drop("int_total")
