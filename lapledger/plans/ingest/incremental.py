"""Incremental refresh that parses only the files whose content changed since the last load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.catalog import CATALOG
from lapledger.operators.selection import fetch_rows_by_key
from lapledger.plans.ingest import audit
from lapledger.runtime.scratch import materialize, resolve_output_folder
from lapledger.sinks.feed_tables import FILE_KEY, FeedTables
from lapledger.sinks.partitions import estimate_bucket_count
from lapledger.sources import exports
from lapledger.sources.landed import Landing


def sync_exports(
    files_df: DataFrame,
    dataset: FeedTables,
    select_exports: Callable[[DataFrame], DataFrame] = exports.newest_exports,
) -> DataFrame:
    """Sync a dataset to the export that ``select_exports`` returns for each feed, and return the actions taken.

    The result has an ``action`` for each feed and table: added, replaced, removed or kept. A stored ledger of
    content hashes tracks the loaded files. If no file differs from the ledger, nothing is parsed or written.
    """
    ledger = dataset.ledger("digest string")
    selected_files_df = exports.filter_table_files(select_exports(files_df))
    action_expr = """
        CASE WHEN digest IS NULL THEN 'removed' WHEN loaded IS NULL THEN 'added'
             WHEN digest = loaded THEN 'kept' ELSE 'replaced' END"""
    diff_df = (
        selected_files_df.selectExpr(
            *FILE_KEY, "file_id", "export_date", "sha2(content, 256) AS digest"
        )
        .join(ledger.read().withColumnRenamed("digest", "loaded"), FILE_KEY, "full")
        .selectExpr(
            *FILE_KEY, "file_id", "export_date", "digest", f"{action_expr} AS action"
        )
    )
    actions_df = materialize(diff_df, "file-actions")

    changes_df = actions_df.filter("action <> 'kept'")
    if not changes_df.isEmpty():
        changed_keys_df = changes_df.select(*FILE_KEY)
        # Mark these files as in progress, so that if this run fails the next one reloads them regardless of its input.
        ledger.replace_keys(
            changed_keys_df, changed_keys_df.withColumn("digest", lit("loading"))
        )
        dataset.replace(
            changed_keys_df,
            exports.filter_table_files(
                fetch_rows_by_key(files_df, changes_df, ["file_id"], "export_date")
            ),
        )
        ledger.replace_keys(
            changed_keys_df,
            changes_df.filter("action <> 'removed'").select(*FILE_KEY, "digest"),
        )
    return actions_df.select(*FILE_KEY, "action")


def changed_files_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish each feed's previous export, incrementally refresh to the latest, and report the action per file."""
    landing = Landing(spark, data_dir)
    files_df = landing.raw("csv_files")
    dataset = FeedTables(
        spark,
        resolve_output_folder(spark, destination),
        CATALOG,
        estimate_bucket_count(landing.size("csv_files")),
    )
    sync_exports(files_df, dataset, exports.previous_exports)
    actions_df = sync_exports(files_df, dataset)
    return audit.add_row_totals(dataset.read(), CATALOG, actions_df).drop("int_total")
