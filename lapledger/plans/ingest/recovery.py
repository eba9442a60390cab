"""Fault injection job that interrupts a refresh mid-publish to check that the retry repairs the destination.

Storage systems differ in what an interrupted write leaves behind, so run this against a test folder
on any new storage backend before using it for the daily job.
"""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import CATALOG
from lapledger.plans.ingest import audit
from lapledger.plans.ingest.refresh import refresh
from lapledger.runtime.scratch import resolve_output_folder
from lapledger.runtime.session import create_literal_df
from lapledger.sinks import snapshots
from lapledger.sources.landed import Landing


class FailOnceWriter:
    """A snapshot writer that fails its first write, after writing the data files but before marking them complete."""

    def __init__(self):
        self.writes: Counter[str] = Counter()
        self._lock = threading.Lock()

    def __call__(self, df: DataFrame, root: str, table: str) -> DataFrame:
        with self._lock:
            is_first_write = not self.writes
            self.writes[table] += 1
        snapshot_df = snapshots.write_snapshot(
            df, root, table, mark_finished=not is_first_write
        )
        if is_first_write:
            raise InterruptedError(f"the drill stopped publishing during table {table}")
        return snapshot_df


def refresh_retry_after_stop(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run a refresh with one injected write failure, and report each table's totals and final write attempt number."""
    archives = Landing(spark, data_dir).raw("zip_archives")
    writer = FailOnceWriter()
    load = refresh(
        archives, resolve_output_folder(spark, destination), retries=1, write=writer
    )
    attempts_df = create_literal_df(
        spark, writer.writes.items(), "table_name string, attempt int"
    )
    totals_df = audit.add_row_totals(load.tables, CATALOG, attempts_df)
    return totals_df.select("table_name", "n_rows", "filled_cells", "attempt")
