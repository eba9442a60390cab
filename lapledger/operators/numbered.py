"""Scratch tables of heavy rows that receive small results later, without being shuffled for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
)

from lapledger.runtime.scratch import ScratchFolder


class NumberedTable:
    """``rows``, stored once with a unique ``row_id``.

    Up to ``lot_rows`` consecutive rows of a task form a *lot*. The table is bucketed by lot, so writing it takes no
    shuffle and at most one file per lot, and a join by lot moves only the other side.
    """

    def __init__(
        self,
        scratch: ScratchFolder,
        rows: DataFrame,
        name: str,
        lot_rows: int,
        **parquet_options,
    ):
        self._lot = expr(f"row_id DIV {lot_rows}").alias("lot")
        numbered = rows.withColumn("row_id", monotonically_increasing_id()).select(
            "*", self._lot
        )
        self._stored = scratch.materialize_bucketed(
            numbered, name, "lot", **parquet_options
        )
        self.rows = self._stored.drop("lot")

    def joined(self, results: DataFrame, column: str) -> DataFrame:
        """The rows with ``column`` of ``results``, or null. ``results`` has at most one row per ``row_id``."""
        by_row = map_from_entries(collect_list(struct("row_id", column))).alias(
            "by_row"
        )
        met = self._stored.join(results.groupBy(self._lot).agg(by_row), "lot", "left")
        # A plain projection could be merged into a later one, for which every row would get a copy of its lot's map.
        return met.select(
            *self.rows.columns,
            explode(array(try_element_at("by_row", "row_id"))).alias(column),
        )
