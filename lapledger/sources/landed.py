"""Reader for the landing zone, a folder with one ``<table>.parquet`` per source table.

*Row tables* hold parsed but uncleaned CSV rows: ids are numeric and all other columns are strings.
The two *file tables* hold whole exports, either extracted (``csv_files``) or as downloaded (``zip_archives``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from lapledger.catalog import (
    ARRIVAL_COLUMN,
    RACE_ENTRY_KEY,
    EVENT_TABLES,
    ROW_TABLES,
    struct_type,
)
from lapledger.operators.conform import conform_schema
from lapledger.operators.skew import HotKeys, find_hot_keys
from lapledger.operators.versions import get_latest_typed_rows
from lapledger.runtime import storage

_FILE_TABLE_SCHEMAS = {
    "csv_files": struct_type(
        "file_id bigint, feed string, export_date date, path string, content string"
    ),
    "zip_archives": struct_type(
        "archive_id bigint, feed string, fetched_at timestamp"
    ).add("content", BinaryType()),
}


def _get_text_columns(table: str) -> list[str]:
    """Return the columns of a row table that land as strings, i.e. all except the ids."""
    return [
        name for name, data_type in ROW_TABLES[table].items() if data_type != "bigint"
    ]


def landed_schema(table: str) -> StructType:
    """Return a table's raw schema in the landing zone."""
    if table in _FILE_TABLE_SCHEMAS:
        return _FILE_TABLE_SCHEMAS[table]
    columns = {**ROW_TABLES[table], **dict.fromkeys(_get_text_columns(table), "string")}
    return struct_type(
        {**columns, ARRIVAL_COLUMN: "timestamp"} if table in EVENT_TABLES else columns
    )


@dataclass(frozen=True)
class Landing:
    """Reads landing zone tables as raw, typed or current (latest version) rows."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return storage.child(self.folder, f"{table}.parquet")

    def size(self, table: str) -> int:
        """Return a table's size on storage in bytes."""
        return storage.get_total_bytes(self.spark, self.path(table))

    def raw(self, table: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.schema(landed_schema(table)).parquet(self.path(table))

    def stream(self, table: str, **options) -> DataFrame:
        """Read a raw table as a file stream, including files in nested folders."""
        reader = self.spark.readStream.schema(landed_schema(table)).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(self.path(table))

    def raw_tables(
        self, tables: Iterable[str] = tuple(ROW_TABLES)
    ) -> dict[str, DataFrame]:
        """Read raw row tables without the arrival timestamp added on landing."""
        return {table: self.raw(table).drop(ARRIVAL_COLUMN) for table in tables}

    def text_cells(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read only the string columns of raw row tables."""
        return {
            table: self.raw(table).select(_get_text_columns(table)) for table in tables
        }

    def typed(self, table: str) -> DataFrame:
        """Read all rows of a row table, converting null markers to null and casting to the declared types."""
        return conform_schema(self.raw(table), ROW_TABLES[table])

    def current(self, table: str, hot_entries: HotKeys | None = None) -> DataFrame:
        """Return the latest typed version of each record in an event table.

        Pass the table's hot entries if downstream processing is per race entry: when there are no hot keys, this
        avoids a second shuffle.
        """
        raw_df = self.raw(table)
        return get_latest_typed_rows(
            raw_df if hot_entries is None else hot_entries.gather(raw_df), table
        )

    def race_years(self) -> DataFrame:
        """Return the ``race_id`` and typed ``year`` of every race."""
        return self.typed("races").select("race_id", "year")

    def hot_races_and_entries(self, *tables: str) -> tuple[HotKeys, HotKeys]:
        """Find the races, and entries within them, that have too many rows in these event tables for one task."""
        keys_df = reduce(
            DataFrame.union,
            (self.raw(table).select(*RACE_ENTRY_KEY) for table in tables),
        )
        hot_races = find_hot_keys(keys_df, ["race_id"])
        return hot_races, hot_races.narrow(keys_df, RACE_ENTRY_KEY)
