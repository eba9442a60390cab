"""Unpacked exports: one row per file, with ``feed``, ``export_date``, ``path`` and ``content``.

A *feed* is one source database, and an *export* is a full dump of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    expr,
    get,
    make_valid_utf8,
    sort_array,
    split,
    xxhash64,
)

from lapledger.functions.sql_text import matches
from lapledger.operators.selection import fetch_rows_by_key
from lapledger.runtime import storage
from lapledger.runtime.scratch import materialize

TABLE_SUFFIX = ".csv"

# Matches table files: top-level, non-hidden files with a lowercase suffix.
TABLE_PATH_PATTERN = r"[^/_.][^/]*\.csv"

# Parquet options for tables that store a whole file per row. Small row groups let a Parquet file be split
# across tasks, and limit the memory used by each read batch.
FILE_TABLE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary#content": False,
}


def read_export_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read many small exports stored as ``<root>/<feed>/<yyyy-mm-dd>/<table>.csv``.

    Each file becomes one row. For files too large to fit in a row, see :mod:`lapledger.sources.csv_folders`.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*" + TABLE_SUFFIX
    )
    path_parts = split("path", "/")
    return (
        reader.load(storage.child(root, "*", "????-??-??"))
        .select(
            xxhash64("path").alias("file_id"),
            element_at(path_parts, -3).alias("feed"),
            # Derive this from _metadata so that filters on it prune files without opening them.
            element_at(split("_metadata.file_path", "/"), -2)
            .try_cast("date")
            .alias("export_date"),
            element_at(path_parts, -1).alias("path"),
            make_valid_utf8(col("content").cast("string")).alias("content"),
        )
        .filter(col("export_date").isNotNull())
    )


def is_table_path(path_expr: str) -> str:
    """Return a SQL predicate that checks whether a path within an export is a table file."""
    return matches(path_expr, TABLE_PATH_PATTERN)


def table_name(path_expr: str) -> str:
    """Return a SQL expression that strips the final suffix from a table file's path."""
    return f"left({path_expr}, length({path_expr}) - {len(TABLE_SUFFIX)})"


def filter_table_files(files: DataFrame, *tables: str) -> DataFrame:
    """Filter to non-empty table files, optionally only the named tables, and add ``table_name``."""
    if tables:
        files = files.filter(
            col("path").isin([table + TABLE_SUFFIX for table in tables])
        )
    table_files_df = files.filter(f"{is_table_path('path')} AND content <> ''")
    return table_files_df.withColumn("table_name", expr(table_name("path")))


def _select_export_per_feed(files: DataFrame, export_date_agg: Column) -> DataFrame:
    export_keys_df = materialize(
        files.groupBy("feed").agg(export_date_agg.alias("export_date")),
        "chosen-exports",
    )
    return fetch_rows_by_key(
        files, export_keys_df, ["feed", "export_date"], "export_date"
    )


def newest_exports(files: DataFrame) -> DataFrame:
    """Return the files of each feed's latest export. Missing files are never backfilled from older exports."""
    return _select_export_per_feed(files, F.max("export_date"))


def get_earliest_exports(files: DataFrame) -> DataFrame:
    """Return the files of each feed's earliest export."""
    return _select_export_per_feed(files, F.min("export_date"))


def previous_exports(files: DataFrame) -> DataFrame:
    """Return the files of each feed's second most recent export, for feeds that have one."""
    # The set's size is bounded by the number of distinct dates, regardless of how many files a feed has.
    return _select_export_per_feed(
        files, get(sort_array(collect_set("export_date"), asc=False), 1)
    )
