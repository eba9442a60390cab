"""Snapshots: one Parquet folder per table under a root, fully overwritten on every write.

A snapshot is *finished* once Spark has written its ``_SUCCESS`` marker. The readers in this module reject
unfinished snapshots, so partial output from an interrupted write is never read as data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapledger.runtime import storage
from lapledger.runtime.session import map_concurrently
from lapledger.runtime.task_files import copy_files

# Below this size, rewriting a table is cheaper than launching file copy tasks. Both produce the same rows.
FILE_COPY_BYTES = 32 << 20

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Expected contents of a Parquet table folder: data files, partition folders, markers, checksums and uncommitted writes.
_TABLE_CONTENTS_GLOB = "{part-*.parquet,*=*,_*,.*.crc,.spark-staging-*}"

SnapshotWriter = Callable[[DataFrame, str, str], DataFrame]

log = logging.getLogger(__name__)


class UnfinishedSnapshotError(RuntimeError):
    """Raised when a table's last write did not complete."""


class _ListedTableName(str):
    """A table name decoded from a storage listing. ``folder`` holds the original folder name."""

    folder: str

    def __new__(cls, folder: str):
        table = super().__new__(cls, unquote(folder))
        table.folder = folder
        return table


def get_table_folder(root: str, table: str) -> str:
    """Return a table's folder. Names come from exports, so they are URL-encoded to stay directly under ``root``."""
    if isinstance(table, _ListedTableName):
        return storage.child(root, table.folder)
    if not table or table.startswith((".", "_")):
        raise ValueError(f"{table!r} can't be the name of a table")
    return storage.child(root, quote(table, safe=""))


def write_snapshot(
    rows: DataFrame,
    root: str,
    table: str,
    partition_by: Sequence[str] = (),
    mark_finished: bool = True,
) -> DataFrame:
    """Overwrite a table's snapshot and return a DataFrame that reads the written files.

    Raises ``FileExistsError`` without modifying the folder if it contains anything other than a Parquet table.
    """
    spark = rows.sparkSession
    folder = get_table_folder(root, table)
    folder_glob = storage.exactly(folder)
    num_entries = storage.count_glob_matches(spark, storage.child(folder_glob, "*"))
    if num_entries and num_entries > storage.count_glob_matches(
        spark, storage.child(folder_glob, _TABLE_CONTENTS_GLOB)
    ):
        raise FileExistsError(
            f"{folder} holds files that aren't part of a Parquet table"
        )
    writer = rows.write.option(_SUCCESS_MARKER_SETTING, mark_finished).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, "overwrite", list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder_glob)


def write_snapshots(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    """Overwrite several snapshots concurrently and return DataFrames that read the written files."""
    return map_concurrently(
        spark, lambda table: write_snapshot(tables[table], root, table), tables
    )


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """List the table names under ``root``, including unfinished snapshots."""
    entries = storage.list_folder(spark, root)
    return [
        _ListedTableName(entry.name)
        for entry in entries
        if entry.is_folder and not entry.name.startswith((".", "_"))
    ]


def read_snapshot(
    spark: SparkSession, root: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a finished snapshot. Pass the schema it was written with to avoid a schema inference job."""
    folder = get_table_folder(root, table)
    if not storage.exists(spark, storage.child(folder, "_SUCCESS")):
        raise UnfinishedSnapshotError(f"{folder} holds no finished snapshot")
    return spark.read.load(storage.exactly(folder), "parquet", schema)


def read_snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read every snapshot under ``root``. Raises :class:`UnfinishedSnapshotError` if any is unfinished."""
    return map_concurrently(
        spark,
        lambda table: read_snapshot(spark, root, table),
        list_snapshots(spark, root),
    )


def _replicate_snapshot(
    staged: DataFrame, destination: str, table: str, source: str
) -> DataFrame:
    """Replicate the snapshot in the ``source`` folder to the destination, decoding as little data as possible.

    Spark rewrites one file, which overwrites the previous snapshot, and executors copy the remaining files byte for
    byte. Falls back to a full rewrite for small or partitioned tables, and for storage that only Spark can access.
    """
    spark = staged.sparkSession
    target = get_table_folder(destination, table)
    source_glob = storage.exactly(source)
    if storage.get_total_bytes(
        spark, source
    ) < FILE_COPY_BYTES or storage.count_glob_matches(spark, f"{source_glob}/*=*"):
        return write_snapshot(staged, destination, table)
    first_file, *remaining_files = sorted(
        uri.rpartition("/")[2]
        for uri in storage.list_glob_matches(spark, f"{source_glob}/[!_.]*")
    )
    first_file_df = spark.read.schema(staged.schema).parquet(
        storage.exactly(storage.child(source, first_file))
    )
    write_snapshot(first_file_df, destination, table, mark_finished=False)
    try:
        copy_files(spark, remaining_files, source, target)
    except PythonException as exc:
        log.warning(
            "tasks could not copy the files of %s, so it is rewritten: %s", table, exc
        )
        return write_snapshot(staged, destination, table)
    storage.touch(spark, storage.child(target, "_SUCCESS"))
    return read_snapshot(spark, destination, table, staged.schema)


def copy_snapshot(
    staged: DataFrame,
    staging: str,
    destination: str,
    table: str,
    write: SnapshotWriter | None = None,
) -> DataFrame:
    """Copy one snapshot, already read as ``staged``, to the destination and return a DataFrame that reads the copy.

    A completed copy leaves a marker file identifying the source write. The copy is skipped if that marker exists.
    """
    spark = staged.sparkSession
    if storage.is_same_path(spark, staging, destination):
        raise ValueError("staging and destination must be different folders")
    write = write or partial(
        _replicate_snapshot, source=get_table_folder(staging, table)
    )
    # Spark includes a unique write ID in every data file name.
    data_files_glob = storage.child(
        storage.exactly(get_table_folder(staging, table)), "part-*-*.parquet"
    )
    first_file = storage.first_match(spark, data_files_glob)
    if not first_file:
        return write(staged, destination, table)
    marker_path = storage.child(
        get_table_folder(destination, table), "_COPY_OF_" + first_file.partition(".")[0]
    )
    if storage.exists(spark, marker_path):
        return read_snapshot(spark, destination, table, staged.schema)
    copied_df = write(staged, destination, table)
    storage.touch(spark, marker_path)
    return copied_df


def publish_staged(
    spark: SparkSession, staging: str, destination: str
) -> dict[str, DataFrame]:
    """Copy every snapshot from ``staging`` to ``destination`` and return DataFrames that read the copies.

    Nothing is copied unless all staged snapshots are finished. A retry after a failure copies only
    the tables that are still missing.
    """
    staged_dfs = read_snapshots(spark, staging)
    return map_concurrently(
        spark,
        lambda table: copy_snapshot(staged_dfs[table], staging, destination, table),
        staged_dfs,
    )
