"""Downloaded exports: one row per ZIP file, with ``archive_id``, ``feed``, ``fetched_at`` and ``content``.

An archive is *readable* if all its members decompress with a valid checksum. Corrupt archives never fail a job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.catalog import struct_type
from lapledger.functions import delimited
from lapledger.functions.wall_clock import utc_wall_clock
from lapledger.operators.selection import fetch_rows_by_key
from lapledger.runtime.scratch import materialize
from lapledger.sources import exports, unzip

cloudpickle.register_pickle_by_value(unzip)

# Members are streamed in chunks of about this size, so a large member never has to fit in memory.
CHUNK_CHARACTERS = 4 << 20

# Number of recent downloads per feed to check for a readable archive before falling back to older ones.
NUM_RECENT_DOWNLOADS = 2

_ARCHIVE_STATS_SCHEMA = struct_type(
    "readable boolean, n_members int, unpacked_bytes bigint"
).add("filled_members", ArrayType(StringType()))
_CHUNK_SCHEMA = struct_type("path string, lines_before bigint, content string")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Read ZIP files from storage, using the parent folder name as ``feed`` and the modification time as ``fetched_at``.

    Spark limits each file to 2 GiB.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.zip", recursiveFileLookup=True)
        .load(root)
    )
    return files_df.selectExpr(
        "xxhash64(path) AS archive_id",
        "element_at(split(path, '/'), -2) AS feed",
        f"{utc_wall_clock('_metadata.file_modification_time')} AS fetched_at",
        "content",
    )


def _flat_map_archives(
    archives_df: DataFrame, expand: Callable[[bytes], Iterator[dict]], added: StructType
) -> DataFrame:
    passthrough_fields = [
        field for field in archives_df.schema if field.name != "content"
    ]
    map_batches = partial(
        unzip.expand_batches, expand=expand, added=to_arrow_schema(added)
    )
    return archives_df.mapInArrow(
        map_batches, StructType(passthrough_fields + added.fields)
    )


def describe_archives(archives_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``readable``, ``n_members``, ``unpacked_bytes`` and ``filled_members``."""
    return _flat_map_archives(archives_df, unzip.describe, _ARCHIVE_STATS_SCHEMA)


def get_latest_readable_archives(archives_df: DataFrame) -> DataFrame:
    """Return ``feed``, ``fetched_at``, ``archive_id`` and ``filled_members`` for each feed's latest readable archive."""
    stats_df = describe_archives(
        archives_df.select("archive_id", "feed", "fetched_at", "content")
    )
    latest_archive = F.max(struct("fetched_at", "archive_id", "filled_members")).alias(
        "newest"
    )
    return (
        stats_df.where("readable")
        .groupBy("feed")
        .agg(latest_archive)
        .select("feed", "newest.*")
    )


def unpack_table_files(
    archives_df: DataFrame,
    *tables: str,
    piece_characters: int = CHUNK_CHARACTERS,
    verified: bool = False,
) -> DataFrame:
    """Extract all table files, or only the named tables, from readable archives, with ``table_name`` and ``content``.

    A large file is split into several rows, each a standalone CSV chunk that starts with the file's header.
    Set ``verified`` to skip the integrity check for archives already known to be readable.
    """
    path_pattern = (
        "|".join(re.escape(table + exports.TABLE_SUFFIX) for table in tables)
        or exports.TABLE_PATH_PATTERN
    )
    expand = partial(
        unzip.pieces,
        paths=path_pattern,
        piece_characters=piece_characters,
        repeat_header=True,
        verified=verified,
    )
    return exports.filter_table_files(
        _flat_map_archives(archives_df, expand, _CHUNK_SCHEMA)
    ).drop("lines_before")


def _select_latest_archives(archives_df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_readable_archives`, but open a feed's older archives only if all recent ones are corrupt."""
    version_cols = ["feed", "fetched_at", "archive_id"]
    recency_rank = row_number().over(
        Window.partitionBy("feed").orderBy(desc("fetched_at"), desc("archive_id"))
    )
    # Spark also applies the rank filter before the shuffle, which avoids shuffling a feed's full history.
    ranked_df = archives_df.select(*version_cols, recency_rank.alias("recency"))
    recent_df = materialize(
        ranked_df.where(col("recency") <= NUM_RECENT_DOWNLOADS), "recent-archives"
    )
    candidates_df = fetch_rows_by_key(
        archives_df, recent_df, ["archive_id"], "fetched_at"
    )
    latest_df = materialize(
        get_latest_readable_archives(candidates_df).select(*version_cols),
        "chosen-archives",
    )

    unresolved_feeds_df = recent_df.where(col("recency") == NUM_RECENT_DOWNLOADS).join(
        latest_df, "feed", "left_anti"
    )
    if unresolved_feeds_df.isEmpty():
        return latest_df
    unchecked_df = (
        archives_df.select(*version_cols)
        .join(unresolved_feeds_df, "feed", "left_semi")
        .join(recent_df, "archive_id", "left_anti")
    )
    fallback_df = get_latest_readable_archives(
        fetch_rows_by_key(
            archives_df,
            materialize(unchecked_df, "untried-archives"),
            ["archive_id"],
            "fetched_at",
        )
    )
    return latest_df.union(
        materialize(fallback_df.select(*version_cols), "older-archives")
    )


def get_latest_table_files(archives_df: DataFrame, *tables: str) -> DataFrame:
    """Return the table files from each feed's latest readable archive."""
    latest_df = fetch_rows_by_key(
        archives_df, _select_latest_archives(archives_df), ["archive_id"], "fetched_at"
    )
    return unpack_table_files(
        latest_df.select("feed", "archive_id", "content"), *tables, verified=True
    )


def explode_archive_lines(
    archives_df: DataFrame, piece_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Explode ``content`` into one row per non-blank line of each member, with ``member``, ``line_no`` and ``line``."""
    passthrough_cols = [name for name in archives_df.columns if name != "content"]
    expand = partial(
        unzip.pieces, paths=".*", piece_characters=piece_characters, repeat_header=False
    )
    text_expr = (
        f"if(lines_before = 0, {delimited.strip_byte_order_mark('content')}, content)"
    )
    return (
        _flat_map_archives(archives_df, expand, _CHUNK_SCHEMA)
        .selectExpr(
            "*", f"posexplode({delimited.split_lines(text_expr)}) AS (index, line)"
        )
        .where(delimited.is_non_blank("line"))
        .select(
            *passthrough_cols,
            col("path").alias("member"),
            expr("lines_before + index + 1 AS line_no"),
            "line",
        )
    )
