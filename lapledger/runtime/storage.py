"""File system metadata helpers for any storage that Spark supports (``file:``, ``hdfs:``, ``gs:``, ``s3a:``).

This module handles only names, sizes, headers, short byte ranges and empty marker files. Executors do all data I/O.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    uri: str
    is_folder: bool
    size: int


class FileSplit(NamedTuple):
    """The byte range of a file that one task reads."""

    uri: str
    start: int
    end: int
    file_size: int


def resolve(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def child(folder: str, *parts: str) -> str:
    """Return the URI of a path under ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exactly(uri: str) -> str:
    """Escape glob metacharacters so that the URI matches only itself. Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def to_escaped_url(spark: SparkSession, uri: str) -> str:
    """URL-encode a fully qualified URI to match the format of Spark's ``_metadata.file_path``."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_cls(path_cls(uri).toString()).toUri().toString()


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, including its scheme."""
    fs, path = resolve(spark, uri)
    return fs.makeQualified(path).toString()


def iter_file_prefixes(spark: SparkSession, uri: str) -> Iterator[bytes]:
    """Yield increasingly long prefixes of a file, decompressed according to its extension. The last is the whole file."""
    fs, path = resolve(spark, uri)
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(fs.getConf(), path)
    prefix = b""
    try:
        while chunk := stream.readNBytes(max(len(prefix), 4096)):
            yield (prefix := prefix + bytes(chunk))
    finally:
        stream.close()


def read_byte_range(spark: SparkSession, uri: str, start: int, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from a file at offset ``start``, without decompressing."""
    fs, path = resolve(spark, uri)
    stream = fs.open(path)
    try:
        stream.seek(start)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def get_planned_splits(scan_df: DataFrame) -> list[FileSplit]:
    """Return the input splits that Spark plans for a plain file scan, without reading any data."""
    return [
        FileSplit(
            split.toPath().toString(),
            split.start(),
            split.start() + split.length(),
            split.fileSize(),
        )
        for partition in scan_df._jdf.queryExecution().toRdd().partitions()
        for split in partition.files()
    ]


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = resolve(spark, uri)
    return fs.exists(path)


def is_same_path(spark: SparkSession, left_uri: str, right_uri: str) -> bool:
    """Return whether two URIs resolve to the same fully qualified path."""
    left_path, right_path = (
        fs.makeQualified(path)
        for fs, path in (resolve(spark, left_uri), resolve(spark, right_uri))
    )
    return left_path.equals(right_path)


def list_folder(spark: SparkSession, uri: str) -> list[FolderEntry]:
    """List the direct children of a folder, sorted by name. Raise ``FileNotFoundError`` if the folder is missing."""
    fs, path = resolve(spark, uri)
    if not fs.exists(path):
        raise FileNotFoundError(uri)
    entries = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        entries.append(
            FolderEntry(name, child(uri, name), status.isDirectory(), status.getLen())
        )
    return sorted(entries)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, path = resolve(spark, pattern)
    return len(fs.globStatus(path) or ())


def first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first file or folder that matches a glob pattern, or ``None`` if nothing matches."""
    fs, path = resolve(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[0].getPath().getName() if statuses else None


def list_glob_matches(spark: SparkSession, pattern: str) -> set[str]:
    """Return the URIs that match a glob pattern."""
    fs, path = resolve(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return set()
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return set(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
    )


def get_total_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = resolve(spark, uri)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, path = resolve(spark, uri)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {uri}")


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve(spark, uri)
    fs.createNewFile(path)
