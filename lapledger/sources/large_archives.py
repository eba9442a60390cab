"""Distributed extraction of a single ZIP file on storage, with no limit on archive or member size.

A table file with a chunk index (see ``zip_pieces``) is inflated by one task per chunk. Any other member is streamed
to shared storage by a single task, since a plain deflate stream isn't splittable. Tasks open files through Arrow, so
the source and destination URIs must be local or use a scheme Arrow supports, such as ``hdfs``, ``s3`` or ``gs``.
"""

from __future__ import annotations

import re
import shutil
import sys
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lapledger.runtime import storage
from lapledger.runtime.task_files import COPY_BUFFER_BYTES, resolve_arrow_path
from lapledger.sources.exports import TABLE_PATH_PATTERN, TABLE_SUFFIX
from lapledger.sources.zip_pieces import (
    inflate_chunk,
    combine_checksums,
    get_chunk_ranges,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _list_entries(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_path(uri)
    with fs.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        for entry in (entry for _ in batches for entry in archive.infolist()):
            is_last = archive.getinfo(entry.filename) is entry
            is_table = (
                is_last
                and entry.file_size
                and re.fullmatch(TABLE_PATH_PATTERN, entry.filename)
            )
            table = entry.filename.removesuffix(TABLE_SUFFIX) if is_table else ""
            values = (
                table,
                len(get_chunk_ranges(entry)) if is_table else 0,
                entry.CRC,
                entry.file_size,
            )
            yield pa.record_batch(
                [[value] for value in values],
                ["table_name", "n_pieces", "crc", "length"],
            )


def _unpack_entry(
    uri: str, folder: str, entry_id: int, chunk_id: int | None, should_write: bool
) -> tuple[int, int]:
    """Read one chunk of an entry (the whole entry if ``chunk_id`` is None) and return its CRC and length.

    If ``should_write`` is set, write the data as a part file with a header in the entry's output folder.
    """
    (source_fs, path), (target_fs, parts_dir) = resolve_arrow_path(
        uri
    ), resolve_arrow_path(f"{folder}/{entry_id}")
    # Readers ignore this file name, so partial output from a failed attempt is never read as data.
    temp_path = f"{parts_dir}/_unpacking-{uuid.uuid4().hex}"
    if should_write:
        target_fs.create_dir(parts_dir)
    with source_fs.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        entry = archive.infolist()[entry_id]
        target = (
            target_fs.open_output_stream(temp_path)
            if should_write
            else pa.MockOutputStream()
        )
        with target, archive.open(entry) as member:
            if chunk_id is None:
                shutil.copyfileobj(member, target, COPY_BUFFER_BYTES)
                checksum = entry.CRC, entry.file_size
            else:
                ranges = get_chunk_ranges(entry)
                inflate_chunk(file, entry, *ranges[0], target)
                checksum = inflate_chunk(file, entry, *ranges[chunk_id], target)
    if should_write:
        target_fs.move(temp_path, f"{parts_dir}/part-{chunk_id or 0:05}{TABLE_SUFFIX}")
    return checksum


def _run_unpack_tasks(
    batches: Iterable[pa.RecordBatch], work: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for task_id in (
        task_id for batch in batches for task_id in batch["id"].to_pylist()
    ):
        crc, length = _unpack_entry(*work[task_id])
        yield pa.record_batch({"task": [task_id], "crc": [crc], "length": [length]})


def unpack_large_archive(spark: SparkSession, uri: str, folder: str) -> dict[str, str]:
    """Extract an archive's table files into a folder and return each table's file or part folder, keyed by name.

    Fails if any entry, including a non-table entry, can't be extracted or has a checksum mismatch.
    """
    uri, folder = storage.qualify_uri(spark, uri), storage.qualify_uri(spark, folder)
    schema = "table_name string, n_pieces bigint, crc bigint, length bigint"
    entries = (
        spark.range(1, numPartitions=1)
        .mapInArrow(partial(_list_entries, uri=uri), schema)
        .collect()
    )
    folder, work, table_paths = storage.child(folder, uuid.uuid4().hex), [], {}
    for entry_id, (table, n_chunks, _, _) in enumerate(entries):
        chunk_ids = range(n_chunks) if n_chunks > 1 else [None]
        work += [
            (uri, folder, entry_id, chunk_id, bool(table) and chunk_id != 0)
            for chunk_id in chunk_ids
        ]
        if table:
            parts_dir = storage.child(folder, str(entry_id))
            table_paths[table] = (
                parts_dir
                if n_chunks > 1
                else storage.child(parts_dir, f"part-00000{TABLE_SUFFIX}")
            )
    tasks_df = spark.range(len(work), numPartitions=max(len(work), 1))
    checksums = defaultdict(list)
    results = tasks_df.mapInArrow(
        partial(_run_unpack_tasks, work=work), "task bigint, crc bigint, length bigint"
    ).collect()
    for (_, _, entry_id, _, _), (_, crc, length) in zip(
        work, sorted(results), strict=True
    ):
        checksums[entry_id].append((crc, length))
    for entry_id, entry in enumerate(entries):
        if combine_checksums(checksums[entry_id]) != (entry.crc, entry.length):
            raise zipfile.BadZipFile(f"bad checksum for table {entry.table_name!r}")
    return table_paths
