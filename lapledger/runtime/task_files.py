"""Whole-file I/O on executors.

Tasks open files through Arrow, so URIs must be local or use a scheme that Arrow supports: ``hdfs``, ``s3`` or ``gs``.
"""

from __future__ import annotations

import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lapledger.runtime import storage
from lapledger.runtime.session import create_literal_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BUFFER_BYTES = 1 << 20


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI."""
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))


def _copy_file_batches(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_folder), (target_fs, target_folder) = resolve_arrow_path(
        source
    ), resolve_arrow_path(target)
    for batch in batches:
        for file_name in batch["name"].to_pylist():
            # Readers ignore this temporary name, so a failed task attempt never exposes a partial file as data.
            temp_path = f"{target_folder}/_copying-{uuid.uuid4().hex}"
            with source_fs.open_input_file(
                f"{source_folder}/{file_name}"
            ) as source_file:
                with target_fs.open_output_stream(temp_path) as temp_file:
                    shutil.copyfileobj(source_file, temp_file, COPY_BUFFER_BYTES)
            target_fs.move(temp_path, f"{target_folder}/{file_name}")
        yield batch


def copy_files(
    spark: SparkSession, file_names: Sequence[str], source: str, target: str
) -> None:
    """Copy the given files byte for byte from the ``source`` folder to the ``target`` folder, on the executors."""
    copy_batches = partial(
        _copy_file_batches,
        source=storage.qualify_uri(spark, source),
        target=storage.qualify_uri(spark, target),
    )
    files_df = create_literal_df(spark, zip(file_names), "name string")
    files_df.mapInArrow(copy_batches, files_df.schema).write.format("noop").mode(
        "append"
    ).save()
