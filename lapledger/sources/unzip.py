"""ZIP extraction inside Spark tasks, the only step with no built-in Spark expression.

This module is pickled by value and shipped to executors, so it must not import the rest of the library.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

_READ_BUFFER_BYTES = 1 << 20
_BATCH_CHARACTERS = 16 << 20
_NON_BLANK_LINE = re.compile(
    r"(?:\A\ufeff?+|(?<=[\r\n]))[\x00-\x09\x0b\x0c\x0e-\x20]*+[^\r\n]++"
)

# Errors the standard library raises for truncated, corrupt or encrypted archives, or unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_if_sound(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            # Read each entry to the end, which is when zipfile verifies its checksum.
            with archive.open(entry) as stream:
                while stream.read(_READ_BUFFER_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive


def _get_file_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    return {
        entry.filename: entry
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    }


def describe(content: bytes) -> Iterator[dict]:
    """Yield one record stating whether the archive is readable and, if so, summarizing its members."""
    archive = _open_if_sound(content)
    if archive is None:
        yield {"readable": False}
        return
    members = _get_file_members(archive)
    yield {
        "readable": True,
        "n_members": len(members),
        "unpacked_bytes": sum(entry.file_size for entry in members.values()),
        "filled_members": [path for path, entry in members.items() if entry.file_size],
    }


def pieces(
    content: bytes,
    paths: str,
    piece_characters: int,
    repeat_header: bool,
    verified: bool = False,
) -> Iterator[dict]:
    """Yield the text of members matching ``paths`` in line-aligned chunks, or nothing if the archive is corrupt."""
    archive = (
        zipfile.ZipFile(io.BytesIO(content)) if verified else _open_if_sound(content)
    )
    if archive is None:
        return
    for path, entry in _get_file_members(archive).items():
        if not re.fullmatch(paths, path, re.DOTALL):
            continue
        with io.TextIOWrapper(
            archive.open(entry), encoding="utf-8", errors="replace", newline=""
        ) as stream:
            header, line_offset = "", 0
            while text := stream.read(piece_characters) + stream.readline():
                yield {
                    "path": path,
                    "lines_before": line_offset,
                    "content": header + text,
                }
                line_offset += text.count("\n") + text.count("\r") - text.count("\r\n")
                if (
                    repeat_header
                    and not header
                    and (header_match := _NON_BLANK_LINE.search(text))
                ):
                    header = header_match[0] + "\n"


def expand_batches(
    batches: Iterable[pa.RecordBatch],
    expand: Callable[[bytes], Iterator[dict]],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``content`` with the records ``expand`` yields for it, in batches of bounded size."""

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns("content").take(row_indices)
        expanded = pa.RecordBatch.from_pylist(records, added)
        return pa.RecordBatch.from_arrays(
            passthrough.columns + expanded.columns,
            passthrough.schema.names + added.names,
        )

    for batch in batches:
        row_indices, records, n_chars = [], [], 0
        for row_index, content in enumerate(batch["content"]):
            for record in expand(content.as_py() or b""):
                row_indices.append(row_index)
                records.append(record)
                n_chars += len(record.get("content", ""))
                if n_chars >= _BATCH_CHARACTERS:
                    yield build_batch(batch, row_indices, records)
                    row_indices, records, n_chars = [], [], 0
        if row_indices:
            yield build_batch(batch, row_indices, records)
