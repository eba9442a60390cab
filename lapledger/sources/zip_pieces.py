"""Splittable ZIP members, made of *chunks* that can be deflated and inflated independently.

Every chunk ends with a full flush, so together they form a standard deflate stream that any ZIP tool can read. The
first chunk is the CSV header and the others hold complete records. An extra field in the central directory stores
the chunk index, which lists the chunks' end offsets.
"""

from __future__ import annotations

import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import BinaryIO

from pyspark import cloudpickle

from lapledger.runtime.task_files import COPY_BUFFER_BYTES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EXTRA_FIELD_ID = 0x4C70
_CRC_POLYNOMIAL = 0xEDB88320

# An extra field must be under 64 KiB. Above this many chunks, adjacent chunks are merged in the index.
MAX_INDEXED_CHUNKS = 8000


def encode_chunk_index(compressed_sizes: Sequence[int]) -> bytes:
    """Encode a member's chunk index as a ZIP extra field, given the compressed size of each chunk."""
    end_offsets = list(accumulate(compressed_sizes))
    indexed_offsets = sorted(
        {*end_offsets[:: -(-len(end_offsets) // MAX_INDEXED_CHUNKS)], end_offsets[-1]}
    )
    return struct.pack(
        f"<HH{len(indexed_offsets)}Q",
        _EXTRA_FIELD_ID,
        8 * len(indexed_offsets),
        *indexed_offsets,
    )


def get_chunk_ranges(entry: zipfile.ZipInfo) -> list[tuple[int, int]]:
    """Return each chunk's byte range in a member's compressed data, or an empty list if it has no valid index."""
    extra = entry.extra if entry.compress_type == zipfile.ZIP_DEFLATED else b""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _EXTRA_FIELD_ID:
            bounds = [0, *struct.unpack_from(f"<{size // 8}Q", extra, 4)]
            return (
                list(pairwise(bounds))
                if bounds == sorted(bounds) and bounds[-1] == entry.compress_size
                else []
            )
        extra = extra[4 + size :]
    return []


def deflate_chunk(source: BinaryIO, target: BinaryIO) -> tuple[int, int]:
    """Compress the rest of ``source`` as one chunk and return the CRC and length of the uncompressed data."""
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    crc = 0
    length = 0
    while data := source.read(COPY_BUFFER_BYTES):
        crc = zlib.crc32(data, crc)
        length = length + len(data)
        target.write(compressor.compress(data))
    target.write(compressor.flush(zlib.Z_FULL_FLUSH))
    return crc, length


def inflate_chunk(
    file: BinaryIO, entry: zipfile.ZipInfo, start: int, end: int, target: BinaryIO
) -> tuple[int, int]:
    """Decompress one chunk of a member into ``target`` and return the CRC and length of the uncompressed data."""
    file.seek(entry.header_offset)
    header = struct.Struct("<26xHH")
    file.seek(
        entry.header_offset
        + header.size
        + sum(header.unpack(file.read(header.size)))
        + start
    )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    length = 0
    for offset in range(start, end, COPY_BUFFER_BYTES):
        compressed = file.read(min(COPY_BUFFER_BYTES, end - offset))
        while data := decompressor.decompress(compressed, COPY_BUFFER_BYTES):
            crc = zlib.crc32(data, crc)
            length = length + len(data)
            compressed = decompressor.unconsumed_tail
            target.write(data)
    if decompressor.eof != (end == entry.compress_size):
        raise zipfile.BadZipFile(f"{entry.filename!r} doesn't end with its last piece")
    return crc, length


def _multiply_mod_crc(a: int, b: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial. The highest bit is the constant term."""
    product = 0
    for bit in range(31, -1, -1):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC_POLYNOMIAL * (b & 1)
    return product


def combine_checksums(checksums: Iterable[tuple[int, int]]) -> tuple[int, int]:
    """Combine the ``(crc, length)`` pairs of consecutive chunks into the CRC and length of their concatenation."""
    crc, total_length = 0, 0
    for chunk_crc, length in checksums:
        byte_shift = 1 << 23
        for bit in range(length.bit_length()):
            crc = _multiply_mod_crc(crc, byte_shift) if length >> bit & 1 else crc
            byte_shift = _multiply_mod_crc(byte_shift, byte_shift)
        crc = crc ^ chunk_crc
        total_length = total_length + length
    return crc, total_length
