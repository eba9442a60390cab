"""Word shingle sets.

Text is split into words on ASCII whitespace, with only A to Z lowercased. A shingle is ``width`` consecutive words.
A text with fewer words produces a single shingle, and a text without words produces none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from lapledger.llm import batches

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _shingle_windows(
    texts: pa.Array, width: int
) -> tuple[list[np.ndarray], pa.Array, np.ndarray]:
    """Return the word ids at each shingle position, the vocabulary, and the offsets of each text's shingles.

    Word ids start at 1; 0 pads the single shingle of a short text.
    """
    data, offsets = batches.byte_view(texts)
    words = batches.words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_ids, vocabulary = batches.factorize(words.values)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_ids = np.insert(word_ids + 1, np.repeat(words.bounds[1:], padding), 0)
    n_shingles = np.maximum(words.counts + padding - width + 1, 0)
    shingle_offsets = batches.lengths_to_offsets(n_shingles)
    word_offsets = batches.lengths_to_offsets(words.counts + padding)
    starts = np.arange(shingle_offsets[-1]) + np.repeat(
        (word_offsets - shingle_offsets)[:-1], n_shingles
    )
    return (
        [padded_ids[position:][starts] for position in range(width)],
        vocabulary,
        shingle_offsets,
    )


def _split_into_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        batches.sorted_distinct(text_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1])
    ]


def exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted dense ids. The ids are collision-free but not comparable across calls."""
    ids_by_position, _, offsets = _shingle_windows(texts, width)
    return _split_into_sets(batches.factorize_rows(*ids_by_position), offsets)


def hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes. The hashes are stable across tasks."""
    ids_by_position, vocabulary, offsets = _shingle_windows(texts, width)
    word_hashes = np.array(
        [0, *map(xxhash.xxh3_64_intdigest, batches.as_list(vocabulary))], np.uint64
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for word_ids in ids_by_position:
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ word_hashes[word_ids]
        ) * _ODD_MULTIPLIER
    return _split_into_sets(hashes.view(np.int64), offsets)


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert sets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        batches.lengths_to_offsets(list(map(len, sets))).astype(np.int32),
        np.concatenate(sets),
    )
