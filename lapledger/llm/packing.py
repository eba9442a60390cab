"""Pack documents into fixed-length training sequences, splitting only those longer than a full sequence.

A document is encoded as its token ids followed by an end-of-document id, so null or empty text yields only that id.
Every row is packed, including duplicates and rows with a null id. Empty input produces empty output.

Packing shuffles only lengths. Token ids are not shuffled until ``assemble_sequences`` builds the sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    flatten,
    inline,
    sort_array,
    struct,
    transform,
)

from lapledger.llm import batches
from lapledger.llm.best_fit import pack_best_fit
from lapledger.llm.frames import select_columns
from lapledger.llm.token_ids import load_encoder
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import temporary_settings

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class SequenceFormat:
    """The ``tokenizers`` file path, the end-of-document token id, and the maximum sequence length in tokens."""

    tokenizer_path: str
    end_id: int
    capacity: int = 4096


def _split_token_ids(
    ids: pa.Array, seq_format: SequenceFormat, with_ids: bool
) -> pa.Array:
    doc_offsets = ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(
        ids.values.to_numpy(), doc_offsets[1:], seq_format.end_id
    ).astype("<i4")
    doc_offsets += np.arange(len(doc_offsets))
    n_pieces = -(-np.diff(doc_offsets) // seq_format.capacity)
    bounds = batches.lengths_to_offsets(n_pieces)
    piece_indices = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_pieces)
    splits = np.append(
        np.repeat(doc_offsets[:-1], n_pieces) + piece_indices * seq_format.capacity,
        len(flat_ids),
    )
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * seq_format.capacity,
        "length": np.diff(splits),
        "ids_crc32": pa.array(
            [
                zlib.crc32(flat_ids[start:end])
                for start, end in pairwise(splits.tolist())
            ],
            pa.int64(),
        ),
    }
    if with_ids:
        fields["ids"] = pa.ListArray.from_arrays(splits.astype(np.int32), flat_ids)
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )


def split_documents(
    documents: DataFrame, seq_format: SequenceFormat, with_ids: bool = False
) -> DataFrame:
    """Tokenize each row of ``doc_id`` and ``text`` and split it into sequence-length pieces; the last may be shorter.

    Each piece has a ``doc_id``, a 0-based ``piece`` index, the ``start`` and ``length`` of its tokens in the document,
    and ``ids_crc32``, the checksum of the token ids as little-endian 32-bit integers. ``with_ids`` adds the ``ids``.
    """
    encode = load_encoder(seq_format.tokenizer_path)

    def encode_and_split(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _split_token_ids(ids, seq_format, with_ids) for ids in encode(text_batches)
        )

    pieces = batches.map_text_batches(
        "text",
        encode_and_split,
        f"array<struct<{_PIECE_SCHEMA}{', ids array<int>' * with_ids}>>",
    )
    df = select_columns(documents, doc_id="doc_id", text="text").select(
        "doc_id", pieces.alias("pieces")
    )
    return df.select("doc_id", inline("pieces"))


def pack_documents(documents: DataFrame, seq_format: SequenceFormat) -> DataFrame:
    """Assign each piece from ``split_documents`` a ``sequence_id`` and ``offset`` using best-fit bin packing."""
    with temporary_settings(documents.sparkSession, batches.SMALL_BATCH_CONF):
        return pack_best_fit(
            split_documents(documents, seq_format), seq_format.capacity
        )


def assemble_sequences(
    documents: DataFrame, placements: DataFrame, seq_format: SequenceFormat
) -> DataFrame:
    """Build the sequences planned by ``pack_documents``, returning ``sequence_id``, ``ids`` and ``spans``.

    The spans give the ``offset``, ``length`` and ``doc_id`` of each piece, for masking attention between documents.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    token_ids = materialize(
        split_documents(documents, seq_format, with_ids=True)
        .select(join_key, "ids")
        .dropDuplicates(["key"]),
        "ids",
    )
    joined = placements.select(join_key, "sequence_id", "offset").join(token_ids, "key")
    pieces = sort_array(
        collect_list(struct("offset", "key.length", "key.doc_id", "ids"))
    )
    return (
        joined.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("spans"),
        )
    )
