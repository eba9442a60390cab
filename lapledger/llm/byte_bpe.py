"""Column functions for byte-level byte-pair encoding (BPE), decoding and incremental editing of encoded texts.

A regex pre-tokenizes the text, and ``prefix_encoder`` encodes each match independently. There are no special tokens.

Null text and null id arrays are treated as empty. Rows are encoded independently, without truncation or a shuffle; an
empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from lapledger.llm import batches
from lapledger.llm.frames import select_columns, sanitize_text
from lapledger.llm.prefix_encoder import PrefixEncoder, read_vocabulary
from lapledger.llm.prefix_tables import BatchPrefixEncoder
from lapledger.llm.splitting import SPLIT_PATTERN, PreTokenizer


class BytePairCodec:
    """A BPE tokenizer loaded from a rank file on the driver only. The split pattern must leave no text unmatched."""

    def __init__(self, ranks_path: str, split_pattern: str = SPLIT_PATTERN):
        self._vocabulary = read_vocabulary(ranks_path)
        self._splitter = PreTokenizer(split_pattern)
        id_to_token = {rank: token for token, rank in self._vocabulary.ranks.items()}
        # The last entry is a null sentinel for unknown ids.
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def encode_slices(self, slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token id lists for each slice of texts. Runs inside a task."""
        encoder = BatchPrefixEncoder(self._vocabulary)

        def encode_segments(segments: pa.Array) -> pa.Array:
            matches = chain.from_iterable(
                map(self._splitter.matches_in, batches.as_list(segments))
            )
            data, offsets = batches.byte_view(segments)
            ids, last_byte_indices = encoder.encode_all(
                data, batches.lengths_to_offsets(list(map(len, matches)))
            )
            return batches.from_bytes(
                ids.view(np.uint8),
                ids.itemsize * np.searchsorted(last_byte_indices, offsets),
            )

        cached_encode = batches.BatchCache(encode_segments, pa.large_binary())
        for texts in slices:
            segments, bounds = self._splitter.stretches(texts)
            yield batches.unpack_id_lists(cached_encode(segments), bounds)

    def decode_lists(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it contains a null or unknown id. Runs inside a task."""
        unknown_id = len(self._spellings) - 1
        flat_ids = pc.list_flatten(ids).fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        bounds = batches.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), b"")

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        return batches.map_text_batches(text, self.encode_slices, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if any id is null or unknown."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return arrow_udf(decode_batch, "binary")(ids)

    def edit(
        self, ids: Column | str, start: Column, end: Column, replacement: Column | str
    ) -> Column:
        """Replace the code points from ``start`` up to ``end`` in an encoded text, and return the new token ids.

        The result equals encoding the new text, but only tokens near the edit are recomputed. Positions are clamped to
        the text, and a null position means the end of the text. Returns null if the ids don't decode to valid UTF-8.
        """

        def edit_batches(
            input_batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(self._vocabulary)
            for columns in input_batches:
                rows = zip(*(column.to_pylist() for column in columns), strict=True)
                yield pa.array(
                    [
                        self._edited(encoder, old_ids or [], *edit_args)
                        for old_ids, *edit_args in rows
                    ],
                    pa.list_(pa.int32()),
                )

        edit_udf = arrow_udf(edit_batches, "array<int>")
        return edit_udf(
            ids, start.cast("bigint"), end.cast("bigint"), sanitize_text(replacement)
        )

    def append(self, ids: Column | str, suffix: Column | str) -> Column:
        """Append ``suffix`` to an encoded text, and return the new token ids."""
        return self.edit(ids, lit(None), lit(None), suffix)

    def _match_ends(self, text: str) -> list[int]:
        return list(
            accumulate(
                (len(match.encode()) for match in self._splitter.split(text)), initial=0
            )
        )

    def _edited(
        self,
        encoder: PrefixEncoder,
        ids: list[int],
        start: int | None,
        end: int | None,
        replacement: str,
    ) -> list[int] | None:
        try:
            old_text = encoder.decode(ids).decode()
        except (KeyError, UnicodeDecodeError):
            return None
        head = old_text if start is None else old_text[: max(start, 0)]
        tail = "" if end is None else old_text[max(end, len(head)) :]
        new_text = head + replacement + tail
        data = new_text.encode()
        token_ends = list(
            accumulate((len(encoder.spellings[token]) for token in ids), initial=0)
        )
        head_end = len(head.encode())
        tail_start = len(data) - len(tail.encode())
        shift = len(data) - token_ends[-1]
        old_ends = self._match_ends(old_text)

        def get_reusable_ids(low: int, high: int) -> list[int]:
            """Return the original token ids that lie entirely within this byte range of the original text."""
            return (
                ids[bisect_left(token_ends, low) : bisect_right(token_ends, high) - 1]
                if low < high
                else []
            )

        new_ids = []
        for low, high in pairwise(self._match_ends(new_text)):
            # Old tokens can only be reused from a single old match, which must share a boundary with the new match.
            prefix_ids = suffix_ids = []
            if low < head_end and old_ends[index := bisect_left(old_ends, low)] == low:
                prefix_ids = get_reusable_ids(
                    low, min(high, head_end, old_ends[index + 1])
                )
            if (
                high > tail_start
                and old_ends[index := bisect_left(old_ends, high - shift)]
                == high - shift
            ):
                suffix_ids = get_reusable_ids(
                    max(low - shift, tail_start - shift, old_ends[index - 1]),
                    high - shift,
                )
            middle_bytes = data[
                low
                + len(encoder.decode(prefix_ids)) : high
                - len(encoder.decode(suffix_ids))
            ]
            new_ids += (
                encoder.splice(prefix_ids, middle_bytes, suffix_ids)
                if middle_bytes or (prefix_ids and suffix_ids)
                else prefix_ids + suffix_ids
            )
        return new_ids


def encode_documents(documents_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each document's ``text``, returning its ``doc_id`` and token ``ids``."""
    return select_columns(documents_df, doc_id="doc_id", text="text").select(
        "doc_id", codec.encode("text").alias("ids")
    )
