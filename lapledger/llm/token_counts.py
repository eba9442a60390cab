"""Token counting for SentencePiece BPE models, without materialising token ids.

Symbols are stored in a linked list and candidate merges in a heap. The lowest-ranked merge, leftmost on ties, is
applied until none remain. The token count is the number of initial symbols minus the number of merges.

Null text is treated as empty and has no tokens. Special-token strings such as ``<s>`` are treated as plain text. Texts
are never truncated, and rows are processed independently without a shuffle. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, nullif, octet_length, replace

from lapledger.llm import batches
from lapledger.llm.frames import select_columns, sanitize_text

# The meta symbol that SentencePiece uses for a space.
_SPACE_MARK = "▁"

_PROBE_TEXT = " Some  ﬁne\ttext, for 1 probe: naïve 🂡 "


class BpeTokenCounter:
    """Counts tokens for a BPE model with byte fallback that prepends a space and applies no other normalisation."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(scores.values()), reverse=True), start=1
            )
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)

        # Two bytes that are never adjacent in any piece can't end up in one token, so it is safe to split between them.
        self._joinable = np.tile(batches.is_utf8_continuation(np.arange(256)), 256)
        for piece in map(str.encode, scores):
            self._joinable[
                [
                    left << 8 | right
                    for left, right in zip(piece, piece[1:], strict=False)
                ]
            ] = True

        preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        if not preserves_text or self.count_symbols(f" {_PROBE_TEXT}") != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{model_path} is not a byte-pair model with byte fallback and no normalisation"
            )

    def count_symbols(self, text: str) -> int:
        """Return the number of symbols remaining after applying all BPE merges to the text."""
        get_rank, length = self._ranks.get, len(text)
        count = length
        if not self._alphabet.issuperset(text):
            count += sum(
                len(char.encode()) - 1 for char in text if char not in self._alphabet
            )

        # Symbols are identified by start index. next_start[start] is a symbol's end, or 0 once merged into another.
        next_start = list(range(1, length + 2))
        prev_start = list(range(-1, length))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(length - 1)
            if (rank := get_rank(text[i : i + 2]))
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, 0, left
            count -= 1
            if left and (rank := get_rank(text[prev_start[left] : end])):
                heappush(heap, (rank, prev_start[left], left, end))
            if end < length and (rank := get_rank(text[left : next_start[end]])):
                heappush(heap, (rank, left, end, next_start[end]))
        return count

    def _count_slices(self, text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_cache = batches.ValueCache(
            lambda segment: self.count_symbols(segment.decode()), pa.int64()
        )
        for texts in text_batches:
            data, offsets = batches.byte_view(texts)
            is_joinable = np.zeros(len(data) + 1, np.bool_)
            is_joinable[1:-1] = self._joinable[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
            is_joinable[offsets] = False
            split_points = np.flatnonzero(~is_joinable)
            cumulative_counts = batches.lengths_to_offsets(
                count_cache(batches.from_bytes(data, split_points)).to_numpy()
            )
            yield pa.array(
                np.diff(cumulative_counts[np.searchsorted(split_points, offsets)])
            )

    def count(self, text: Column | str) -> Column:
        """Return a column with the token count of ``text``."""
        text = replace(sanitize_text(text), lit(_SPACE_MARK), lit(" "))
        return batches.map_text_batches(
            concat(lit(" "), nullif(text, lit(""))), self._count_slices, "bigint"
        )


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``doc_id`` and ``text``."""
    return select_columns(documents, doc_id="doc_id", text="text").select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        BpeTokenCounter(model_path).count("text").alias("n_tokens"),
    )
