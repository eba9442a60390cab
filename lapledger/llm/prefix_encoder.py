"""Byte-pair encoding by dynamic programming over prefixes (Berglund and van der Merwe, 2023).

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*: encoding just their
bytes gives those two tokens. Each prefix of a text therefore has one valid last token, the one compatible with the last
token of the preceding prefix. These are stored in an append-only table, and backtracking through it gives the encoding.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple


class Vocabulary(NamedTuple):
    """Token ``ranks``, which also serve as ids, and the merge pair (``halves``) of each multi-byte token."""

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file with a base64-encoded token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    ranks = {
        token: int(line[1])
        for line in lines
        if line and (token := base64.b64decode(line[0]))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")

    # A token's merge pair is its encoding using only lower-ranked tokens.
    vocab = Vocabulary(
        {token: rank for token, rank in ranks.items() if len(token) == 1}, {}
    )
    encoder = PrefixEncoder(vocab)
    for token in sorted((token for token in ranks if len(token) > 1), key=ranks.get):
        splits = (
            (vocab.ranks.get(token[:i]), vocab.ranks.get(token[i:]))
            for i in range(1, len(token))
        )
        halves = next(
            (pair for pair in splits if None not in pair and encoder.compatible(*pair)),
            None,
        )
        if halves is None:
            raise ValueError(
                f"in {path}, {token!r} is not merged from two earlier tokens"
            )
        (
            vocab.ranks[token],
            vocab.halves[ranks[token]],
            encoder.spellings[ranks[token]],
        ) = (ranks[token], halves, token)
    return vocab


class PrefixEncoder:
    """Encodes one byte string at a time. Each task builds its own instance."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks, self._halves = vocabulary
        self.spellings = {rank: token for token, rank in self._ranks.items()}
        self._fits = lru_cache(1 << 18)(self.compatible)
        # Trie of reversed tokens, mapping each byte to (subtree, id of the token ending here or None).
        self._endings: dict = {}
        for token in self._ranks:
            children = self._endings
            for start in reversed(range(len(token))):
                if token[start] not in children:
                    children[token[start]] = {}, self._ranks.get(token[start:])
                children = children[token[start]][0]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are unchanged when their bytes are encoded together.

        Undoes their merges, latest first, looking for a merge across the token boundary. Merges of equal rank are
        applied left to right.
        """
        rank_limit = float("inf")
        while True:
            boundary_rank = self._ranks.get(
                self.spellings[left] + self.spellings[right]
            )
            if boundary_rank is not None and boundary_rank < rank_limit:
                return False
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Extend the table with the last token of each remaining prefix of ``data``. Existing entries stay valid."""
        is_compatible, trie = self._fits, self._endings
        for start in range(len(last_tokens), len(data)):
            children, token = trie[data[start]]
            while start and (
                token is None or not is_compatible(last_tokens[start - 1], token)
            ):
                start -= 1
                children, token = children[data[start]]
            last_tokens.append(token)
        return last_tokens

    def read_off(self, last_tokens: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(self.spellings[token])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Encode bytes as token ids."""
        return self.read_off(self.extend([], data))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes."""
        return b"".join(map(self.spellings.__getitem__, ids))

    def splice(self, before: list[int], inserted: bytes, after: list[int]) -> list[int]:
        """Insert bytes between two valid token sequences, re-encoding only the tokens near the insertion point.

        The window doubles until the tokens at both boundaries are compatible, which proves the whole sequence valid.
        """
        margin = 1
        while True:
            head, tail = before[:-margin], after[margin:]
            middle = self.encode(
                self.decode(before[-margin:]) + inserted + self.decode(after[:margin])
            )
            if (not head or self._fits(head[-1], middle[0])) and (
                not tail or self._fits(middle[-1], tail[0])
            ):
                return head + middle + tail
            margin *= 2
