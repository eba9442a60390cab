"""Regex pre-tokenization that matches tiktoken's Unicode letter and number classes.

Regex engines support different Unicode versions, so one may classify a recent character as a letter while another
treats it as unassigned. During matching, such characters are replaced with placeholders that both engines agree on.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from lapledger.llm import batches

# Matches contractions; words, numbers and punctuation with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Placeholders classified as a letter, a number and neither, respectively, in every Unicode version.
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "東", r"\p{N}": "½"}
_OTHER_CHAR_PLACEHOLDER = "\uffff"


@cache
def _stand_ins() -> dict[int, str]:
    """Map each code point that ``regex`` and tiktoken classify differently to a placeholder of its tiktoken class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only = {}
    tiktoken_only = {}
    for char_class, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
        # The encoder drops any text that its pattern doesn't match.
        encoder = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(bytes(encoder.encode_ordinary(all_chars)).decode())
        regex_chars = set(regex.findall(char_class, all_chars))
        regex_only |= dict.fromkeys(
            map(ord, regex_chars - tiktoken_chars), _OTHER_CHAR_PLACEHOLDER
        )
        tiktoken_only |= dict.fromkeys(
            map(ord, tiktoken_chars - regex_chars), placeholder
        )
    return regex_only | tiktoken_only


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a ``SPLIT_PATTERN`` match starts and the text can be split without changing any match.

    These lie between an ASCII letter and an ASCII non-letter, and before a space adjacent to a visible ASCII character.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_split = np.zeros(len(data) + 1, np.bool_)
    is_split[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_visible[:-1] & is_space[1:]
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:]
    is_split[offsets] = True
    # The byte after a trailing space belongs to the next text, so it must not trigger a split in this one.
    last_indices = offsets[1:][np.diff(offsets) > 1] - 1
    is_split[last_indices] &= ~is_space[last_indices]
    return np.flatnonzero(is_split)


class PreTokenizer:
    """Splits text with a regex pattern, which must leave no text unmatched."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._is_usual = pattern == SPLIT_PATTERN

    def split(self, text: str) -> list[str]:
        """Return all pattern matches in the text."""
        if text.isascii() or (translated := text.translate(self._stand_ins)) == text:
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())] for match in self._pattern.finditer(translated)
        ]

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a batch of texts into short segments of whole matches. Return the segments and per-text offsets.

        ``SPLIT_PATTERN`` is handled without running the regex, so a caller that caches segments only runs it on misses.
        """
        if self._is_usual:
            data, offsets = batches.byte_view(texts)
            split_points = _find_safe_split_points(data, offsets)
            return batches.from_bytes(data, split_points), np.searchsorted(
                split_points, offsets
            )
        matches = [self.split(text.decode()) for text in batches.as_list(texts)]
        return pa.array(
            chain.from_iterable(matches), pa.large_binary()
        ), batches.lengths_to_offsets(list(map(len, matches)))

    def matches_in(self, segment: bytes) -> list[bytes]:
        """Return the pattern matches in a segment produced by ``stretches``."""
        if not self._is_usual or segment.removeprefix(b" ").isalpha():
            return [segment]
        return [match.encode() for match in self.split(segment.decode())]
