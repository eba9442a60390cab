"""Encode text as token ids with a ``tokenizers`` vocabulary file, without special tokens, truncation or padding."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from lapledger.llm import batches

# Preprocessing for lowercasing tokenizers with an end-of-word suffix. Drops whitespace and handles words independently.
_PER_WORD_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Words for which that pipeline only lowercases, applies byte-level encoding and splits off trailing punctuation.
_PLAIN_WORD_RE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# UTF-8 bytes of those letters that byte-level vocabularies do not map to their Latin-1 character.
_REMAPPED_BYTES = {0x9F: "Ł", 0xA0: "ł", 0xAD: "Ń"}


def _encode_by_text(
    tokenizer: Tokenizer, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        encodings = (
            tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in batches.as_list(texts)
        )
        yield pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_by_word(
    tokenizer: Tokenizer, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    tokenize = tokenizer.model.tokenize

    @lru_cache(1 << 15)
    def encode_letters(letters: str) -> bytes:
        byte_chars = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_REMAPPED_BYTES)
        )
        return array("i", [token.id for token in tokenize(byte_chars)]).tobytes()

    @lru_cache(64)
    def encode_generic(word: str) -> bytes:
        return array(
            "i", tokenizer.encode(word, add_special_tokens=False).ids
        ).tobytes()

    def encode_word(word: bytes) -> bytes:
        match = len(word) <= 64 and _PLAIN_WORD_RE.fullmatch(word.decode())
        return (
            encode_letters(match[1].lower()) + encode_generic(match[2])
            if match
            else encode_generic(word.decode())
        )

    word_cache = batches.ValueCache(encode_word, pa.large_binary(), max_bytes=12 << 20)
    for texts in slices:
        words = batches.words(*batches.byte_view(texts))
        yield batches.unpack_id_lists(word_cache(words.values), words.bounds)


def load_encoder(path: str) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return a task function that encodes slices of texts as token id lists. Only the driver needs the file.

    If the tokenizer handles words independently, encodings are cached per word. The resulting ids are the same.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    has_whitespace_tokens = any(
        re.search(r"\s", token["content"]) for token in config.get("added_tokens", [])
    )
    is_per_word = not has_whitespace_tokens and all(
        config.get(key) == step for key, step in _PER_WORD_PIPELINE.items()
    )
    encode_fn = _encode_by_word if is_per_word else _encode_by_text

    def encode(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return encode_fn(tokenizer, slices)

    return encode
