"""Test chunked pre-tokenization against running the regex over the full text."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex

from lapledger.llm.splitting import SPLIT_PATTERN, PreTokenizer


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+ \w+|[\s\S]"])
def test_chunked_matches_equal_full_text_matches(pattern):
    rng = random.Random(0)
    pre_tokenizer = PreTokenizer(pattern)
    alphabet = "astlZ   \n\t''.@[`{1é東\u00a0\u2003\x1c\x7f\x00"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(30_000)]

    chunks, offsets = pre_tokenizer.stretches(pa.array(texts, pa.large_binary()))

    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        matches = [
            match
            for chunk in chunks[start:end].to_pylist()
            for match in pre_tokenizer.matches_in(chunk)
        ]
        assert [match.decode() for match in matches] == regex.findall(pattern, text)


def test_empty_texts_produce_no_chunks():
    chunks, offsets = PreTokenizer(SPLIT_PATTERN).stretches(
        pa.array([b"", b""], pa.large_binary())
    )
    assert (len(chunks), offsets.tolist()) == (0, [0, 0, 0])
