"""Tests for byte-level BPE encoding, decoding and editing, with tiktoken as the reference."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from lapledger.llm import batches, queries
from lapledger.llm.byte_bpe import BytePairCodec, encode_documents
from lapledger.llm.frames import resolve_tokenizer_path
from lapledger.llm.prefix_encoder import PrefixEncoder, read_vocabulary
from lapledger.llm.splitting import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    make_noise,
    make_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"


def make_reference_encoder(ranks_file):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(ranks_file)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library():
    return make_reference_encoder(RANKS_FILE)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(RANKS_FILE))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_multilingual_and_repetitive_text_matches_tiktoken(name):
    texts = [
        f"{chr(code_point)}a {chr(code_point)}  {chr(code_point + 1)}{chr(code_point + 2)}"
        for code_point in range(0x800)
    ]
    texts += [
        unit * count
        for unit in ("a", "ab", ".", "-", "0", "\n", "é", "ÃÂ")
        for count in range(1, 70)
    ]
    texts += [make_noise(seed, 300) for seed in range(300)]
    actual = BytePairCodec(resolve_tokenizer_path(name)).encode_slices(
        batches.iter_slices(pa.array(texts))
    )
    assert pa.concat_arrays(list(actual)).to_pylist() == list(
        map(make_reference_encoder(name), texts)
    )


def test_recent_unicode_characters_split_like_tiktoken(codec, library):
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x40000, 23)]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}." for code_point in code_points]
    actual = codec.encode_slices(batches.iter_slices(pa.array(texts)))
    assert pa.concat_arrays(list(actual)).to_pylist() == list(map(library, texts))


def test_prefix_table_extends_incrementally_and_encodes_every_prefix(library):
    encoder = PrefixEncoder(read_vocabulary(resolve_tokenizer_path(RANKS_FILE)))
    word = "unbelievablyaaaaaaaaaconcatenatedwords"
    prefix_table = encoder.extend(encoder.extend([], word[:15].encode()), word.encode())
    for end in range(len(word) + 1):
        assert encoder.read_off(prefix_table[:end]) == library(word[:end])


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_prose(0, 100_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_documents(
        add_conflicting_columns(
            make_df(spark, rows, "doc_id bigint, text string"), "ids"
        ),
        codec,
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)
    assert encode_documents(make_documents_df(spark, []), codec).collect() == []


def test_decode_and_append_return_null_for_unknown_ids(spark, codec):
    input_df = make_df(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([50_256],), ([1 << 30],)],
        "ids array<int>",
    )
    actual = input_df.select(
        codec.decode("ids"), codec.append("ids", lit("a"))
    ).collect()
    assert actual == [(b"", [64])] * 2 + [(None, None)] * 4


def test_edit_and_append_match_full_reencoding(spark, codec, library):
    rng, rows, expected = random.Random(0), [], []
    for seed in range(1500):
        text = [make_noise(seed, 30), make_prose(seed, 12).replace(" ", ""), "a" * 30][
            seed % 3
        ]
        start = rng.randint(0, len(text))
        end = start + rng.choice([0, 0, 1, 3, 99])
        replacement = rng.choice(["", "a", " ", "'", "ll", make_noise(-seed, 4)])
        rows.append((seed, library(text), start, end, replacement))
        expected.append(
            (
                seed,
                library(text[:start] + replacement + text[end:]),
                library(text + replacement),
            )
        )
    input_df = make_df(
        spark, rows, "seed int, ids array<int>, start int, end int, new string"
    )
    actual_df = input_df.select(
        "seed",
        codec.edit("ids", input_df.start, input_df.end, "new"),
        codec.append("ids", "new"),
    )
    assert_same_rows(actual_df, expected)


def test_sample_digests_match_tiktoken(sample, library):
    def compute_digests(text):
        ids = np.array(library(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in sample.records("documents")
    ]
    assert_same_rows(queries.encoding_digests(sample.spark, sample.folder), expected)


def test_encodes_slices_with_only_empty_or_previously_seen_text():
    slices = (
        pa.array(texts, pa.large_binary())
        for texts in ([""], ["Hello world"], ["Hello world", ""])
    )
    encoded = [
        ids.to_pylist()
        for ids in BytePairCodec(resolve_tokenizer_path(RANKS_FILE)).encode_slices(
            slices
        )
    ]
    assert encoded == [[[]], [[15496, 995]], [[15496, 995], []]]
