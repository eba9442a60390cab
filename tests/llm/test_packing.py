"""Tests for sequence packing, with the tokenizers library and sequential best-fit as references."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapledger.llm import batches, queries
from lapledger.llm.best_fit import pack_best_fit, min_new_sequences
from lapledger.llm.frames import resolve_tokenizer_path
from lapledger.llm.packing import SequenceFormat, assemble_sequences, pack_documents
from lapledger.llm.token_ids import load_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    make_noise,
    make_prose,
    records,
    add_conflicting_columns,
)


def reference_pieces(rows, sequence_format):
    """Yield a ``(metadata, token IDs)`` pair for each expected piece."""
    tokenizer = Tokenizer.from_file(sequence_format.tokenizer_path)
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            sequence_format.end_id,
        ]
        for piece_index, start in enumerate(
            range(0, len(ids), sequence_format.capacity)
        ):
            token_ids = ids[start : start + sequence_format.capacity]
            yield (
                doc_id,
                piece_index,
                start,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            ), token_ids


def described(piece):
    return tuple(
        piece[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")
    )


def validate_and_group_sequences(placements, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    return sequences


def sequential_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(vocabulary):
    all_latin_letters = " ".join(
        f"x{chr(code_point)}y, {chr(code_point)}." for code_point in range(0x250)
    )
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + [all_latin_letters]
        + [make_noise(seed, 200) for seed in range(200)]
    )
    actual = load_encoder(resolve_tokenizer_path(vocabulary))(
        batches.iter_slices(pa.array(texts))
    )
    expected = Tokenizer.from_file(resolve_tokenizer_path(vocabulary)).encode_batch(
        texts, add_special_tokens=False
    )
    assert pa.concat_arrays(list(actual)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_packs_and_assembles_edge_case_rows_without_losing_tokens(spark):
    sequence_format = SequenceFormat(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=256
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_prose(0, 30_000)),
        (51, "twice"),
        (51, "twice"),
        (51, "other"),
        (None, "no id"),
    ]
    input_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"),
        "length",
        "offset",
        "piece",
        "size",
    )
    expected = list(reference_pieces(rows, sequence_format))

    placements_df = pack_documents(input_df, sequence_format)
    placements = records(placements_df)
    assert Counter(map(described, placements)) == Counter(
        metadata for metadata, _ in expected
    )

    ids_by_piece = dict(expected)
    pieces_by_sequence = validate_and_group_sequences(
        placements, sequence_format.capacity
    )
    assembled = records(
        assemble_sequences(input_df, placements_df, sequence_format), "sequence_id"
    )
    assert len(assembled) == len(pieces_by_sequence)
    for sequence in assembled:
        pieces = pieces_by_sequence[sequence["sequence_id"]]
        assert sequence["ids"] == [
            token for piece in pieces for token in ids_by_piece[described(piece)]
        ]
        assert sequence["spans"] == [
            {name: piece[name] for name in ("offset", "length", "doc_id")}
            for piece in pieces
        ]


def test_picks_tightest_fit_and_breaks_ties_by_rank(spark):
    lengths = {"a": 8, "b": 7, "c": 6, "d": 3, "e": 3, "f": 2}
    placements = records(
        pack_best_fit(make_df(spark, lengths.items(), "name string, length int"), 10),
        "name",
    )
    names = {
        "".join(piece["name"] for piece in pieces)
        for pieces in validate_and_group_sequences(placements, 10).values()
    }
    assert names == {"af", "bd", "ce"}


def test_skewed_lengths_pack_nearly_as_tightly_as_sequential_best_fit(spark):
    lengths = [37] * 1000 + random.Random(0).choices(range(1, 101), k=2000)
    placements = records(
        pack_best_fit(make_df(spark, enumerate(lengths), "id int, length int"), 100),
        "id",
    )
    assert [piece["length"] for piece in placements] == lengths
    assert len(
        validate_and_group_sequences(placements, 100)
    ) <= 1.01 * sequential_best_fit(lengths, 100)


def test_min_new_sequences_accounts_for_piece_count_and_free_capacity():
    def make_histogram(*sizes):
        return np.bincount(sizes, minlength=11)

    assert min_new_sequences(make_histogram(6, 6, 6), make_histogram(5, 5, 5)) == 3
    assert min_new_sequences(make_histogram(4, 4, 4, 4, 4), make_histogram(9)) == 2
    assert min_new_sequences(make_histogram(2, 3), make_histogram(5)) == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length 11"):
        pack_best_fit(make_df(spark, [(11,)], "length int"), 10)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents_df(spark, []), queries.sequence_format()).count()
        == 0
    )


def test_sample_sequence_count_is_near_optimal(sample):
    placements = records(queries.packed_pieces(sample.spark, sample.folder))
    rows = [
        (document["doc_id"], document["text"])
        for document in sample.records("documents")
    ]
    assert sorted(map(described, placements)) == sorted(
        dict(reference_pieces(rows, queries.sequence_format()))
    )
    assert (
        len(validate_and_group_sequences(placements, 4096))
        <= sum(piece["length"] for piece in placements) // 4096 + 2
    )
