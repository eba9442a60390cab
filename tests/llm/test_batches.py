"""The helpers that tasks use on Arrow batches."""

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm import batches, chi_square
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN


def to_binary_array(texts):
    return pa.array([text or "" for text in texts]).cast(pa.large_binary())


def test_slices_hold_whole_texts_in_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    pieces = list(batches.iter_slices(to_binary_array(EDGE_CASE_TEXTS)))
    assert len(pieces) > 3
    assert pa.concat_arrays(pieces) == to_binary_array(EDGE_CASE_TEXTS)


def test_words_never_span_two_texts():
    texts = ["skipped", "ab", "cd", *EDGE_CASE_TEXTS]
    found = batches.words(*batches.byte_view(to_binary_array(texts)[1:]))
    expected = [
        (owner, word.encode())
        for owner, text in enumerate(texts[1:])
        for word in WORD_PATTERN.findall(text or "")
    ]
    assert (
        list(zip(found.owners, batches.as_list(found.values), strict=True)) == expected
    )


def test_tuples_too_wide_for_one_integer_stay_distinct():
    columns = [np.array([1 << 30, 0, 1 << 30, 0]), *[np.full(4, (1 << 31) - 1)] * 4]
    assert batches.factorize_rows(*columns).tolist() == [0, 1, 0, 1]


@pytest.mark.parametrize(("max_bytes", "n_calls"), [(1 << 20, 3), (20, 4)])
def test_memo_computes_only_what_it_does_not_remember(max_bytes, n_calls):
    calls = []
    memo = batches.ValueCache(
        lambda value: calls.append(value) or len(value), pa.int64(), max_bytes
    )
    assert memo(to_binary_array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert memo(to_binary_array(["ccc", "bb", "a"])).to_pylist() == [3, 2, 1]
    assert len(calls) == n_calls


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.975, 6, 14.449), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_the_printed_tables(probability, degrees, value):
    assert chi_square.quantile(probability, degrees) == pytest.approx(value, abs=1e-3)
