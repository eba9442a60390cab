"""Test token counts against the SentencePiece library."""

import pytest
import sentencepiece

from lapledger.llm import queries
from lapledger.llm.frames import resolve_tokenizer_path
from lapledger.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    make_noise,
    make_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(MODEL_FILE)
    )
    return lambda text: (len((text or "").encode()), len(tokenizer.encode(text or "")))


def test_edge_case_counts_match_sentencepiece(spark, library_counts):
    unicode_blocks = [
        "".join(map(chr, range(start, start + 128))) for start in range(0, 0x5000, 128)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *unicode_blocks,
        make_prose(0, 100_000),
        *(make_noise(seed, 300) for seed in range(300)),
    ]
    texts += [f"a{' ' * width}b{' ' * width}" for width in range(40)]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    input_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "n_tokens", "n_bytes"
    )
    assert_same_rows(
        count_tokens(input_df, resolve_tokenizer_path(MODEL_FILE)),
        [(doc_id, *library_counts(text)) for doc_id, text in rows],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_counts):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text"
    )
    assert_same_rows(
        count_tokens(invalid_utf8_df, resolve_tokenizer_path(MODEL_FILE)),
        [(1, *library_counts("a\ufffdb"))],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(MODEL_FILE)
        ).collect()
        == []
    )


def test_sample_counts_match_sentencepiece(sample, library_counts):
    expected_counts = [
        (row["doc_id"], *library_counts(row["text"]))
        for row in sample.records("documents")
    ]
    result_df = queries.document_token_counts(sample.spark, sample.folder)
    assert_same_rows(result_df, [(*row, row[2] > 4096) for row in expected_counts])
