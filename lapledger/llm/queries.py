"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from lapledger.llm import batches
from lapledger.llm.byte_bpe import BytePairCodec
from lapledger.llm.frames import select_columns, read_table, resolve_tokenizer_path
from lapledger.llm.html_extraction import extract_main_text
from lapledger.llm.jaccard_join import find_near_duplicate_groups
from lapledger.llm.neighbours import nearest_neighbours
from lapledger.llm.packing import SequenceFormat, pack_documents
from lapledger.llm.quality import evaluate_quality
from lapledger.llm.token_counts import count_tokens
from lapledger.llm.toxicity import ToxicityModel, score_toxicity
from lapledger.llm.toxicity_training import train_toxicity_model
from lapledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_host_word_rules,
    classify_urls,
    build_site_rules,
)

CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 50

SITE_VERDICTS = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def sequence_format() -> SequenceFormat:
    """Return the format of packed training sequences."""
    return SequenceFormat(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=CONTEXT_TOKENS
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = select_columns(
        read_table(spark, corpus_dir, "labels"), doc_id="doc_id", toxic="toxic"
    )
    return train_toxicity_model(
        read_table(spark, corpus_dir, "documents"), labels.filter(~held_out())
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    evaluated_df = evaluate_quality(read_table(spark, corpus_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(*columns, "distance")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, corpus_dir, "documents"), sequence_format())


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    scored_df = score_toxicity(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    embeddings = select_columns(
        read_table(spark, corpus_dir, "embeddings"),
        vec_id="vec_id",
        embedding="embedding",
    )
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, or else block it if its host has a blocklisted word."""
    classified_df = classify_urls(
        read_table(spark, corpus_dir, "pages"),
        [*build_site_rules(SITE_VERDICTS), *build_host_word_rules()],
    )
    is_site_rule = col("rule").isin([site for _, site in SITE_VERDICTS])
    return classified_df.withColumns(
        {
            "rule": when(is_site_rule, col("rule")),
            "host_word": when(~is_site_rule, col("rule")),
        }
    )


def encoding_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded bytes. The ids never leave the Spark task."""
    codec = BytePairCodec(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))

    def compute_digests(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.encode_slices(text_batches):
            flat_ids = ids.values.to_numpy().astype("<u4")
            fields = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    sha256(flat_ids[start:end]).hexdigest()
                    for start, end in pairwise(ids.offsets.to_pylist())
                ],
                "decoded_sha256": [
                    sha256(data).hexdigest()
                    for data in batches.as_list(codec.decode_lists(ids))
                ],
            }
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    summary = batches.map_text_batches(
        "text",
        compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    documents = select_columns(
        read_table(spark, corpus_dir, "documents"), doc_id="doc_id", text="text"
    )
    return documents.select("doc_id", summary.alias("summary")).select(
        "doc_id", "summary.*"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))
