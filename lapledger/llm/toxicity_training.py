"""Train a toxicity model from document-level labels."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from lapledger.llm import batches, shingles
from lapledger.llm.frames import select_columns, sanitize_text
from lapledger.llm.toxicity import (
    ExtremeValueModel,
    ScoredSegments,
    ToxicityModel,
    scan_segments,
)
from lapledger.llm.word_odds import (
    MIN_LOG_ODDS,
    Lexicon,
    Terms,
    estimate_lexicon,
    term_family_key,
    expand_terms,
)
from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import create_literal_df

NUM_FOLDS = 4

# Maximum vocabulary size. All terms are counted first, then those with the most support are selected.
MAX_TERMS = 200_000

_SKETCH_SHINGLES = 16
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = (
        select_columns(labels, doc_id="doc_id", toxic="toxic")
        .dropna()
        .groupBy("doc_id")
    )
    doc_labels_df = labels_by_doc.agg(expr("int(bool_or(boolean(toxic))) AS toxic"))
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled_df = select_columns(documents, doc_id="doc_id", text="text").join(
        broadcast(sampled_df), "doc_id"
    )

    def build_sketches(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield shingles.to_list_array(
                [
                    row[:_SKETCH_SHINGLES]
                    for row in shingles.hashed_shingle_sets(texts, width=3)
                ]
            )

    return labelled_df.select(
        struct(xxhash64("doc_id"), monotonically_increasing_id()).alias("example"),
        pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"),
        "toxic",
        sanitize_text("text").alias("text"),
        batches.map_text_batches("text", build_sketches, "array<bigint>").alias(
            "sketch"
        ),
    )


def _deduplicate_examples(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return the keys of examples for which most sketch hashes appear in no earlier example.

    Duplicates of a toxic text would make all its words look toxic and would leak across folds.
    """
    hash_df = examples.select(
        struct("example", size("sketch").alias("size")).alias("holder"),
        explode("sketch"),
    )
    counts_df = (
        hash_df.groupBy("col")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    return (
        counts_df.filter("2 * count > holder.size")
        .select("holder.example")
        .orderBy("example")
        .limit(max_examples)
    )


def _iter_term_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Terms]]:
    start = 0
    for texts in batches.iter_slices(batch["text"]):
        yield batch.slice(start, len(texts)), Terms(texts)
        start += len(texts)


def _count_forms(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in examples:
        for rows, terms in _iter_term_slices(batch):
            counts = terms.document_counts(
                2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy(),
                len(_COUNT_COLUMNS),
            )
            yield pa.record_batch(
                [terms.forms.cast(pa.string()), *counts.T], ["term", *_COUNT_COLUMNS]
            )


def _fit_lexicons(
    examples: DataFrame, scratch: ScratchFolder
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit one lexicon on all examples, and one per fold with that fold held out."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    schema = ", ".join(["term string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    forms_df = scratch.materialize(
        examples.mapInArrow(_count_forms, schema).groupBy("term").agg(*sums), "forms"
    )
    totals = np.array(forms_df.agg(*sums).fillna(0).first()).reshape(NUM_FOLDS, 2)
    with_stems_df = (
        forms_df.withColumn("term", explode(expand_terms("term")))
        .groupBy("term")
        .agg(*sums)
    )
    terms_df = scratch.materialize(with_stems_df, "terms")

    clean, toxic = (expr(" + ".join(_COUNT_COLUMNS[label::2])) for label in range(2))
    n_clean, n_toxic = totals.sum(0).tolist()
    # Require toxic counts in multiple folds: a single fold's count may come from many forms of a stem in one document.
    is_candidate = (toxic > greatest(*_COUNT_COLUMNS[1::2])) & (
        toxic * float(n_clean) > 2.0 * n_toxic * clean
    )

    def estimate_lexicons(counts_df: DataFrame) -> list[Lexicon]:
        table = (
            counts_df.orderBy(is_candidate.desc(), (clean + toxic).desc(), "term")
            .limit(MAX_TERMS)
            .toArrow()
        )
        terms = table["term"].cast(pa.large_string()).combine_chunks()
        counts = np.stack(
            [table[name].to_numpy() for name in _COUNT_COLUMNS], 1
        ).reshape(-1, NUM_FOLDS, 2)
        train_masks = (
            np.arange(NUM_FOLDS) != held_out for held_out in range(-1, NUM_FOLDS)
        )
        return [
            estimate_lexicon(terms, counts[:, mask].sum(1), totals[mask].sum(0))
            for mask in train_masks
        ]

    # Find the significant terms first, then add terms with the same prefix, which may inherit or override their score.
    first_pass = estimate_lexicons(terms_df.filter(is_candidate))
    significant_terms = (
        first_pass[0]
        .terms.filter(np.any([lex.telling for lex in first_pass], axis=0))
        .to_pylist()
    )
    seed_df = create_literal_df(
        examples.sparkSession, zip(significant_terms), "telling string"
    )
    vocab_df = terms_df.join(
        broadcast(seed_df),
        term_family_key("term") == term_family_key("telling"),
        "left_semi",
    )
    lexicon, *fold_lexicons = estimate_lexicons(vocab_df)
    return lexicon, fold_lexicons


def _score_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    """Return each example's label, ``n_words``, and out-of-fold ``totals`` and ``corroboration``."""

    def score_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            for fold, lexicon in enumerate(lexicons):
                for rows, terms in _iter_term_slices(
                    batch.filter(batch["fold"].to_numpy() == fold)
                ):
                    segments = dict(scan_segments(terms, lexicon))
                    _, *scans = zip(
                        *(
                            segments.get(row, ScoredSegments())
                            for row in range(len(rows))
                        ),
                        strict=True,
                    )
                    totals = (
                        pa.array(scan_totals, pa.list_(pa.float64()))
                        for scan_totals in scans
                    )
                    columns = [rows["toxic"], terms.words.counts, *totals]
                    yield pa.record_batch(
                        columns, ["toxic", "n_words", "totals", "corroboration"]
                    )

    schema = (
        "toxic int, n_words bigint, totals array<double>, corroboration array<double>"
    )
    return examples.mapInArrow(score_partition, schema).toArrow()


def fit_null_distribution(totals: np.ndarray, n_words: int) -> ExtremeValueModel:
    """Fit an exponential tail to the segment scores observed in ``n_words`` words of clean text.

    One pseudo-observation with decay 1, the value for exact log-odds, keeps the fit defined when there are no segments.
    The decay is capped at 1 because estimated log-odds cannot be assumed to decay any faster.
    """
    decay = min((len(totals) + 1) / (math.fsum(totals - MIN_LOG_ODDS) + 1), 1.0)
    return ExtremeValueModel(
        (len(totals) + 1) / (n_words + 1) * math.exp(decay * MIN_LOG_ODDS), decay
    )


def fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a lightly regularised logistic regression using damped Newton steps.

    Return the intercept and the slope, with the slope clipped to be non-negative.
    """
    features = np.stack([np.ones(len(evidence)), evidence], 1)
    weights = np.zeros(2)
    penalty = np.diag([0.01, 0.1])
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return round(float(weights[0]), 8), round(max(float(weights[1]), 0.0), 8)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) joined with ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled by hash, and near-duplicates are removed from the sample. Null ids
    and null labels are ignored, and an id with conflicting labels is treated as toxic.
    """
    with ScratchFolder(documents.sparkSession, "toxicity-training") as scratch:
        labelled_df = scratch.materialize(
            _sample_examples(documents, labels, max_examples), "examples"
        )
        deduplicated_keys_df = scratch.materialize(
            _deduplicate_examples(labelled_df, max_examples), "originals"
        )
        examples = labelled_df.join(broadcast(deduplicated_keys_df), "example").select(
            "fold", "toxic", "text"
        )
        lexicon, fold_lexicons = _fit_lexicons(examples, scratch)
        oof_scores = _score_out_of_fold(examples, fold_lexicons)

    is_toxic = oof_scores["toxic"].to_numpy()
    n_words = oof_scores["n_words"].to_numpy()
    clean_totals = (
        oof_scores["totals"].filter(is_toxic == 0).combine_chunks().flatten().to_numpy()
    )
    null_model = fit_null_distribution(clean_totals, int(n_words[is_toxic == 0].sum()))
    if not is_toxic.any():
        return ToxicityModel(lexicon, null_model, -math.inf, 0.0)
    scans = (oof_scores[name].to_pylist() for name in ("totals", "corroboration"))
    evidence = np.array(list(map(null_model.weigh, *scans, n_words)))
    return ToxicityModel(lexicon, null_model, *fit_logistic(evidence, is_toxic))
