"""Toxicity scoring: detect toxic passages and convert their statistical significance into a probability.

Each word is scored by its log-odds between toxic and clean documents under a Dirichlet prior. Words without significant
evidence share a slightly negative background score. A linear scan finds all maximal-scoring segments (Ruzzo and Tompa,
1999), so a toxic passage is found regardless of document length. Segment scores in clean text follow an extreme-value
distribution (Karlin and Altschul, 1990), which gives each passage a p-value, and logistic regression maps a document's
total evidence to a probability. Both are fitted on out-of-fold scores. Because a single word may be a harmless mention
or a homonym, half of the evidence comes from a second scan that masks the document's top-scoring word.

Scores depend only on the text, so identical texts score the same. Null text is treated as empty and gets the lowest
score. Every row is scored regardless of its id or length, and empty input produces empty output. A model trained
without toxic examples scores every row 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lapledger.llm import batches
from lapledger.llm.frames import (
    restore_original_rows,
    select_columns,
    select_with_original_row,
)
from lapledger.llm.word_odds import Lexicon, Terms

SIGNIFICANCE_LEVEL = 0.05

_SCORE_SCHEMA = "score double, passages array<struct<start bigint, end bigint, log_odds double, p_value double>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, total)`` for the top-scoring segment and, recursively, those to its left and right."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    # Each entry links to the nearest earlier segment with a lower starting prefix sum, which keeps the scan linear.
    segments: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end, link = start + 1, len(segments) - 1
        while link >= 0:
            prev_start, prev_end, prev_link = segments[link]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_end] >= prefix_sums[end]:
                    break
                start = prev_start
                del segments[link:]
            link = prev_link
        segments.append((start, end, link))
    return [
        (start, end, prefix_sums[end] - prefix_sums[start])
        for start, end, _ in segments
    ]


class ScoredSegments(NamedTuple):
    """The word ``ranges`` and score ``totals`` of a text's maximal segments.

    ``corroboration`` holds the segment totals from a second scan with the top-scoring word masked.
    """

    ranges: Sequence[tuple[int, int]] = ()
    totals: Sequence[float] = ()
    corroboration: Sequence[float] = ()


def scan_segments(
    terms: Terms, lexicon: Lexicon
) -> Iterator[tuple[int, ScoredSegments]]:
    """Yield the row index and scored segments of each text that has at least one segment."""
    scores = lexicon.scores(terms)
    bounds = terms.words.bounds
    for row in batches.sorted_distinct(
        np.searchsorted(bounds, np.flatnonzero(scores > 0), "right") - 1
    ).tolist():
        row_scores, form_ids = (
            values[bounds[row] : bounds[row + 1]]
            for values in (scores, terms.form_of_word)
        )
        candidates, first_indices, counts = np.unique(
            form_ids[row_scores > 0], return_index=True, return_counts=True
        )
        top_form_id = candidates[
            np.lexsort(
                (first_indices, -row_scores[row_scores > 0][first_indices] * counts)
            )[0]
        ]
        starts, ends, totals = zip(*find_maximal_segments(row_scores), strict=True)
        rescanned = find_maximal_segments(
            np.where(form_ids == top_form_id, lexicon.background, row_scores)
        )
        yield row, ScoredSegments(
            list(zip(starts, ends, strict=True)),
            totals,
            [total for _, _, total in rescanned],
        )


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null distribution: n clean words contain about ``rate * n * exp(-decay * s)`` segments scoring at least s."""

    rate: float
    decay: float

    def surprises(self, totals: Sequence[float], n_words: int) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each segment score in clean text of this length."""
        log_expected = math.log(self.rate * n_words) - self.decay * np.asarray(totals)
        p_values = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
        return np.where(log_expected < -30, -log_expected, -np.log(p_values))

    def evidence(self, totals: Sequence[float], n_words: int) -> float:
        """Return ``log1p`` of the total surprisal of significant segments, falling back to the best segment."""
        if not len(totals):
            return 0.0
        surprisals = self.surprises(totals, n_words)
        return math.log1p(
            max(
                surprisals[surprisals >= -math.log(SIGNIFICANCE_LEVEL)].sum(),
                surprisals.max(),
            )
        )

    def weigh(
        self, totals: Sequence[float], masked_totals: Sequence[float], n_words: int
    ) -> float:
        """Average the evidence from the scans with and without the top-scoring word."""
        return (
            self.evidence(totals, n_words) + self.evidence(masked_totals, n_words)
        ) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution for clean text, and the logistic calibration from evidence to probability."""

    lexicon: Lexicon
    clean_law: ExtremeValueModel
    intercept: float
    slope: float

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with the text's ``score`` from 0 to 1 and its significant ``passages``.

        Each passage has zero-based ``start`` and ``end`` code point offsets, its total ``log_odds`` and a ``p_value``.
        """
        return batches.map_text_batches(
            text, lambda slices: map(self._judge, slices), _SCORE_SCHEMA
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        terms = Terms(texts)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        n_words = terms.words.counts
        for row, (ranges, totals, masked_totals) in scan_segments(terms, self.lexicon):
            evidence[row] = self.clean_law.weigh(totals, masked_totals, n_words[row])
            p_values = np.exp(-self.clean_law.surprises(totals, n_words[row]))
            scored = zip(terms.spans(row, ranges), totals, p_values, strict=True)
            passages[row] = [
                (*span, total, p_value)
                for span, total, p_value in scored
                if p_value <= SIGNIFICANCE_LEVEL
            ]
        scores = (1 + np.tanh((self.intercept + self.slope * evidence) / 2)) / 2
        return pa.StructArray.from_arrays(
            [scores, pa.array(passages, pa.list_(_PASSAGE_TYPE))], ["score", "passages"]
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's ``text`` and return ``doc_id``, ``score`` and ``passages``. Requires no shuffle."""
    input_df = select_columns(documents, doc_id="doc_id", text="text")
    return input_df.select("doc_id", model.verdict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
    scored_df = select_with_original_row(documents, text="text").withColumn(
        "verdict", model.verdict("text")
    )
    return restore_original_rows(
        scored_df.filter(scored_df["verdict.score"] < threshold), documents
    )
