"""Estimate log-odds for the words that distinguish toxic documents from clean ones.

A word's *terms* are its prefix stems of increasing length, followed by its lowercase form. A form's count is its
document frequency, and a stem's count is the sum over its forms. Each term's Dirichlet prior is centred on the estimate
for the preceding term, so a rare inflection backs off to its stem, while a frequent harmless form has enough counts to
override the prior.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, substring, substring_index

from lapledger.llm import batches

STEM_LENGTHS = (4, 5, 6)

# Strength of the Dirichlet prior, as an equivalent number of documents.
PRIOR_DOCUMENTS = 8.0

# A term is *significant* if its log-odds reach the minimum and it passes a likelihood-ratio test at p = 0.001.
# Only words with a significant term get an individual score, which is capped at the maximum.
MIN_LOG_ODDS = 2.0
MAX_LOG_ODDS = 7.5
MIN_LIKELIHOOD_RATIO = 10.8

_ALPHANUMERIC_BYTES = [
    byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum()
]

# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_MULTIBYTE_PUNCTUATION = {0xC2: 2, 0xE2: 3}


def expand_terms(form: str) -> Column:
    """Return an array of a form's terms. Stems end in a hyphen and their nominal length to avoid matching any form."""
    return array(
        *(
            concat(substring(form, 1, length), lit(f"-{length}"))
            for length in STEM_LENGTHS
        ),
        form,
    )


def term_family_key(term: str) -> Column:
    """Return the prefix that a term shares with all terms whose estimates it can affect."""
    return substring(substring_index(term, "-", 1), 1, STEM_LENGTHS[0])


class Terms:
    """A slice of texts tokenized into ``words`` (alphanumeric runs) and their distinct lowercase ``forms``."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = data, offsets = batches.byte_view(texts)
        is_word_byte = batches.among(data, _ALPHANUMERIC_BYTES)
        for lead_byte, length in _MULTIBYTE_PUNCTUATION.items():
            is_word_byte[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        self.words = batches.find_runs(data, offsets, is_word_byte)
        word_ids, distinct_words = batches.factorize(self.words.values)
        form_ids, self.forms = batches.factorize(
            pc.utf8_lower(distinct_words.view(pa.large_string()))
        )
        self.form_of_word = form_ids[word_ids]

    def document_counts(self, classes: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the document frequency of each form in each class."""
        form_doc_keys = batches.sorted_distinct(
            self.form_of_word * len(classes) + self.words.owners
        )
        form_class_keys = (
            form_doc_keys // len(classes) * n_classes
            + classes[form_doc_keys % len(classes)]
        )
        return np.bincount(
            form_class_keys, minlength=len(self.forms) * n_classes
        ).reshape(-1, n_classes)

    def spans(self, row: int, segments: list[tuple[int, int]]) -> list[list[int]]:
        """Convert word ranges in the text at index ``row`` to code point ranges."""
        first_word = self.words.bounds[row]
        starts = self.words.starts
        words = self.words.values
        word_spans = (
            (first_word + start, first_word + end - 1) for start, end in segments
        )
        byte_spans = [
            (starts[start], starts[last] + len(words[last].as_py()))
            for start, last in word_spans
        ]
        offsets = np.array(byte_spans) - self._offsets[row]
        text_bytes = self._data[self._offsets[row] : self._offsets[row + 1]]
        return (
            offsets
            - np.searchsorted(
                np.flatnonzero(batches.is_utf8_continuation(text_bytes)), offsets
            )
        ).tolist()


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of ``terms`` with their clean and toxic ``counts`` and a significance mask, ``telling``.

    ``shares`` holds the class priors (each class's fraction of all counts), and ``background`` is the negative score
    given to words without significant evidence.
    """

    terms: pa.Array
    counts: np.ndarray
    telling: np.ndarray
    shares: np.ndarray
    background: float = 0.0

    def form_scores(self, forms: pa.Array) -> np.ndarray:
        """Return the score of each lowercase form, including out-of-vocabulary forms."""
        stems = (
            pc.utf8_replace_slice(forms, length, 1 << 40, f"-{length}")
            for length in STEM_LENGTHS
        )
        term_ids = (
            pc.index_in(pa.concat_arrays([*stems, forms]), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, len(forms))
        counts = np.append(self.counts, [[0, 0]], axis=0)
        is_significant = np.append(self.telling, False)
        candidates = np.flatnonzero(is_significant[term_ids].any(0))
        probs = self.shares
        use_stem = np.zeros((len(candidates), 1), np.bool_)
        for level_ids in term_ids[:, candidates]:
            posterior = counts[level_ids] + PRIOR_DOCUMENTS * np.where(
                use_stem, probs, self.shares
            )
            probs = posterior / posterior.sum(1, keepdims=True)
            use_stem = use_stem | is_significant[level_ids, None]
        log_odds = _log_odds(probs, self.shares)
        scores = np.full(len(forms), self.background)
        scores[candidates] = np.where(
            log_odds >= MIN_LOG_ODDS,
            np.minimum(log_odds, MAX_LOG_ODDS),
            self.background,
        )
        return scores

    def scores(self, terms: Terms) -> np.ndarray:
        """Return the score of each word occurrence."""
        return self.form_scores(terms.forms)[terms.form_of_word]


def _log_odds(weights: np.ndarray, priors: np.ndarray) -> np.ndarray:
    clean_rate, toxic_rate = (weights / priors).T
    return np.log(toxic_rate / clean_rate)


def estimate_lexicon(
    terms: pa.Array, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Estimate a lexicon from per-term clean and toxic ``counts`` and the per-class ``totals`` over all forms."""
    priors = (totals + 1) / (totals + 1).sum()
    expected = np.maximum(counts.sum(1, keepdims=True), 1) * priors
    likelihood_ratio = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    is_candidate = _log_odds(counts + 2 * priors, priors) >= MIN_LOG_ODDS
    lexicon = Lexicon(
        terms, counts, is_candidate & (likelihood_ratio >= MIN_LIKELIHOOD_RATIO), priors
    )
    is_form = ~pc.match_substring(terms, "-").to_numpy(zero_copy_only=False)
    has_positive_score = lexicon.form_scores(terms.filter(is_form)) > 0
    clean_remainder, toxic_remainder = 1 - counts[is_form][has_positive_score].sum(
        0
    ) / (totals + 1)
    return replace(
        lexicon, background=min(float(np.log(toxic_remainder / clean_remainder)), -0.01)
    )
