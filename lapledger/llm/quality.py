"""Quality filtering: reject documents whose text statistics are outliers for their language and source.

Two base rules apply first: a minimum word count and a maximum share of repeated words. The remaining documents are
mapped to feature vectors of transformed statistics. A robust center and covariance are fitted per language and source,
and a document is rejected if its Mahalanobis distance exceeds a chi-square threshold. Estimates for small sources are
shrunk towards those of their language.

Null text is treated as empty and fails the base rules. A null language or source is a regular grouping value. Every row
is evaluated regardless of its id, so identical rows get identical results. Vectors are deduplicated before fitting, so
duplicates don't bias the baseline. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt

from lapledger.llm import batches, chi_square
from lapledger.llm.frames import (
    restore_original_rows,
    select_columns,
    select_with_original_row,
)
from lapledger.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    make_fit_joiner,
    shrink_to_priors,
)
from lapledger.runtime.scratch import ScratchFolder, materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTIC_NAMES = tuple(
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_digits".split()
)

# Maps each statistic's variance-stabilising transform to the scale used for the initial fit.
# The final decision measures deviations relative to each language's own spread.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_capitals / word_chars))": 0.1,
    "asin(sqrt(n_digits / word_chars))": 0.12,
}

# Minimum variance in scaled units: just large enough that one symbol in fifty words can't reject a text by itself.
RIDGE = 0.16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``false_rejections`` is the fraction of normally distributed vectors that exceed the distance threshold.
    ``language_weight`` is the weight, in documents, of the language prior that a source's baseline is shrunk towards.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_rejections: float = 1e-6
    language_weight: float = 50.0

    def base_failed(self) -> Column:
        """Return whether a row of statistics fails a base rule. A text without words always fails."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < max(self.min_words, 1)) | is_repetitive


def _count_repeated_words(words: batches.ByteRuns) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    word_ids = batches.factorize(words.values)[0]
    text_ids = words.owners
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= words.bounds[text_ids + 1]
    )
    ngram_ids = batches.factorize_rows(
        text_ids[starts], *(word_ids[starts + i] for i in range(REPEAT_WINDOW))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), np.bool_)
    for i in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + i] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = batches.byte_view(texts)
    words = batches.words(data, offsets)
    lines = batches.find_runs(data, offsets, data != ord("\n"))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    line_ends = lines.starts + pc.binary_length(lines.values).to_numpy()
    has_words = np.searchsorted(words.starts, line_ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_ids = lines.owners[has_words]
    line_ids = batches.factorize(lines.values)[0][has_words]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct = np.bincount(
        batches.sorted_distinct(line_ids * len(texts) + text_ids) % len(texts),
        minlength=len(texts),
    )
    is_excluded = batches.among(
        data, batches.WHITESPACE_BYTES
    ) | batches.is_utf8_continuation(data)
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - count_per_text(is_excluded),
        "n_symbols": count_per_text(batches.among(data, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_per_text((data >= ord("0")) & (data <= ord("9"))),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the statistics in ``STATISTIC_NAMES``. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in repeated trigrams, first occurrence included.
    """
    return batches.map_text_batches(
        text,
        partial(map, _compute_statistics),
        ", ".join(f"{name} bigint" for name in STATISTIC_NAMES),
    )


def _with_statistics(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``text``, ``lang`` and ``source`` with the statistics, ``base_failed``, ``language`` and ``group``."""
    passthrough_columns = [
        name for name in df.columns if name not in ("text", "lang", "source")
    ]
    stats_df = df.withColumn("counts", text_statistics("text")).selectExpr(
        *passthrough_columns,
        "counts.*",
        "xxhash64(to_json(array(string(lang)))) AS language",
        "xxhash64(to_json(array(string(lang), string(source)))) AS group",
    )
    return stats_df.withColumn("base_failed", rules.base_failed())


def _feature_vector() -> Column:
    scaled_features = ", ".join(
        f"{feature} / {scale}D" for feature, scale in FEATURES.items()
    )
    return expr(f"CASE WHEN NOT base_failed THEN array({scaled_features}) END")


def _fit_baselines(
    stats_df: DataFrame, rules: QualityRules
) -> Callable[[DataFrame], DataFrame]:
    """Fit a baseline per language and source. Return a transform that joins each group's ``center`` and ``inverse``."""
    estimator = MinimumCovarianceDeterminant(len(FEATURES))
    with ScratchFolder(stats_df.sparkSession, "quality-fit") as scratch:
        valid_df = stats_df.filter("NOT base_failed").select(
            "language", "group", _feature_vector().alias("vector")
        )
        vectors = scratch.materialize(valid_df.distinct(), "vectors")
        points = vectors.selectExpr(
            "explode(array(language, group)) AS group", "vector"
        )
        join_fits = make_fit_joiner(points)
        raw_fits = scratch.materialize(
            estimator.concentrate(points, join_fits, scratch), "raw"
        )
        language_fits = raw_fits.withColumnRenamed("group", "language")
        sources = vectors.select("language", "group").distinct()
        priors = scratch.materialize(sources.join(language_fits, "language"), "priors")

        def shrink_to_language(fits: DataFrame) -> DataFrame:
            return shrink_to_priors(fits, priors, rules.language_weight)

        fit_columns = "group", "center", "inverse"
        coarse_fits = scratch.materialize(
            estimator.inverted(raw_fits).select(*fit_columns), "coarse"
        )
        floors = estimator.variance_floors(
            join_fits(vectors.selectExpr("language AS group", "vector"), coarse_fits)
        )
        floors = sources.join(floors.withColumnRenamed("group", "language"), "language")
        initial_fits = scratch.materialize(
            estimator.inverted(shrink_to_language(raw_fits)).select(*fit_columns),
            "initial",
        )
        final_fits = shrink_to_language(
            estimator.reweight(join_fits(vectors, initial_fits))
        ).join(floors, "group", "left")
        baselines = materialize(
            estimator.floored(final_fits, RIDGE).select(*fit_columns), "quality-norms"
        )
    return lambda df: join_fits(df, baselines)


def _with_verdict(
    stats_df: DataFrame,
    join_baselines: Callable[[DataFrame], DataFrame],
    rules: QualityRules,
) -> DataFrame:
    max_distance = chi_square.quantile(1 - rules.false_rejections, len(FEATURES)) ** 0.5
    distance = sqrt(MinimumCovarianceDeterminant(len(FEATURES)).squared_distance())
    scored_df = join_baselines(
        stats_df.withColumn("vector", _feature_vector())
    ).withColumn("distance", F.round(distance, 6))
    return scored_df.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the id, statistics and filter result for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    The result columns are ``base_failed``, ``kept`` and the robust ``distance``, which is null if a base rule failed.
    """
    input_df = select_columns(
        documents, doc_id="doc_id", text="text", lang="lang", source="source"
    )
    stats_df = materialize(_with_statistics(input_df, rules), "text-statistics")
    evaluated_df = _with_verdict(stats_df, _fit_baselines(stats_df, rules), rules)
    return evaluated_df.select(
        "doc_id", *STATISTIC_NAMES, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Statistics are computed twice, for fitting and for filtering, which is cheaper than shuffling the texts for a join.
    """
    input_df = select_with_original_row(
        documents, text="text", lang="lang", source="source"
    )
    join_baselines = _fit_baselines(
        _with_statistics(input_df.drop("carried"), rules), rules
    )
    return restore_original_rows(
        _with_verdict(_with_statistics(input_df, rules), join_baselines, rules).filter(
            "kept"
        ),
        documents,
    )
