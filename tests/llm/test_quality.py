"""Test text statistics against a pure-Python reference, and robust estimates against exact concentration steps."""

from collections import Counter

import numpy as np
import pytest

from lapledger.llm import chi_square, queries, robust_covariance
from lapledger.llm.quality import evaluate_quality
from lapledger.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    make_fit_joiner,
)
from lapledger.runtime.scratch import ScratchFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_df,
    make_prose,
    records,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_statistics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def table_like(seed):
    # Deliberately corrupted for the test.
    return make_prose(seed, 120).replace(" ", " | ")


def make_text_with_digits(seed, percent):
    # Deliberately corrupted for the test.
    text = make_prose(seed, 200)
    n_numbers = len("".join(text.split())) * percent // (100 - percent) // 5
    return " ".join([text, *(str(10_000 + i) for i in range(n_numbers))])


def make_text_with_repeated_lines(seed):
    # Deliberately corrupted for the test: nearly half of the lines are duplicates.
    return make_prose(seed, 600).replace("\n", "\nagain\n")


DOCUMENTS_BY_CATEGORY = {
    "clean": [(make_prose(seed, 60 + 7 * seed), "en", "news") for seed in range(500)],
    "long": [(make_prose(1, 200_000), "en", "news")],
    "table": [(table_like(seed), "en", "news") for seed in range(40)],
    "shouting": [(make_prose(seed, 100).upper(), "en", "news") for seed in range(5)],
    "digits": [(make_text_with_digits(seed, 40), "en", "news") for seed in range(3)],
    "repeated lines": [
        (make_text_with_repeated_lines(seed), "en", "news") for seed in range(3)
    ],
    "copied junk": [(table_like(99), "en", "mirror")] * 700,
    "among copies": [(make_prose(seed, 90), "en", "mirror") for seed in range(3)],
    "lone junk": [(table_like(98), "en", None)],
    "usual here": [(table_like(seed), "tables", "wiki") for seed in range(30)]
    + [
        (make_text_with_digits(seed, 15 * (seed % 10 == 0)), "figures", "news")
        for seed in range(100)
    ],
    "no language": [(make_prose(7, 80), None, None)],
    "odd": [(text, "en", "news") for text in EDGE_CASE_TEXTS],
}
ROWS = [
    (category, *row) for category, rows in DOCUMENTS_BY_CATEGORY.items() for row in rows
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(ROWS)] + [
        (None, make_prose(3, 70), "en", "news")
    ]
    return records(
        evaluate_quality(
            add_conflicting_columns(
                make_df(spark, rows, DOCUMENT_SCHEMA),
                "kept",
                "n_words",
                "group",
                "vector",
            )
        )
    )


def test_statistics_match_reference(judged):
    for (_, text, _, _), row in zip(ROWS, judged, strict=False):
        assert reference_statistics(text).items() <= row.items()


def test_detects_outliers_per_language_and_source(judged):
    verdicts = {
        (category, row["kept"])
        for (category, *_), row in zip(ROWS, judged, strict=False)
    }
    kept_categories = {"clean", "long", "among copies", "usual here", "no language"}
    assert verdicts == {
        (category, category in kept_categories) for category in DOCUMENTS_BY_CATEGORY
    }


def test_evaluates_row_with_null_id(judged):
    assert len(judged) == len(ROWS) + 1
    assert (judged[-1]["doc_id"], judged[-1]["kept"]) == (None, True)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [], DOCUMENT_SCHEMA)).count() == 0


def test_estimate_matches_exact_concentration_steps_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([50, -20], [[400, 240], [240, 225]], 2000)
    points = np.vstack([inliers, rng.normal([-60, 90], 12, (1000, 2))])
    support = inliers
    for _ in range(30):
        centered = points - support.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(np.cov(support.T)), centered
        )
        support = points[np.argsort(distances)[:1500]]
    consistency_factor = 0.5 / chi_square.cdf(chi_square.quantile(0.5, 2), 4)

    points_df = make_df(
        spark,
        [(1, vector) for vector in points.tolist()],
        "group bigint, vector array<double>",
    )
    with ScratchFolder(spark, "test") as scratch:
        [fit] = (
            MinimumCovarianceDeterminant(2)
            .concentrate(points_df, make_fit_joiner(points_df), scratch)
            .collect()
        )

    assert fit.weight == pytest.approx(1500)
    assert fit.center == pytest.approx(support.mean(0), abs=1)
    assert fit.scatter == pytest.approx(
        consistency_factor * np.cov(support.T).ravel(), rel=0.05
    )


def test_joins_points_to_fits_above_broadcast_limit(awkward_spark, monkeypatch):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_GROUPS", 1)
    points_df = make_df(awkward_spark, [(1,)] * 100 + [(2,), (3,)], "group bigint")
    fits_df = make_df(
        awkward_spark, [(1, "hot"), (2, "small")], "group bigint, fit string"
    )
    assert_same_rows(
        make_fit_joiner(points_df)(points_df, fits_df),
        [(1, "hot")] * 100 + [(2, "small"), (3, None)],
    )


def test_sample_verdicts_match_quality_labels(sample):
    verdicts = records(queries.quality_verdicts(sample.spark, sample.folder))
    for document in sample.records("documents"):
        assert (
            reference_statistics(document["text"]).items()
            <= verdicts[document["doc_id"]].items()
        )
    for label in sample.records("labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])
