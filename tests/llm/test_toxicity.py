"""Test the maximal segment search against a brute-force reference, and the toxicity model on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm import queries
from lapledger.llm.toxicity import (
    ExtremeValueModel,
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
)
from lapledger.llm.toxicity_training import train_toxicity_model
from lapledger.llm.word_odds import MAX_LOG_ODDS, MIN_LOG_ODDS, estimate_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_df,
    make_prose,
    records,
    add_conflicting_columns,
)

# Made-up words that stand in for insults.
INSULTS = ["grxl", "zzyp", "Qwöx"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed):
    words = make_prose(seed, 100).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def reference_max_segments(scores, low, high):
    spans = [
        (sum(scores[start:end]), start, end)
        for start in range(low, high)
        for end in range(start + 1, high + 1)
    ]
    total, start, end = max(spans, default=(0, 0, 0))
    return (
        [
            *reference_max_segments(scores, low, start),
            (start, end),
            *reference_max_segments(scores, end, high),
        ]
        if total > 0
        else []
    )


def test_maximal_segments_match_recursive_reference():
    for seed in range(200):
        scores = np.random.default_rng(seed).normal(-0.2, 1, seed % 40)
        segments = find_maximal_segments(scores)
        assert [segment[:2] for segment in segments] == reference_max_segments(
            scores.tolist(), 0, len(scores)
        )
        assert [total for _, _, total in segments] == pytest.approx(
            [scores[start:end].sum() for start, end, _ in segments]
        )


def test_evidence_decreases_with_text_length_and_accumulates_across_passages():
    distribution = ExtremeValueModel(rate=0.001, decay=1.0)
    assert np.exp(-distribution.surprises([2.0], 1000)) == pytest.approx(
        1 - np.exp(-np.exp(-2))
    )
    assert (
        0
        == distribution.evidence([], 10)
        < distribution.evidence([6], 10_000)
        < distribution.evidence([6], 10)
        < distribution.evidence([6, 6], 10)
    )
    assert np.isfinite(distribution.evidence([1e6], 10))


def test_unseen_inflection_inherits_stem_score_but_frequent_benign_form_does_not():
    counts = {
        "grxl-4": (50, 400),
        "grxl": (0, 200),
        "grxls": (0, 199),
        "grxly-5": (50, 1),
        "grxly": (50, 1),
    }
    terms = pa.array(counts, pa.large_string())
    lexicon = estimate_lexicon(
        terms, np.array(list(counts.values())), totals=np.array([90_000, 10_000])
    )
    known, unseen, benign, unrelated = lexicon.form_scores(
        pa.array(["grxl", "grxled", "grxly", "grx"], terms.type)
    )
    assert MAX_LOG_ODDS >= known > unseen > MIN_LOG_ODDS
    assert benign == unrelated == lexicon.background < 0


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        apply_random_edits(insulting(999) + " " + make_prose(998, 200), seed, 1)
        for seed in range(150)
    ]
    texts = [
        *map(insulting, range(60)),
        *near_duplicates,
        *(make_prose(seed, 100) for seed in range(100, 600)),
        None,
        "",
    ]
    labels = [(doc_id, int(doc_id < 210)) for doc_id in range(len(texts))] + [
        (0, 0),
        (300, None),
        (None, 1),
        (9999, 1),
    ]
    training_dfs = add_conflicting_columns(
        make_documents_df(spark, texts), "toxic"
    ), add_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA), "text")
    return train_toxicity_model(*training_dfs)


def test_classifies_unseen_texts_without_bias_from_near_duplicates(spark, model):
    texts = [
        *map(insulting, range(1000, 1030)),
        *(make_prose(seed, 300) for seed in range(2000, 2100)),
        make_prose(998, 200),
    ]
    scored_rows = records(score_toxicity(make_documents_df(spark, texts), model))
    assert [row["score"] >= 0.3 for row in scored_rows] == [True] * 30 + [False] * 101


def test_distinct_insults_score_higher_than_repeated_insult(spark, model):
    texts = [
        f"{make_prose(1, 100)} {insults}"
        for insults in ("", "grxl", "grxl grxl", "grxl zzyp")
    ]
    scores = [
        row["score"]
        for row in records(score_toxicity(make_documents_df(spark, texts), model))
    ]
    assert scores == sorted(set(scores))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["GRXL, zzyp and qwöx", "zzyp” — grxl"]
    text = f"{make_prose(1, 100_000)} “{passages[0]}! {make_prose(2, 100_000)} {passages[1]}"
    [row] = records(score_toxicity(make_documents_df(spark, [text]), model))
    assert [
        text[passage["start"] : passage["end"]] for passage in row["passages"]
    ] == passages
    assert row["score"] > 0.9


def test_edge_case_rows_get_lowest_score_and_pass_filter_unchanged(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (77, "grxl zzyp"),
        (77, "grxl zzyp"),
    ]
    input_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "score", "verdict"
    )
    scores = sorted(row["score"] for row in records(score_toxicity(input_df, model)))
    assert (
        len(scores) == len(rows)
        and 0 <= scores[0] == scores[-3] < 0.3 < scores[-2] == scores[-1] <= 1
    )
    filtered_df = drop_toxic(input_df, model, 0.3)
    assert (filtered_df.columns, filtered_df.collect()) == (
        input_df.columns,
        input_df.collect()[:-2],
    )
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_model_trained_on_empty_input_scores_zero(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, ["grxl zzyp"]), empty_model)
        .first()
        .score
        == 0
    )


def test_sample_accuracy_on_held_out_labels(sample):
    scored_rows = records(queries.toxicity_scores(sample.spark, sample.folder))
    labeled_rows = [
        (label["toxic"], scored_rows[label["doc_id"]])
        for label in sample.records("labels")
    ]
    held_out = [
        (label, row["predicted"]) for label, row in labeled_rows if row["held_out"]
    ]
    toxic_predictions, clean_predictions = (
        [predicted for label, predicted in held_out if label == target]
        for target in (1, 0)
    )
    assert np.mean(toxic_predictions) >= 0.7 and np.mean(clean_predictions) <= 0.02
