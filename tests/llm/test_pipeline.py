"""Tests for the corpus pipeline, using a synthetic corpus with known documents for each filter stage to drop."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_prose,
    records,
    add_conflicting_columns,
)
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_quality import table_like
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting
from tests.support.compare import tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Texts keyed by the stage expected to drop them. Those under None pass every filter.
TEXTS_BY_DROP_STAGE = {
    None: [make_prose(seed, 200) for seed in range(300)] + [make_prose(300, 30_000)],
    "toxicity": [insulting(seed) for seed in range(1000, 1060)],
    "quality_rules": [*EDGE_CASE_TEXTS, *map(table_like, range(2000, 2010))],
    "jaccard_join": [make_prose(0, 200)] * 30
    + [apply_random_edits(make_prose(1, 200), seed, 1) for seed in range(30)],
}
_STAGE_TEXT_PAIRS = [
    (drop_stage, text)
    for drop_stage, texts in TEXTS_BY_DROP_STAGE.items()
    for text in texts
]
ROWS = [
    (drop_stage, (doc_id, text, "en", f"source{doc_id % 3}"))
    for doc_id, (drop_stage, text) in enumerate(_STAGE_TEXT_PAIRS)
]
ROWS += [(None, (None, make_prose(3000, 80), None, None)), ("jaccard_join", ROWS[5][1])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [row for _, row in ROWS], DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(row[0], int(drop_stage == "toxicity")) for drop_stage, row in ROWS]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("position", range(3))
def test_filter_stage_drops_only_expected_documents_and_preserves_schema(
    spark, folder, position
):
    *upstream_stages, (stage_name, stage) = corpus_pipeline.STAGES[: position + 1]
    input_rows = [
        (drop_stage, row)
        for drop_stage, row in ROWS
        if drop_stage not in dict(upstream_stages)
    ]
    input_df = add_conflicting_columns(
        make_df(spark, [row for _, row in input_rows], DOCUMENT_SCHEMA),
        "score",
        "kept",
        "group",
        "digest",
    )

    filtered_df = stage(spark, input_df, folder)

    assert filtered_df.dtypes == input_df.dtypes
    assert Counter(row[:4] for row in tuples(filtered_df)) == Counter(
        row for drop_stage, row in input_rows if drop_stage != stage_name
    )


def test_run_packs_exactly_the_clean_documents(spark, folder):
    placements = records(corpus_pipeline.run(spark, folder))
    assert [piece["doc_id"] for piece in placements if piece["piece"] == 0] == [
        row[0] for drop_stage, row in ROWS if not drop_stage
    ]
    assert validate_and_group_sequences(placements, 4096)


def test_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
