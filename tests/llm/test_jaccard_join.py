"""Tests for the Jaccard similarity join, with a brute-force all-pairs comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from lapledger.llm.set_trie import SetTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    apply_random_edits,
    make_df,
    make_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def shingle_set(text):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_similar_pairs(sets, threshold=Fraction(4, 5)):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if not left.isdisjoint(right) and len(left & right) >= threshold * len(
            left | right
        ):
            yield i, j, len(left & right)


def reference_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def reference_groups(rows):
    sets = [shingle_set(text) for _, text in rows]
    for (doc_id, _), shingles, component in zip(
        rows,
        sets,
        reference_components(len(rows), reference_similar_pairs(sets)),
        strict=True,
    ):
        yield doc_id, len(shingles), min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )


def _texts():
    words = make_prose(1, 900).split()
    shared_prefix = make_prose(2, 150)
    yield from EDGE_CASE_TEXTS * 2
    yield from (
        apply_random_edits(make_prose(3, 200), seed, seed % 7) for seed in range(150)
    )
    yield from (
        apply_random_edits(make_prose(4, 40), seed, seed % 2) for seed in range(30)
    )
    yield from (" ".join(words[start : start + 104]) for start in range(0, 400, 10))
    yield from (
        f"{shared_prefix} {make_prose(100 + seed, 2 * seed)}" for seed in range(60)
    )
    yield from (" ".join(words[600:end]) for end in (704, 684))
    yield from (" ".join(words[750:end]) for end in (854, 833))
    yield from (
        make_prose(5, 40_000),
        apply_random_edits(make_prose(5, 40_000), 0, 300),
    )
    yield from (make_prose(200 + seed, 80) for seed in range(40))


TEXTS = list(_texts())
SMALL_CHUNKS = SimilarityConfig(chunk_shingles=12_000)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_trie_pairs_and_components_match_brute_force(threshold):
    for seed in range(40):
        rng = random.Random(seed)
        bases = [
            rng.sample(range(60), rng.randint(1, 30)) for _ in range(rng.randint(1, 6))
        ]
        sets = [
            set(base[rng.randint(0, len(base) // 4) :])
            | set(rng.sample(range(200), rng.randint(0, 3)))
            for base in rng.choices(bases, k=rng.randint(1, 50))
        ]
        trie, expected_pairs = SetTrie(
            [np.array(sorted(elements)) for elements in sets], threshold
        ), list(reference_similar_pairs(sets, threshold))

        actual_pairs = [
            (*sorted((i, j)), overlap)
            for matches, j, overlaps in trie.pairs()
            for i, overlap in zip(matches, overlaps, strict=True)
        ]
        assert sorted(actual_pairs) == expected_pairs
        initial_edges = [
            (node, node - 1) for node in range(1, len(sets), 2) if seed % 2
        ]
        initial_labels = np.array(
            [
                min(component)
                for component in reference_components(len(sets), initial_edges)
            ]
        )
        assert trie.connect(initial_labels).tolist() == [
            min(component)
            for component in reference_components(
                len(sets), expected_pairs + initial_edges
            )
        ]


def test_groups_match_brute_force_when_cells_are_split(spark):
    rows = [
        *enumerate(TEXTS),
        (30, TEXTS[30]),
        (31, make_prose(9, 50)),
        (None, TEXTS[40]),
        (None, make_prose(10, 50)),
    ]
    input_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"),
        "digest",
        "node",
        "component_id",
        "count",
    )
    assert_same_rows(
        find_near_duplicate_groups(input_df, SMALL_CHUNKS), reference_groups(rows)
    )


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    sets = [shingle_set(text) for text in TEXTS]
    canonical_ids = [
        TEXTS.index(text) if shingles else doc_id
        for doc_id, (text, shingles) in enumerate(zip(TEXTS, sets, strict=True))
    ]
    expected_pairs = [
        pair
        for pair in reference_similar_pairs(sets)
        if canonical_ids[pair[0]] == pair[0] and canonical_ids[pair[1]] == pair[1]
    ]

    actual = find_similar_pairs(make_documents_df(spark, TEXTS), SMALL_CHUNKS)

    assert_same_rows(
        actual.pairs,
        [
            (i, j, overlap, overlap / len(sets[i] | sets[j]))
            for i, j, overlap in expected_pairs
        ],
    )
    assert_same_rows(
        actual.members,
        zip(range(len(TEXTS)), map(len, sets), canonical_ids, strict=True),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_sample_groups_match_brute_force(sample):
    rows = [
        (document["doc_id"], document["text"])
        for document in sample.records("documents")
    ]
    assert_same_rows(
        queries.near_duplicates(sample.spark, sample.folder), reference_groups(rows)
    )
