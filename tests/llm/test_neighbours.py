"""Tests for nearest neighbour search, with brute-force search as the reference."""

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.kd_tree import KdTree
from lapledger.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpus import make_df, add_conflicting_columns
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(neighbours_df, vectors, query_interval):
    """Assert that all scores and ranks are correct, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = neighbours_df.toArrow().to_pylist()
    hits = []
    for query_id in range(0, len(vectors), query_interval):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        neighbours = sorted(
            (row for row in rows if row["query_id"] == query_id),
            key=lambda row: (-row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row["score"] for row in neighbours] == pytest.approx(
            [similarities[row["vec_id"]] for row in neighbours], abs=1e-12
        )
        hits += [
            row["score"] >= np.sort(similarities)[-5] - 1e-12 for row in neighbours
        ]
    return np.mean(hits)


def test_kd_tree_yields_all_leaves_ordered_by_distance_lower_bound():
    points = np.random.default_rng(0).normal(size=(500, 3)).round(1)
    points[:200] = points[0]
    tree = KdTree(points, 10)
    query = np.array([0.3, -2.0, 0.1])
    distances, leaves = zip(*tree.nearest_first(query), strict=True)
    assert list(distances) == sorted(distances) and sorted(leaves) == sorted(
        tree.members
    )
    for distance, leaf in zip(distances, leaves, strict=True):
        leaf_points = points[tree.members[leaf]]
        assert set(tree.leaves_of(leaf_points)) == {leaf}
        assert distance <= ((leaf_points - query) ** 2).sum(1).min() + 1e-12


def test_recall_across_cells_and_shards_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(
        size=(3000, 24)
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    small_shard_config = SearchConfig(shard_rows=400, block_rows=40, sample_rows=500)
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, small_shard_config
    )
    assert validate_and_compute_recall(actual_df, vectors, 20) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0]),
        (3, [1e300, 0.0]),
        (5, [3.0, 4.0]),
        (5, [0.0, 1.0]),
    ]
    rows += [
        (9, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=20),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 20"),
        add_conflicting_columns(vectors_df, "id", "cell", "score"),
    )
    assert_same_rows(
        actual_df, [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, 0.6), (0, 4, 9, -1.0)]
    )


def test_heavily_duplicated_row_is_indexed_and_queried_once(spark):
    vectors_df = spark.range(200_000).selectExpr(
        "least(id, 3) AS vec_id", "array(1D, double(least(id, 3))) AS embedding"
    )
    actual_df = nearest_neighbours(vectors_df.filter("vec_id = 3"), vectors_df)
    assert_same_rows(
        actual_df,
        [(3, 1, 2, 7 / 50**0.5), (3, 2, 1, 4 / 20**0.5), (3, 3, 0, 1 / 10**0.5)],
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_df(spark, [], VECTOR_SCHEMA), make_df(spark, [], VECTOR_SCHEMA)
        ).count()
        == 0
    )


def test_sample_recall(sample):
    rows = sorted(sample.records("embeddings"), key=lambda row: row["vec_id"])
    actual_df = queries.embedding_neighbours(sample.spark, sample.folder)
    assert (
        validate_and_compute_recall(
            actual_df,
            np.array([row["embedding"] for row in rows]),
            queries.QUERY_SAMPLE_INTERVAL,
        )
        >= 0.9
    )
