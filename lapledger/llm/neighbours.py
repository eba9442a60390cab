"""Approximate nearest neighbours by cosine similarity, using Gaussian random projections (Sun et al., "SRS", 2014).

The Gaussian is 2-stable: between unit vectors, the squared projected distance is the squared true distance times a
chi-square variable. A query traverses a kd-tree of the projections, nearest first, and scores candidates on the
original vectors. It stops once the projected distance is so large that any vector nearer than its current k-th best
would already have been visited, with the configured confidence. That confidence is a lower bound on expected recall,
regardless of the data.

The top of the tree is fitted to a bounded sample and partitions all rows into *cells*; each task builds the subtree for
one shard of a cell. Queries search their own cell first, then any cells that the stopping criterion does not prune.

Null, empty and zero vectors are ignored, as are vectors with a null or non-finite component and rows with a null id.
Shorter vectors are zero-padded. Rows that share an id are treated as one item, which is ranked by its best score and is
never its own neighbour. Ties are broken by the smaller id, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lapledger.llm import chi_square
from lapledger.llm.frames import select_columns
from lapledger.llm.kd_tree import KdTree
from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import create_literal_df

_LEAF_ROWS = 512
_MIN_SAMPLED_PER_CELL = 16
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOUR_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours, where ``confidence`` is the probability of finding each true neighbour.

    A task processes about ``shard_rows`` indexed vectors and ``block_rows`` queries. ``sample_rows`` only limits the
    sample used to fit the top of the tree; every row is indexed.
    """

    k: int = 5
    confidence: float = 0.98
    projections: int = 12
    shard_rows: int = 16_384
    block_rows: int = 512
    sample_rows: int = 32_768
    seed: int = 0


class _ProjectedSpace:
    """The random projection and stopping criterion for vectors of a fixed dimension."""

    def __init__(self, dimensions: int, config: SearchConfig):
        self._gaussians = np.random.default_rng(config.seed).standard_normal(
            (dimensions, config.projections)
        )
        self._stretch = chi_square.quantile(config.confidence, config.projections)

    def load(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rescaled vectors as matrix rows, their norms, and the projections of their unit vectors."""
        matrix = np.zeros((len(vectors), len(self._gaussians)))
        value_mask = (
            np.arange(matrix.shape[1])
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        return (
            matrix,
            norms,
            np.einsum("ij,jk->ik", matrix, self._gaussians) / norms[:, None],
        )

    def reach(self, cosine: float) -> float:
        """Return the squared projected distance beyond which vectors with at least this similarity are unlikely."""
        return self._stretch * (2 - 2 * cosine + _ROUNDING_TOLERANCE)


def _search_shard(
    queries: pa.Table, shard: pa.Table, space: _ProjectedSpace, k: int
) -> pa.Table:
    """Return each query's top k items in the shard that meet its minimum score, ``floor``."""
    ids, (vectors, norms, projected) = shard["id"].to_numpy(), space.load(
        shard["vector"]
    )
    tree = KdTree(projected, _LEAF_ROWS)
    leaves = {leaf: (rows, projected[rows]) for leaf, rows in tree.members.items()}
    results = []
    query_rows = zip(
        queries["id"].to_pylist(),
        queries["floor"].to_pylist(),
        *space.load(queries["vector"]),
        strict=True,
    )
    for query_id, min_score, vector, norm, point in query_rows:
        top_k: dict[int, float] = {}
        for distance, leaf in tree.nearest_first(point):
            if distance > (max_distance := space.reach(min_score)):
                break
            rows, offsets = leaves[leaf][0], leaves[leaf][1] - point
            rows = rows[np.einsum("ij,ij->i", offsets, offsets) <= max_distance]
            scores = np.einsum("ij,j->i", vectors[rows], vector) / (norms[rows] * norm)
            candidates = np.flatnonzero((scores >= min_score) & (ids[rows] != query_id))
            if len(candidates):
                top_k = _merge_top_k(
                    k, top_k, ids[rows[candidates]], scores[candidates]
                )
                min_score = min(top_k.values()) if len(top_k) == k else min_score
        results += [(query_id, *item) for item in top_k.items()]
    return pa.Table.from_struct_array(pa.array(results, _NEIGHBOUR_TYPE))


def _merge_top_k(
    k: int, current: dict[int, float], ids: np.ndarray, scores: np.ndarray
) -> dict[int, float]:
    """Merge new candidates with the current results and return the top k distinct ids with their scores."""
    ids = np.append(ids, np.array(list(current), np.int64))
    scores = np.append(scores, list(current.values()))
    top_k: dict[int, float] = {}
    for index in np.lexsort((ids, -scores)):
        top_k.setdefault(int(ids[index]), float(scores[index]))
        if len(top_k) == k:
            break
    return top_k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = select_columns(df, id="vec_id", vector="embedding").withColumn(
        "id", col("id").cast("bigint")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )


def _count_splits_per_cell(df: DataFrame, rows_per_split: int) -> dict[int, int]:
    """Return the number of splits needed for each cell's rows."""
    return {
        cell: math.ceil(n_rows / rows_per_split)
        for cell, n_rows in df.groupBy("cell").count().collect()
    }


def _search_cells(
    queries: DataFrame,
    index: DataFrame,
    shard_counts: dict[int, int],
    space: _ProjectedSpace,
    config: SearchConfig,
) -> DataFrame:
    """Search every index shard of a cell with every block of queries routed to that cell."""
    block_counts = _count_splits_per_cell(queries, config.block_rows)
    sizes = [
        (cell, shard_counts[cell], block_counts[cell])
        for cell in shard_counts.keys() & block_counts.keys()
    ]
    grid = broadcast(
        create_literal_df(
            queries.sparkSession, sizes, "cell int, n_shard bigint, n_block bigint"
        )
    )

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed = df.join(grid, "cell").withColumn(
            bucket_col, expr(f"pmod(xxhash64(id, salt), n_{bucket_col})")
        )
        replicated = bucketed.withColumn(
            replica_col, expr(f"explode(sequence(0, n_{replica_col} - 1))")
        )
        return replicated.drop("n_shard", "n_block", "salt").groupBy(
            "cell", "shard", "block"
        )

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(index, "shard", "block")
    )
    return tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, space, config.k),
        "query_id bigint, vec_id bigint, score double",
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    items = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return items.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _fit_cells(
    vectors: DataFrame, config: SearchConfig
) -> tuple[_ProjectedSpace, KdTree]:
    """Build the projected space and fit a kd-tree to a sample, so that each leaf covers about one shard of vectors."""
    n_rows, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    space = _ProjectedSpace(dimensions, config)

    def project(batch: pa.Array) -> pa.Array:
        return pa.array(list(space.load(batch)[2]), pa.list_(pa.float64()))

    sampled = vectors.filter(
        pmod(xxhash64("id"), lit(max(n_rows, 1))) < config.sample_rows
    )
    projected = sampled.select(
        "id", arrow_udf(project, "array<double>")("vector").alias("point")
    )
    points = pc.list_flatten(
        projected.orderBy("id").limit(config.sample_rows).toArrow()["point"]
    ).to_numpy()
    sample = points.reshape(-1, config.projections)
    return space, KdTree(
        sample,
        max(_MIN_SAMPLED_PER_CELL, len(sample) * config.shard_rows // max(n_rows, 1)),
    )


def nearest_neighbours(
    queries: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest items for each query. Both inputs have ``vec_id`` and ``embedding`` columns.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the original vectors.
    """
    queries = _filter_valid_vectors(queries)
    items = _filter_valid_vectors(items)
    space, cell_tree = _fit_cells(items.union(queries), config)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(cell_tree.leaves_of(space.load(vectors)[2]))

    def find_candidate_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        def iter_cells(point: np.ndarray, min_score: float) -> Iterator[int]:
            max_distance = space.reach(min_score)
            return (
                cell
                for _, cell in takewhile(
                    lambda pair: pair[0] <= max_distance, cell_tree.nearest_first(point)
                )
            )

        return pa.array(
            map(list, map(iter_cells, space.load(vectors)[2], min_scores.to_pylist())),
            pa.list_(pa.int32()),
        )

    scratch = ScratchFolder(items.sparkSession, "neighbours")
    partition_cols = {
        "cell": arrow_udf(assign_cells, "int")("vector"),
        "salt": xxhash64("vector"),
    }
    # Deduplicate first: identical rows always hash to the same shard and don't affect the result.
    index = scratch.materialize(items.distinct().withColumns(partition_cols), "index")
    keyed_queries = scratch.materialize(
        queries.distinct().withColumns(partition_cols), "queries"
    )
    shard_counts = _count_splits_per_cell(index, config.shard_rows)

    own_cell_hits = _search_cells(
        keyed_queries.withColumn("floor", lit(-math.inf)),
        index,
        shard_counts,
        space,
        config,
    )
    initial_top_k = scratch.materialize(
        _rank_top_k(own_cell_hits, config.k), "found-at-home"
    )
    min_scores = initial_top_k.filter(col("rank") == config.k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded = keyed_queries.join(min_scores, "id", "left").fillna({"floor": -math.inf})
    candidate_cells = arrow_udf(find_candidate_cells, "array<int>")("vector", "floor")
    routes = scratch.materialize(
        bounded.withColumn("cell", array_remove(candidate_cells, col("cell"))), "routes"
    )
    other_cell_hits = _search_cells(
        routes.withColumn("cell", explode("cell")), index, shard_counts, space, config
    )
    return _rank_top_k(
        initial_top_k.drop("rank").unionByName(other_cell_hits), config.k
    )
