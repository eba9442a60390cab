"""Iterative graph algorithms using joins and aggregations, with intermediate results in shared scratch storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lapledger.runtime.scratch import ScratchFolder


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant
    factor per level in expectation, so even a long chain takes a logarithmic number of levels.
    """
    scratch = ScratchFolder(edges_df.sparkSession, "components")
    remaining_df = scratch.materialize(edges_df.select("a", "b"), "edges-0")
    mapping_dfs: list[DataFrame] = []
    while not (mapping_dfs and remaining_df.isEmpty()):
        level = len(mapping_dfs)
        candidates_df = remaining_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
        )
        merge_target = min_by("candidate", xxhash64(lit(level), "candidate"))
        mapping_df = scratch.materialize(
            candidates_df.groupBy("node").agg(merge_target.alias("into")),
            f"merge-{level}",
        )
        mapping_dfs.append(mapping_df)
        contracted_df = (
            remaining_df.join(mapping_df.toDF("a", "new_a"), "a")
            .join(mapping_df.toDF("b", "new_b"), "b")
            .filter("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        )
        remaining_df = scratch.materialize(
            contracted_df.distinct(), f"edges-{level + 1}"
        )

    labels_df = mapping_dfs.pop().toDF("node", "component")
    for mapping_df in reversed(mapping_dfs):
        joined_df = mapping_df.join(labels_df.toDF("into", "component"), "into", "left")
        labels_df = joined_df.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels_df


def pagerank(
    nodes_df: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    iterations: int,
    damping: float,
    hops_per_job: int = 1,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after a fixed number of iterations from a uniform distribution.

    ``propagate`` takes ``node`` and ``mass`` rows and returns the mass received over incoming edges, in any
    number of rows per node. Dangling nodes (no outgoing edges) redistribute their score uniformly over all nodes.

    Redistribution would normally need a global sum in every iteration. However, uniformly added mass propagates
    just like the initial distribution, so the scores are a weighted sum of the distributions of one unit per node
    after 0, 1, 2, ... hops. The hops need no global aggregation, and the weights are derived from one total per hop.
    """
    scratch = ScratchFolder(nodes_df.sparkSession, "pagerank")
    mass_df = nodes_df.selectExpr("node", "1D AS mass")
    batch_dfs = [mass_df.withColumn("hop", lit(0))]
    pending_dfs = []
    for hop in range(1, iterations + 1):
        mass_df = propagate(mass_df).groupBy("node").agg(F.sum("mass").alias("mass"))
        pending_dfs.append(mass_df.withColumn("hop", lit(hop)))
        if len(pending_dfs) == hops_per_job or hop == iterations:
            batch_dfs.append(
                scratch.materialize(
                    reduce(DataFrame.union, pending_dfs), f"hops-to-{hop}"
                )
            )
            mass_df = batch_dfs[-1].filter(col("hop") == hop).drop("hop")
            pending_dfs = []

    walks_df = reduce(DataFrame.union, batch_dfs)
    mass_by_hop = dict(walks_df.groupBy("hop").sum("mass").collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        weights = [weight * damping for weight in weights]
        propagated_mass = sum(
            weight * mass_by_hop.get(hop, 0.0)
            for hop, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_hop.get(0, 1.0))
    return walks_df.groupBy("node").agg(
        F.sum(col("mass") * lit(weights)[col("hop")]).alias("score")
    )
