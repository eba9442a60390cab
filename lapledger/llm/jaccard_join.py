"""Exact Jaccard similarity self-join of documents on word shingles, and near-duplicate grouping based on it.

Spark partitions the candidates into *tiles* of bounded size, such that every similar pair shares at least one tile.
Each tile is joined using a prefix tree (``set_trie``), comparing the actual words rather than hashes:

1. A prefilter on a third of the shingles drops documents that provably share too few with the rest of the corpus.
2. Identical texts are deduplicated into one *node*. Shingles are ordered globally, rarest first, and a node is assigned
   to the *cell* (candidate bucket) of each shingle in its prefix; two similar sets always share one. A cell is keyed by
   the first node containing the shingle, so the many shingles of a near-duplicate group map to only a few cells.
3. For grouping, nodes are first compared with a representative of their primary cell, which resolves even huge groups
   in linear time. Only cells that still have multiple labels are then tiled, and no tile compares the largest label
   group with itself.

Null text and text without words have no shingles and match nothing. Rows are identified by their text, so a repeated
row is a duplicate, and rows with a shared or null id are each grouped by their own text. Texts are never truncated, and
empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    substring,
    try_divide,
    unhex,
)

from lapledger.llm import batches, shingles
from lapledger.llm.frames import (
    restore_original_rows,
    select_columns,
    select_with_original_row,
    sanitize_text,
)
from lapledger.llm.set_trie import SetTrie
from lapledger.operators.graphs import connected_components
from lapledger.operators.membership import BloomFilter
from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import temporary_settings

# For every this many shingles in a set, the prefilter extends the prefix by one and raises the required overlap too.
_PREFILTER_STEP = 8

# Fixed cost of a node in a tile, added to its shingle count. This also limits the number of tiny nodes per tile.
_NODE_WEIGHT = 128

# Chunk size when many nodes are compared with only a few, since replicating the small side is cheap.
_SMALL_CHUNK_NODES = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Cells are split into chunks of about ``chunk_shingles``, two per tile. This affects memory use but not results.
    """

    width: int = 5
    threshold: float = 0.8
    chunk_shingles: int = 400_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10_000)


class SimilarityGraph(NamedTuple):
    """All similar pairs, with identical texts deduplicated.

    ``pairs`` has ``left_id``, ``right_id``, ``n_common`` and ``jaccard``. ``members`` has every row's ``doc_id``,
    ``n_shingles`` and ``representative_id``, the smallest id with the same text, which identifies it in ``pairs``.
    """

    pairs: DataFrame
    members: DataFrame


def _text_digest() -> Column:
    return substring(unhex(sha2(sanitize_text("text"), 256)), 1, 16)


def _min_overlap_sql(ratio: Fraction) -> str:
    """Return a SQL expression for ``ceil(ratio * n_shingles)`` using integer arithmetic."""
    return f"(({ratio.numerator} * n_shingles + {ratio.denominator - 1}) DIV {ratio.denominator})"


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = shingles.hashed_shingle_sets(texts, similarity.width)
    max_distance = 1 - similarity.ratio
    prefixes = [
        hashes[
            : math.floor(max_distance * len(hashes))
            + 1
            + len(hashes) // _PREFILTER_STEP
        ]
        for hashes in sets
    ]
    return pa.StructArray.from_arrays(
        [list(map(len, sets)), shingles.to_list_array(prefixes)],
        ["n_shingles", "lowest"],
    )


def _build_trie(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[SetTrie, np.ndarray]:
    sets = shingles.exact_shingle_sets(
        tile["text"].cast(pa.large_binary()).combine_chunks(), similarity.width
    )
    return SetTrie(sets, similarity.ratio), np.array(list(map(len, sets)))


def _find_label_merges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each label ``a`` connected to an earlier label ``b`` in the tile. Anchors sort first, then by label."""
    tile = tile.sort_by([("is_anchor", "descending"), ("label", "ascending")])
    label_codes, labels = batches.factorize(tile["label"].combine_chunks())
    roots = np.arange(len(labels))
    if len(labels) > 1:
        roots[label_codes] = _build_trie(tile, similarity)[0].connect(label_codes)
    merged = np.flatnonzero(roots != np.arange(len(labels)))
    return pa.table({"a": labels.take(merged), "b": labels.take(roots[merged])})


def _find_tile_pairs(
    record_batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    tile = pa.Table.from_batches(record_batches)
    (trie, sizes), nodes = _build_trie(tile, similarity), tile["label"].to_numpy()
    for left, right, overlaps in trie.pairs():
        endpoints = {
            "a": np.minimum(nodes[left], nodes[right]),
            "b": np.maximum(nodes[left], nodes[right]),
        }
        union_sizes = sizes[left] + sizes[right] - overlaps
        yield pa.record_batch(
            {**endpoints, "n_common": overlaps, "jaccard": overlaps / union_sizes}
        )


class _JaccardJoin:
    """The materialized stages of one self-join. Join inputs are materialized too, so Spark can split skewed keys."""

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self._documents = select_columns(documents, doc_id="doc_id", text="text")
        self._similarity = similarity
        self._scratch = ScratchFolder(documents.sparkSession, "jaccard-join")

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        with temporary_settings(df.sparkSession, batches.SMALL_BATCH_CONF):
            return self._scratch.materialize(df, name)

    @cached_property
    def rows(self) -> DataFrame:
        """Each row's ``doc_id``, ``digest`` and ``n_shingles``, plus a ``suspect`` flag marking match candidates.

        Under any ordering, the first k shingles shared by similar sets are at most k - 1 positions past each prefix.
        """
        sketch_batches = partial(
            map, partial(_compute_sketches, similarity=self._similarity)
        )
        sketched = self._documents.select(
            "doc_id",
            _text_digest().alias("digest"),
            batches.map_text_batches(
                "text", sketch_batches, "n_shingles bigint, lowest array<bigint>"
            ).alias("sketch"),
        )
        spark = sketched.sparkSession
        with ScratchFolder(spark, "shingle-sketches") as scratch, temporary_settings(
            spark, batches.SMALL_BATCH_CONF
        ):
            with_row_ids = sketched.selectExpr(
                "monotonically_increasing_id() AS row", "doc_id", "digest", "sketch.*"
            )
            sketches = scratch.materialize(
                with_row_ids, "sketches", **{"parquet.enable.dictionary": "false"}
            )
            by_shingle = sketches.select(
                "row", explode("lowest").alias("shingle")
            ).groupBy("shingle")
            unshared = by_shingle.agg(
                F.max("row").alias("row"), count("*").alias("n")
            ).filter("n = 1")
            unshared_counts = unshared.groupBy("row").count()
            min_shared = (
                f"1 + {_min_overlap_sql(self._similarity.ratio)} DIV {_PREFILTER_STEP}"
            )
            with_counts = sketches.withColumn("lowest", size("lowest")).join(
                unshared_counts, "row", "left"
            )
            candidate_sql = f"lowest - coalesce(count, 0) >= {min_shared} AS suspect"
            return self._store(
                with_counts.selectExpr("doc_id", "digest", "n_shingles", candidate_sql),
                "rows",
            )

    @cached_property
    def nodes(self) -> DataFrame:
        """One ``node`` per distinct candidate ``text``, with ``digest``, ``n_shingles`` and minimum id ``first_id``."""
        candidates = self.rows.filter("suspect")
        texts = self._documents.select(
            _text_digest().alias("digest"), sanitize_text("text").alias("text")
        )
        deduped = (
            BloomFilter(candidates, col("digest"))
            .possible(texts, col("digest"))
            .dropDuplicates(["digest"])
        )
        stats = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles")
        )
        return self._store(
            deduped.join(stats, "digest").withColumn(
                "node", monotonically_increasing_id()
            ),
            "nodes",
        )

    @cached_property
    def members(self) -> DataFrame:
        """The ``cell`` memberships of each ``node``, with its ``weight`` in a tile.

        ``home`` marks a node's primary cell, the one with the largest ``share`` of its prefix. The first shingle shared
        by two similar sets occurs ``early`` in the smaller set, so cells without such a member can be skipped.
        """
        ratio = self._similarity.ratio
        width = self._similarity.width

        def hash_shingles(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                shingles.to_list_array(shingles.hashed_shingle_sets(texts, width))
                for texts in text_batches
            )

        sets = self.nodes.select(
            "node",
            batches.map_text_batches("text", hash_shingles, "array<bigint>").alias(
                "shingles"
            ),
        )
        node_shingles = sets.select("node", explode("shingles").alias("shingle"))
        frequencies = node_shingles.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("node").alias("cell")
        )
        shared = self._store(frequencies.filter("holders > 1"), "shared-shingles")

        # Shingles are globally ordered by frequency, cell and hash, so only the run lengths within a set are needed.
        run_lengths = (
            node_shingles.join(shared, "shingle")
            .groupBy("node", "holders", "cell")
            .count()
        )
        reverse_window = Window.partitionBy("node").orderBy(
            desc("holders"), desc("cell")
        )
        prefixes = (
            run_lengths.withColumn("remaining", F.sum("count").over(reverse_window))
            .join(self.nodes.select("node", "n_shingles"), "node")
            .withColumn(
                "in_prefix",
                expr(f"least(count, remaining - {_min_overlap_sql(ratio)} + 1)"),
            )
            .filter("in_prefix > 0")
        )
        members = prefixes.groupBy("node", "cell").agg(
            expr(f"max(n_shingles) + {_NODE_WEIGHT} AS weight"),
            expr("sum(in_prefix) / max(n_shingles) AS share"),
            expr(
                f"bool_or(remaining >= {_min_overlap_sql(2 * ratio / (1 + ratio))}) AS early"
            ),
        )
        rank = row_number().over(
            Window.partitionBy("node").orderBy(desc("share"), "cell")
        )
        return self._store(members.withColumn("home", rank == 1), "members")

    def _chunks(self, weight: Column, n_nodes: Column) -> Column:
        """Return the number of chunks needed, capped at one per node because a text is never split."""
        return least(ceil(weight / self._similarity.chunk_shingles), n_nodes)

    def _with_texts(self, assignments: DataFrame) -> DataFrame:
        """Join texts onto rows of ``node``, ``label``, ``cell`` and ``tiles``, and explode to one row per tile."""
        joined = assignments.join(self.nodes.select("node", "text"), "node")
        return joined.withColumn("tile", explode("tiles")).select(
            "cell", "tile", "label", "is_anchor", "text"
        )

    def _merges(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity
        tiles = self._with_texts(assignments).groupBy("cell", "tile")
        return tiles.applyInArrow(
            lambda tile: _find_label_merges(tile, similarity), "a bigint, b bigint"
        )

    def _home_seats(self) -> DataFrame:
        """Assign each node to one chunk of its primary cell, replicating the cell's representative to every chunk."""
        primary_members = self.members.filter("home")
        n_non_anchors = count("*") - 1
        n_chunks = greatest(
            self._chunks(F.sum("weight"), n_non_anchors),
            ceil(n_non_anchors / _SMALL_CHUNK_NODES),
        )
        primary_cells = primary_members.groupBy("cell").agg(
            count("*").alias("n_nodes"),
            n_chunks.alias("n_chunks"),
            max_by("node", struct("share", "node")).alias("anchor"),
        )
        return primary_members.join(
            self._store(primary_cells.filter("n_nodes > 1"), "homes"), "cell"
        ).selectExpr(
            "node",
            "node AS label",
            "cell",
            "node = anchor AS is_anchor",
            "if(node = anchor, sequence(0, n_chunks - 1), array(pmod(xxhash64(node), n_chunks))) AS tiles",
        )

    def _exhaustive_seats(self, labelled: DataFrame) -> DataFrame:
        """Assign tiles so that any two members of a cell with different labels share a tile.

        A cell's largest label group fills the last chunks. Each earlier chunk forms a tile with every later one.
        """
        label_stats = labelled.groupBy("cell", "label").agg(
            F.sum("weight").alias("weight"),
            count("*").alias("n_nodes"),
            bool_or("early").alias("early"),
        )
        largest = F.max(struct("weight", "label", "n_nodes"))
        mixed_weight = F.sum("weight") - largest["weight"]
        min_chunks = ceil(
            least(
                largest["n_nodes"] / _SMALL_CHUNK_NODES,
                try_divide(largest["weight"], mixed_weight),
            )
        )
        cells = label_stats.groupBy("cell").agg(
            expr("count(*) > 1 AND bool_or(early) AS unsettled"),
            largest["label"].alias("largest"),
            self._chunks(mixed_weight, F.sum("n_nodes") - largest["n_nodes"]).alias(
                "n_mixed"
            ),
            greatest(
                self._chunks(largest["weight"], largest["n_nodes"]), min_chunks
            ).alias("n_pure"),
        )
        chunk = "if(label = largest, n_mixed + pmod(xxhash64(node), n_pure), pmod(xxhash64(node), n_mixed)) AS chunk"
        other_chunks = "array_remove(sequence(0, n_mixed + if(label = largest, 0, n_pure) - 1), chunk)"
        tiles = f"transform({other_chunks}, other -> least(chunk, other) * (n_mixed + n_pure) + greatest(chunk, other))"
        chunked = labelled.join(
            self._store(cells.filter("unsettled"), "cells"), "cell"
        ).selectExpr("*", chunk)
        return chunked.selectExpr(
            "node", "label", "cell", "label = largest AS is_anchor", f"{tiles} AS tiles"
        )

    def groups(self) -> DataFrame:
        """Return the connected component (``group``) of each candidate ``digest`` and that component's smallest id."""
        initial_labels = self._store(
            self._merges(self._home_seats()).toDF("node", "label"), "first-labels"
        )

        def add_labels(df: DataFrame) -> DataFrame:
            return df.join(initial_labels, "node", "left").withColumn(
                "label", coalesce("label", "node")
            )

        members = self._store(add_labels(self.members), "labelled-members")
        merges = self._merges(self._exhaustive_seats(members)).distinct()
        components = self._store(
            connected_components(merges).toDF("label", "component"), "joined-labels"
        )
        nodes = add_labels(self.nodes.drop("text")).join(components, "label", "left")
        grouped = self._store(
            nodes.selectExpr(
                "digest", "first_id", "coalesce(component, label) AS group"
            ),
            "grouped",
        )
        min_ids = self._store(
            grouped.groupBy("group").agg(F.min("first_id").alias("smallest_id")),
            "smallest-ids",
        )
        return self._store(grouped.join(min_ids, "group").drop("first_id"), "groups")

    def pairs(self) -> DataFrame:
        """Return every similar pair of nodes ``a`` and ``b``, with ``n_common`` and ``jaccard``."""
        similarity = self._similarity

        def find_pairs(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _find_tile_pairs(record_batches, similarity)

        tiles = self._with_texts(
            self._exhaustive_seats(self.members.withColumn("label", col("node")))
        )
        schema = "a bigint, b bigint, n_common bigint, jaccard double"
        matches = tiles.groupBy("cell", "tile").applyInArrow(find_pairs, schema)
        return self._store(matches.dropDuplicates(["a", "b"]), "pairs")


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of near duplicates.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.
    """
    join = _JaccardJoin(documents, similarity)
    with_groups = join.rows.join(join.groups(), "digest", "left")
    return with_groups.select(
        "doc_id", "n_shingles", coalesce("smallest_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Return all similar pairs of distinct texts.

    The output is quadratic in the number of mutually similar texts. Grouping does not require these pairs.
    """
    join = _JaccardJoin(documents, similarity)
    ids = join.nodes.select("node", "first_id")
    pairs_with_ids = (
        join.pairs().join(ids.toDF("a", "one"), "a").join(ids.toDF("b", "other"), "b")
    )
    id_exprs = [
        "if(other < one, other, one) AS left_id",
        "if(other < one, one, other) AS right_id",
    ]
    members = join.rows.join(join.nodes.select("digest", "first_id"), "digest", "left")
    return SimilarityGraph(
        pairs_with_ids.selectExpr(*id_exprs, "n_common", "jaccard"),
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS representative_id"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns. On a tie, only one row is kept.

    Rows that the prefilter rules out as duplicates pass through; only candidates are shuffled.
    """
    groups = _JaccardJoin(documents, similarity).groups()
    rows = (
        select_with_original_row(documents, doc_id="doc_id", text="text")
        .withColumn("digest", _text_digest())
        .drop("text")
    )
    bloom_filter = BloomFilter(groups, col("digest"))
    candidates = bloom_filter.possible(rows, col("digest")).join(
        groups, "digest", "left"
    )
    # Materialize so that both uses below share a single scan of the documents.
    retained = ScratchFolder(rows.sparkSession, "group-leaders").materialize(
        candidates.filter("group IS NULL OR doc_id <=> smallest_id"), "rows"
    )
    deduped = (
        retained.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(min_by("carried", "digest").alias("carried"))
    )
    parts = (
        bloom_filter.absent(rows, col("digest")),
        retained.filter("group IS NULL"),
        deduped,
    )
    non_candidates, false_positives, representatives = (
        part.select("carried") for part in parts
    )
    return restore_original_rows(
        non_candidates.union(false_positives).union(representatives), documents
    )
