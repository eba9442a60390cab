"""Bulk-synchronous best-fit bin packing: pack pieces into fixed-capacity sequences, aiming to use as few as possible.

Each round processes all waiting pieces and all *gaps*, the unused space at the end of open sequences:

1. Pieces and gaps are range-sorted together by descending size, and sequences that are provably needed are opened.
2. A sweep in that order pushes gaps onto a stack, and each piece pops the top one: its successor, the smallest free
   gap that fits it. A gap is pushed as many times as the longest waiting piece fits into it.
3. The sweep runs in parallel, because a row's rank determines the stack height at that row. Pieces that compete for
   the same gap differ in rank and therefore in height, and each is assigned the gap last pushed at its own height.
4. Gaps shrink by the length assigned to them, and unmatched pieces wait for the next round.

Only counts per size are collected to the driver. The range sort spreads a skewed size across tasks, and no height or
sequence has more rows than twice the capacity. The number of rounds depends on the length distribution rather than
on the number of pieces; natural text takes fewer than ten.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from lapledger.runtime.scratch import ScratchFolder
from lapledger.runtime.session import create_literal_df

GAP, WAITING, PLACED = range(3)


def _materialize_sorted(df: DataFrame, scratch: ScratchFolder, name: str) -> DataFrame:
    """Materialize rows in sweep order, with an increasing ``position`` that is consecutive within each ``part``."""
    sort_keys = [col("kind") == PLACED, desc("size"), "kind", "id"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df = sorted_df.withColumns(
        {"part": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    return scratch.materialize(numbered_df, name)


def _collect_runs(state_df: DataFrame) -> list[Row]:
    """Collect the runs of equal kind and size in sweep order: at most twice the capacity, plus one per partition."""
    grouped = state_df.filter(col("kind") != PLACED).groupBy("part", "kind", "size")
    runs = grouped.agg(
        F.min("position").alias("first"), count("*").alias("n_rows")
    ).collect()
    return sorted(runs, key=lambda run: run.first)


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the piece and gap counts per size.

    Pieces of at least a given size only fit gaps of at least that size, which must have enough total space and slots.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    n_pieces, n_gaps, excess = (
        np.cumsum(row[::-1])[::-1]
        for row in (piece_counts, gap_counts, (piece_counts - gap_counts) * sizes)
    )
    lengths = np.flatnonzero(piece_counts)
    slot_bounds = (
        -((n_gaps[size::size].sum() - n_pieces[size]) // (capacity // size))
        for size in lengths
    )
    return int(max(0, -(-excess.max() // capacity), *slot_bounds))


def _compute_stack_heights(
    state_df: DataFrame, runs: list[Row], new_ids: range, capacity: int
) -> DataFrame:
    """Return one row per waiting piece and per ``copy`` of a usable gap, with its stack ``height``."""
    spark = state_df.sparkSession
    lengths = [run.size for run in runs if run.kind == WAITING]
    longest, shortest = max(lengths), min(lengths)
    run_heights = []
    height = len(new_ids) * (capacity // longest)
    for part, kind, size, first, n_rows in runs:
        if size >= shortest:
            step = max(1, size // longest) if kind == GAP else -1
            run_heights.append((part, kind, size, first, height, step))
            height += step * n_rows
    run_heights_df = create_literal_df(
        spark,
        run_heights,
        "part int, kind int, size int, first bigint, carry bigint, step int",
    )
    existing_df = state_df.join(
        broadcast(run_heights_df), ["part", "kind", "size"]
    ).selectExpr(
        "kind",
        "size",
        "id",
        "piece",
        "position",
        "step",
        "carry + (position - first) * step AS below",
    )
    new_gaps_df = spark.range(new_ids.start, new_ids.stop).selectExpr(
        f"{GAP} AS kind",
        f"{capacity} AS size",
        "id",
        "-1L AS position",
        f"{capacity // longest} AS step",
        f"(id - {new_ids.start}) * {capacity // longest} AS below",
    )
    exploded_df = existing_df.unionByName(
        new_gaps_df, allowMissingColumns=True
    ).selectExpr("*", f"explode(if(kind = {GAP}, sequence(1, step), array(0))) AS copy")
    return exploded_df.selectExpr(
        "kind", "size", "id", "piece", "position", "copy", "below + copy AS height"
    )


def _match_pieces_to_gaps(heights_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to the preceding gap at its stack height, and return the updated state."""
    gap_id = when(col("kind") == GAP, col("id"))
    sequence_id = coalesce(
        gap_id, lag(gap_id).over(Window.partitionBy("height").orderBy("position"))
    )
    assigned_df = heights_df.withColumn("sequence_id", sequence_id).filter("copy <= 1")

    # Each unmatched piece gets its own group.
    grouped_df = assigned_df.withColumn(
        "group", coalesce("sequence_id", -1 - col("id"))
    )
    sequence_window = Window.partitionBy("group")
    piece_length = when(col("kind") == WAITING, col("size")).otherwise(0)
    totals_df = grouped_df.withColumns(
        {
            "room": F.sum(col("size") - piece_length).over(sequence_window),
            "added": F.sum(piece_length).over(sequence_window),
            "added_so_far": F.sum(piece_length).over(
                sequence_window.orderBy("position")
            ),
        }
    )
    return totals_df.filter(f"kind = {WAITING} OR added < room").selectExpr(
        f"if(kind = {WAITING} AND sequence_id IS NOT NULL, {PLACED}, kind) AS kind",
        f"int(if(kind = {GAP}, room - added, size)) AS size",
        "id",
        "piece",
        "sequence_id",
        f"{capacity} - room + added_so_far - size AS offset",
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be from 1 to ``capacity``.

    Sequences are filled contiguously from offset 0. Ties in length are broken by the rows' values, so the result
    doesn't depend on partitioning; duplicate rows are all placed. Rows are shuffled in every round, so they should be
    narrow. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    scratch = ScratchFolder(pieces_df.sparkSession, "best-fit")
    input_df = pieces_df.drop("sequence_id", "offset").selectExpr(
        "int(length) AS size", "struct(*) AS id"
    )
    # Materialize first, because sampling the range partition bounds evaluates the input an extra time.
    ranked_df = _materialize_sorted(
        scratch.materialize(input_df, "pieces").withColumn("kind", lit(WAITING)),
        scratch,
        "round-0",
    )
    state_df = ranked_df.selectExpr(
        "kind",
        "size",
        "position AS id",
        "id AS piece",
        "bigint(NULL) AS sequence_id",
        "0L AS offset",
        "part",
        "position",
    )
    round_dfs, n_sequences = [state_df], 0
    while True:
        runs = _collect_runs(state_df)
        counts = np.zeros((2, capacity + 1), np.int64)
        for run in runs:
            if not 1 <= (run.size or 0) <= capacity:
                raise ValueError(
                    f"a piece has length {run.size}; lengths must be from 1 to {capacity}"
                )
            counts[run.kind, run.size] += run.n_rows
        if not counts[WAITING].any():
            break
        new_ids = range(
            n_sequences, n_sequences + min_new_sequences(counts[WAITING], counts[GAP])
        )
        matched_df = _match_pieces_to_gaps(
            _compute_stack_heights(state_df, runs, new_ids, capacity), capacity
        )
        state_df = _materialize_sorted(matched_df, scratch, f"round-{len(round_dfs)}")
        n_sequences = new_ids.stop
        round_dfs.append(state_df)
    placed_dfs = (
        round_df.filter(col("kind") == PLACED).select(
            "piece.*", "sequence_id", "offset"
        )
        for round_df in round_dfs
    )
    return reduce(DataFrame.union, placed_dfs)
