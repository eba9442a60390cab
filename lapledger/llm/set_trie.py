"""Trie-based set similarity join within a single tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from lapledger.llm.batches import lengths_to_offsets, sorted_distinct

# Sets probe the trie in batches. This bounds the size of each batch's element-by-set membership matrix.
_BATCH_CELLS = 1 << 23


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two paths, excluding the end sentinel."""
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    mismatches[-1] = True
    return int(mismatches.argmax())


class SetTrie:
    """A path-compressed trie over non-empty sets of dense integer ids.

    Path elements are ordered by global frequency, rarest first. Elements unique to one set can't overlap, so they count
    towards its size but are omitted from its path. Paths are sorted, so every subtree is a contiguous range of them.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        frequencies = np.bincount(np.concatenate(sets))
        ranks = np.empty(len(frequencies), np.int64)
        ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies))
        self._end = len(frequencies)
        paths = [
            np.append(np.sort(ranks[elements[frequencies[elements] > 1]]), self._end)
            for elements in sets
        ]
        self._order = np.array(
            sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[i] for i in self._order]
        self._lengths = np.array([len(path) - 1 for path in self._paths])
        self._flat, self._starts = np.concatenate(self._paths), lengths_to_offsets(
            self._lengths + 1
        )
        self._common = np.array(
            [0, *(_common_prefix_length(*pair) for pair in pairwise(self._paths))]
        )
        # Two sets meet the Jaccard threshold if and only if gain * overlap >= the sum of their costs.
        self._gain = threshold.numerator + threshold.denominator
        self._costs = threshold.numerator * np.array(
            [len(sets[i]) for i in self._order]
        )
        self._slack = self._gain * self._lengths - self._costs

    def pairs(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield every similar pair once, grouped as (probe set indices, matching set index, overlap sizes)."""
        labels = np.arange(len(self._paths))
        for batch in self._batches():
            for probes, leaf, overlaps in self._descend(batch, labels):
                yield self._order[probes], self._order[leaf], overlaps

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component, linking similar sets and sets sharing a label.

        A probe skips subtrees whose sets all share its label, so a cluster of near duplicates takes linear time.
        """
        components = labels[self._order]
        for batch in self._batches():
            for probes, leaf, _ in self._descend(batch, components.copy()):
                matched_labels = np.append(components[probes], components[leaf])
                if matched_labels.min() < matched_labels.max():
                    components[np.isin(components, matched_labels)] = (
                        matched_labels.min()
                    )
            if components.min() == components.max():
                break
        return components[np.argsort(self._order)]

    def _batches(self) -> Iterator[range]:
        """Yield batches that double in size, so that the first probes can merge most components cheaply."""
        start, size, n_sets = 0, 1, len(self._paths)
        while start < n_sets - 1:
            size = min(size, n_sets - 1 - start)
            while (
                size > 1
                and size * (self._starts[start + size] - self._starts[start] + n_sets)
                > _BATCH_CELLS
            ):
                size //= 2
            yield range(start, start + size)
            start, size = start + size, min(2 * size, 256)

    def _descend(
        self, batch: range, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Traverse the trie with a batch of probe sets, yielding their matches among later sets with another label."""
        elements = self._flat[self._starts[batch.start] : self._starts[batch.stop]]
        set_indices = np.repeat(
            np.arange(len(batch)), self._lengths[batch.start : batch.stop] + 1
        )
        distinct_elements = sorted_distinct(elements)
        row_index = np.full(self._end + 1, len(distinct_elements))
        row_index[distinct_elements] = np.arange(len(distinct_elements))
        membership = np.zeros((len(distinct_elements) + 1, len(batch)), np.uint8)
        membership[row_index[elements], set_indices] = 1
        search_keys = (set_indices + batch.start) * (self._end + 1) + elements
        label_changes = lengths_to_offsets(labels[1:] != labels[:-1])

        stack = [
            (0, len(self._paths), 0, np.array(batch), np.zeros(len(batch), np.int64))
        ]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            depth = (
                self._common[low + 1 : high].min()
                if high - low > 1
                else self._lengths[low]
            )
            # Count the overlap along an edge once for all sets in its subtree.
            overlaps = (
                overlaps
                + membership[row_index[self._paths[low][parent_depth:depth]]].sum(
                    0, np.int32
                )[probes - batch.start]
            )
            margin = self._gain * overlaps - self._costs[probes]
            if high - low == 1:
                if (is_similar := margin >= self._costs[low]).any():
                    yield probes[is_similar], low, overlaps[is_similar]
                continue

            child_lows = np.append(
                low, low + 1 + np.flatnonzero(self._common[low + 1 : high] == depth)
            )
            child_highs = np.append(child_lows[1:], high)
            # Prune a child unless both the probe's suffix and the best path's suffix can supply the missing overlap.
            first_elements = self._flat[self._starts[child_lows] + depth]
            remaining = self._starts[probes + 1] - self._starts[batch.start] - 1
            remaining = remaining - np.searchsorted(
                search_keys, probes * (self._end + 1) + first_elements[:, None]
            )
            is_candidate = (
                margin + self._gain * remaining
                >= np.minimum.reduceat(self._costs[:high], child_lows)[:, None]
            )
            is_candidate &= (
                margin + np.maximum.reduceat(self._slack[:high], child_lows)[:, None]
                >= self._gain * depth
            )
            is_candidate &= probes < child_highs[:, None] - 1
            has_mixed_labels = (
                label_changes[child_lows] < label_changes[child_highs - 1]
            )
            is_candidate &= has_mixed_labels[:, None] | (
                labels[probes] != labels[child_lows, None]
            )
            for child in np.flatnonzero(is_candidate.any(1)):
                stack.append(
                    (
                        child_lows[child],
                        child_highs[child],
                        depth,
                        probes[is_candidate[child]],
                        overlaps[is_candidate[child]],
                    )
                )
