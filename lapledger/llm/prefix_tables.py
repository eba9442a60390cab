"""Vectorised computation of ``prefix_encoder``'s last-token tables for a batch of matches, by prefix length."""

from __future__ import annotations

import numpy as np

from lapledger.llm import batches
from lapledger.llm.prefix_encoder import PrefixEncoder, Vocabulary

# Too few matches exceed this length to benefit from vectorisation, so their tables are completed individually.
_VECTORISED_BYTES = 32

_NO_TOKEN = -1


class BatchPrefixEncoder(PrefixEncoder):
    """Prefix encoder that also stores the token suffix trie as arrays. Breadth-first numbering keeps edges sorted."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        nodes = [self._endings]
        edges = [-1]
        tokens = [_NO_TOKEN]
        for parent, children in enumerate(nodes):
            for byte, (subtree, token) in sorted(children.items()):
                nodes.append(subtree)
                edges.append(parent << 8 | byte)
                tokens.append(_NO_TOKEN if token is None else token)
        self._edges = np.array(edges)
        self._tokens = np.array(tokens)
        self._lengths = np.zeros(max(self.spellings) + 1, np.int64)
        self._lengths[list(self.spellings)] = list(map(len, self.spellings.values()))

    def encode_all(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the matches delimited by ``offsets``. Return token ids and each token's last-byte index in ``data``."""
        last_tokens = self._tables(data, offsets)
        is_token_end = np.zeros(len(data), np.bool_)
        starts, ends = offsets[:-1], offsets[1:]
        while (has_remaining := ends > starts).any():
            starts = starts[has_remaining]
            ends = ends[has_remaining]
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
        return last_tokens[is_token_end].astype(np.int32), np.flatnonzero(is_token_end)

    def _tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token of the match prefix ending at that byte."""
        last_tokens = np.zeros(len(data), np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for position in range(min(lengths.max(initial=0), _VECTORISED_BYTES)):
            end_indices = starts[lengths > position] + position
            nodes = np.zeros(len(end_indices), np.int64)
            depth = 0
            while len(end_indices):
                nodes = np.searchsorted(
                    self._edges, nodes << 8 | data[end_indices - depth]
                )
                tokens = self._tokens[nodes]
                valid = tokens != _NO_TOKEN
                if depth < position:
                    valid[valid.copy()] = self._all_fit(
                        last_tokens[end_indices[valid] - depth - 1], tokens[valid]
                    )
                last_tokens[end_indices] = tokens
                end_indices = end_indices[~valid]
                nodes = nodes[~valid]
                depth = depth + 1
        for match_index in np.flatnonzero(lengths > _VECTORISED_BYTES):
            span = slice(offsets[match_index], offsets[match_index + 1])
            last_tokens[span] = self.extend(
                last_tokens[span][:_VECTORISED_BYTES].tolist(), data[span].tobytes()
            )
        return last_tokens

    def _all_fit(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        pair_ids, unique_pairs = batches.factorize(left_tokens << 32 | right_tokens)
        token_lists = (
            tokens.tolist() for tokens in np.divmod(unique_pairs.to_numpy(), 1 << 32)
        )
        return np.fromiter(map(self._fits, *token_lists), np.bool_, len(unique_pairs))[
            pair_ids
        ]
