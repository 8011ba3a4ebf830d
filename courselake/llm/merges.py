"""Vectorised byte-pair encoding (BPE) using speculation and verification.

Greedy longest match proposes a word's tokens. They equal the BPE result if and only if every pair
of adjacent tokens is compatible, meaning that encoding their concatenated text returns the same pair
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Only words with an incompatible
pair fall back to sequential merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from courselake.llm.arrays import to_list_array, lengths_to_offsets, parent_indices

_NO_MERGE_RANK = np.iinfo(np.int32).max


class _PairTable:
    """A vectorised lookup table keyed by pairs of non-negative integers."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [first << 32 | second for first, second in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), default], np.int64)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(first << 32 | second)]


class MergeTable:
    """BPE merge rules ``(left, right, merged)``, in rank order, for a vocabulary of ``size`` ids.

    Each token must be produced by at most one merge, which must precede every merge that uses the
    token. BPE training guarantees this.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        lefts, rights, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._rank, self._left, self._right = np.full((3, size), -1)
        self._rank[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merges)),
            lefts,
            rights,
        )
        inputs_defined = np.maximum(self._rank[lefts], self._rank[rights]) < np.arange(
            len(merges)
        )
        if len(np.unique(merged)) < len(merges) or not inputs_defined.all():
            raise ValueError(
                "Each token must be made by one merge, before any merge that uses it"
            )
        self._merged = merged.tolist()
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._rank_of = _PairTable(self._ranks, _NO_MERGE_RANK)
        self._build_trie(
            merges, self._compatible(lefts, rights, np.arange(len(merges)))
        )

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a trie of the tokens whose text encodes back to that token. A base symbol's node is its id."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        nodes = {symbol: symbol for symbol in token_symbols}
        tokens = list(range(len(self._rank)))
        children = {}
        for (left, right, token), is_reachable in zip(merges, reachable.tolist()):
            if is_reachable and left in token_symbols and right in token_symbols:
                node = nodes[left]
                for symbol in token_symbols[right]:
                    if (
                        node := children.setdefault((node, symbol), len(tokens))
                    ) == len(tokens):
                        tokens.append(-1)
                token_symbols[token], nodes[token], tokens[node] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                    token,
                )
        self._child, self._token_at = _PairTable(children, -1), np.array(tokens)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode each word, given as a non-empty sequence of base symbols, into token ids."""
        symbols = symbols.astype(np.int64)
        greedy_tokens, greedy_offsets = self.speculate(symbols, offsets)
        failed = np.flatnonzero(~self.verify(greedy_tokens, greedy_offsets))
        exact = [
            self.merge(symbols[offsets[word] : offsets[word + 1]].tolist())
            for word in failed.tolist()
        ]
        result_indices = np.arange(len(offsets) - 1)
        result_indices[failed] = len(result_indices) + np.arange(len(failed))
        greedy = to_list_array(greedy_tokens.astype(np.int32), greedy_offsets)
        return pa.concat_arrays([greedy, pa.array(exact, greedy.type)]).take(
            result_indices
        )

    def speculate(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest token at every position, then tokenise each word greedily from left to right."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts, nodes = np.arange(len(symbols)), symbols
        longest = symbols.copy()
        ends = starts + 1
        depth = 1
        while len(starts):
            nodes = self._child(nodes, symbols.take(starts + depth, mode="clip"))
            is_active = (nodes >= 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            matched = starts[is_token]
            longest[matched], ends[matched] = (
                self._token_at[nodes[is_token]],
                matched + depth,
            )
        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = ends[starts][ends[starts] < word_ends[starts]]
        return longest[is_token_start], lengths_to_offsets(is_token_start)[offsets]

    def verify(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose adjacent tokens are all compatible."""
        word_ids = parent_indices(offsets)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        compatible = self._compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return (
            np.bincount(word_ids[pairs[~compatible]], minlength=len(offsets) - 1) == 0
        )

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` would cross its boundary.

        Merges at the boundary are undone, latest first. At each step, the two adjacent subtokens would
        have merged if their rank is lower than that of the merge just undone; leftmost wins ties.
        """
        compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._rank_of(left, right) < rank_limit
            compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            active_pairs = active_pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return compatible

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply exact BPE to one word in O(n log n), merging the lowest rank first and the leftmost on ties."""
        get_rank, end = self._ranks.get, len(tokens)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        # The trailing sentinel also precedes the first token (index -1). The same value marks deleted tokens.
        tokens = [*tokens, -1]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = self._merged[rank], -1
                next_pos[pos] = next_pos[right]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    if (
                        rank := get_rank(
                            (
                                tokens[left],
                                tokens[pos if left != pos else next_pos[pos]],
                            )
                        )
                    ) is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
