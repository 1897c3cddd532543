"""Vectorized byte-pair encoding using speculation and verification.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent pair is compatible,
meaning it encodes to that same pair. Greedy longest-match therefore proposes candidate tokens, a pairwise check verifies
them, and only words that fail verification fall back to applying the merges.

Words are passed as a flat array of symbols (single-character token ids) and an array of word lengths.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from feedtally.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_boundaries,
)

# Longer words are merged individually with a heap, because vectorized merging takes one pass per merge.
LONG_WORD_THRESHOLD = 64

# Sentinel rank for pairs with no merge rule.
_NO_MERGE = np.iinfo(np.int64).max


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray, vocabulary_size: int) -> None:
        left_ids, right_ids, self.results = merges.T
        self.pairs = pd.Index(left_ids << 32 | right_ids)
        self.ranks = np.append(np.arange(len(merges)), _NO_MERGE)

        # Indexed by token id: the rank of the merge that produces it (-1 for a base symbol) and its two children.
        self.made_at, self.left, self.right = np.full((3, vocabulary_size), -1)
        (
            self.made_at[self.results],
            self.left[self.results],
            self.right[self.results],
        ) = (self.ranks[:-1], left_ids, right_ids)
        is_ordered = (
            np.maximum(self.made_at[left_ids], self.made_at[right_ids])
            < self.ranks[:-1]
        )
        if not is_ordered.all() or len(np.unique(self.results)) < len(merges):
            raise ValueError(
                "each token must come from one merge, which follows the merges of its parts"
            )
        self._build_trie(merges[self.compatible(left_ids, right_ids, self.ranks[:-1])])

    def _build_trie(self, reachable_merges: np.ndarray) -> None:
        """Build a trie of the tokens that encode to themselves. A base symbol's node id is its token id."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self.made_at < 0).tolist()
        }
        edges = {}
        node_tokens = list(range(len(self.made_at)))
        for left, right, token in reachable_merges.tolist():
            if left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = edges.setdefault(node << 32 | symbol, len(node_tokens))
                    if node == len(node_tokens):
                        node_tokens.append(-1)
                node_tokens[node] = token
        self.edges, self.token_at = pd.Index(list(edges), dtype=np.int64), np.array(
            node_tokens
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in word order and the token count of each word."""
        word_ids = lengths_to_parent_indices(lengths)
        proposed, token_word_ids = self.propose(symbols, word_ids, lengths)
        pair_starts = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(len(lengths), bool)
        failed[
            token_word_ids[
                pair_starts[
                    ~self.compatible(
                        proposed[pair_starts], proposed[pair_starts + 1], _NO_MERGE
                    )
                ]
            ]
        ] = True

        verified = ~failed[token_word_ids]
        failed_short = (failed & (lengths <= LONG_WORD_THRESHOLD))[word_ids]
        parts = [
            (proposed[verified], token_word_ids[verified]),
            *self._merge_side_by_side(symbols[failed_short], word_ids[failed_short]),
        ]
        offsets = lengths_to_offsets(lengths)
        for word_id in np.flatnonzero(failed & (lengths > LONG_WORD_THRESHOLD)):
            merged = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]]
            )
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, token_word_ids = map(np.concatenate, zip(*parts, strict=True))
        return tokens[np.argsort(token_word_ids, kind="stable")], np.bincount(
            token_word_ids, minlength=len(lengths)
        )

    def propose(
        self, symbols: np.ndarray, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and the word index of each."""
        offsets = lengths_to_offsets(lengths)
        word_ends = offsets[word_ids + 1]
        longest_matches = symbols.copy()
        match_ends = np.arange(len(symbols)) + 1
        starts, nodes, depth = match_ends - 1, symbols, 1
        while len(starts):
            in_word = starts + depth < word_ends[starts]
            starts = starts[in_word]
            edges = self.edges.get_indexer(
                nodes[in_word] << 32 | symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            nodes = edges[edges >= 0] + len(self.made_at)
            depth = depth + 1
            is_token = self.token_at[nodes] >= 0
            longest_matches[starts[is_token]], match_ends[starts[is_token]] = (
                self.token_at[nodes[is_token]],
                starts[is_token] + depth,
            )

        is_selected = np.zeros(len(symbols), bool)
        positions = offsets[:-1][lengths > 0]
        while len(positions):
            is_selected[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return longest_matches[is_selected], word_ids[is_selected]

    def compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the pairs whose tokens both form with no cross-boundary merge ranked below ``rank_limit``.

        The merges of both tokens are undone in reverse order. At each step, the subtokens at the boundary must not
        merge earlier than the merge just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        while len(pair_indices):
            crosses_boundary = self._rank(left_ids, right_ids) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self.made_at[left_ids], self.made_at[right_ids]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left_ids = left_ids[is_active]
            right_ids = right_ids[is_active]
            undo_left = self.made_at[left_ids] > self.made_at[right_ids]
            rank_limit = np.where(
                undo_left, self.made_at[left_ids], self.made_at[right_ids] + 1
            )
            left_ids = np.where(undo_left, self.right[left_ids], left_ids)
            right_ids = np.where(undo_left, right_ids, self.left[right_ids])
        return is_compatible

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self.ranks[self.pairs.get_indexer(left_ids << 32 | right_ids)]

    def _merge_side_by_side(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each word's lowest-ranked merge per vectorized pass, collecting words once they have no merges left."""
        finished = []
        ranks = np.full(len(tokens), _NO_MERGE)
        stale_indices = np.arange(len(tokens))
        while len(tokens):
            stale_indices = stale_indices[
                (stale_indices >= 0) & (stale_indices < len(tokens) - 1)
            ]
            stale_indices = stale_indices[
                word_ids[stale_indices] == word_ids[stale_indices + 1]
            ]
            ranks[stale_indices] = self._rank(
                tokens[stale_indices], tokens[stale_indices + 1]
            )

            offsets = find_run_boundaries(word_ids)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1]).repeat(
                np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((tokens[~is_active], word_ids[~is_active]))
            candidates = np.flatnonzero(is_active & (ranks == min_ranks))
            merge_indices = candidates[find_run_boundaries(word_ids[candidates])[:-1]]
            (
                tokens[merge_indices],
                ranks[merge_indices],
                is_active[merge_indices + 1],
            ) = (self.results[ranks[merge_indices]], _NO_MERGE, False)

            new_indices = np.cumsum(is_active)[merge_indices] - 1
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_indices = np.append(new_indices - 1, new_indices)
        return finished

    def _merge_by_heap(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word using a min-heap. A token stays at its first symbol's position; -1 marks vacated positions."""
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := tokens[pos] << 32 | tokens[next_pos[pos]]) in self.pairs
            ):
                heapq.heappush(
                    heap,
                    (self.pairs.get_loc(pair), pos, tokens[pos], tokens[next_pos[pos]]),
                )

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = int(self.results[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in tokens if token >= 0])
