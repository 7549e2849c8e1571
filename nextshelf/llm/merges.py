"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if every adjacent pair is compatible: encoding the pair's text
alone would give the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap
greedy longest-match tokenization can therefore be verified, and only words that fail need full BPE merging.

Words are flattened into two parallel arrays: `symbols` holds the symbol IDs, and `word_ids` the non-decreasing
index of the word that each symbol belongs to.
"""

import heapq

import numpy as np
import pandas as pd

from nextshelf.llm.batches import run_starts, iter_run_bounds

# Sentinel rank for a pair with no merge rule.
NO_MERGE_RANK = 2**31

# Lockstep merging takes one pass per symbol, so longer words are merged individually using a heap.
MAX_LOCKSTEP_SYMBOLS = 64


class MergeTable:
    """BPE merge rules for a vocabulary of `size` IDs, given in rank order as `{(left, right): merged}`."""

    def __init__(self, merges: dict[tuple[int, int], int], size: int):
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        self.size = size
        self.pairs = pd.Index(left * size + right)
        self.merged = np.array(list(merges.values()), np.int64)

        ranks = np.sort(np.unique(self.merged, return_index=True)[1])
        tokens = self.merged[ranks]
        self.born = np.full(size, -1)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.born[tokens], self.left[tokens], self.right[tokens] = (
            ranks,
            left[ranks],
            right[ranks],
        )
        self._build_trie(tokens[self.compatible(left[ranks], right[ranks], ranks)])

    def _build_trie(self, tokens: np.ndarray) -> None:
        """Build a trie of the tokens whose text encodes to the token itself; no others can appear in an encoding.

        A single symbol's node ID is its symbol ID, and edge `e` leads to node `size + e`.
        """
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self.born < 0).tolist()
        }
        edges, edge_tokens = {}, {}
        for token, left, right in zip(
            tokens.tolist(), self.left[tokens].tolist(), self.right[tokens].tolist()
        ):
            if left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = self.size + edges.setdefault(
                        node * self.size + symbol, len(edges)
                    )
                edge_tokens[node - self.size] = token
        self.edges = pd.Index(list(edges), np.int64)
        self.edge_token = np.full(len(edges), -1)
        self.edge_token[list(edge_tokens)] = list(edge_tokens.values())

    def encode(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words, returning the token IDs and the word index of each token."""
        tokens, token_word_ids = self.propose(symbols, word_ids)
        boundaries = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(word_ids.max(initial=0) + 1, bool)
        failed[
            token_word_ids[
                boundaries[~self.compatible(tokens[boundaries], tokens[boundaries + 1])]
            ]
        ] = True
        is_long = np.bincount(word_ids, minlength=1) > MAX_LOCKSTEP_SYMBOLS

        valid_mask = ~failed[token_word_ids]
        short_mask = (failed & ~is_long)[word_ids]
        long_mask = (failed & is_long)[word_ids]
        parts = [
            (tokens[valid_mask], token_word_ids[valid_mask]),
            *self._merge_in_lockstep(symbols[short_mask], word_ids[short_mask]),
        ]
        symbols = symbols[long_mask]
        word_ids = word_ids[long_mask]
        for start, stop in iter_run_bounds(word_ids):
            merged = self._merge_with_heap(symbols[start:stop].tolist())
            parts.append((merged, np.full(len(merged), word_ids[start])))
        tokens, token_word_ids = map(np.concatenate, zip(*parts))
        sort_idx = np.argsort(token_word_ids, kind="stable")
        return tokens[sort_idx], token_word_ids[sort_idx]

    def propose(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match from left to right."""
        word_end = np.cumsum(np.bincount(word_ids))[word_ids]
        pos, node = np.arange(len(symbols)), symbols
        longest_match = symbols.copy()
        match_end = pos + 1
        cursor = pos + 1
        while pos.size:
            active = np.flatnonzero(cursor < word_end[pos])
            edge = self.edges.get_indexer(
                node[active] * self.size + symbols[cursor[active]]
            )
            active, edge = active[edge >= 0], edge[edge >= 0]
            pos = pos[active]
            node = self.size + edge
            cursor = cursor[active] + 1
            token = self.edge_token[edge]
            matched = np.flatnonzero(token >= 0)
            longest_match[pos[matched]], match_end[pos[matched]] = (
                token[matched],
                cursor[matched],
            )

        is_token_start = np.zeros(len(symbols), bool)
        pos = run_starts(word_ids)
        while pos.size:
            is_token_start[pos] = True
            pos = match_end[pos][match_end[pos] < word_end[pos]]
        return longest_match[is_token_start], word_ids[is_token_start]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with a rank below `rank_limit` would cross the token boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the sub-tokens on either
        side of the boundary must not have an earlier merge with each other. On equal ranks, the leftmost goes first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while pair_idx.size:
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(self.born[left], self.born[right]) >= 0)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            undo_left = self.born[left] > self.born[right]
            rank_limit = np.where(undo_left, self.born[left], self.born[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self.pairs.get_indexer(left * self.size + right)
        return np.where(rank < 0, NO_MERGE_RANK, rank)

    def _merge_in_lockstep(self, symbols: np.ndarray, word_ids: np.ndarray):
        """Repeatedly merge the leftmost lowest-rank pair in every word, yielding words as they finish."""
        rank = np.empty(len(symbols), np.int64)
        changed = np.arange(len(symbols))
        while symbols.size:
            rank[changed] = NO_MERGE_RANK
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])

            starts = run_starts(word_ids)
            pos = np.minimum.reduceat(rank << 30 | np.arange(len(rank)), starts) & (
                2**30 - 1
            )
            finished = np.repeat(
                rank[pos] == NO_MERGE_RANK, np.diff(starts, append=len(word_ids))
            )
            yield symbols[finished], word_ids[finished]

            pos = pos[rank[pos] < NO_MERGE_RANK]
            symbols[pos], rank[pos], finished[pos + 1] = (
                self.merged[rank[pos]],
                -1,
                True,
            )
            active = np.flatnonzero(~finished)
            symbols = symbols[active]
            word_ids = word_ids[active]
            rank = rank[active]
            pos = np.flatnonzero(rank < 0)
            changed = np.concatenate([pos, pos - 1])

    def _merge_with_heap(self, symbols: list[int]) -> np.ndarray:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                left, right = symbols[pos], symbols[next_pos[pos]]
                if left * self.size + right in self.pairs:
                    heapq.heappush(
                        heap,
                        (
                            self.pairs.get_loc(left * self.size + right),
                            pos,
                            left,
                            right,
                        ),
                    )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if symbols[pos] == left and symbols[next_pos[pos]] == right:
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([symbol for symbol in symbols if symbol is not None])
