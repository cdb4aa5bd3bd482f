"""Speculative BPE: tokenize by greedy longest match, verify, and fall back to standard merging for words that fail.

A token sequence is a word's encoding if and only if every token encodes to itself and every adjacent pair encodes to
that same pair. Both conditions can be checked for all tokens at once by undoing their merges in reverse order.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from textkin.llm.arrays import to_list_array, sizes_to_offsets, segment_sums

_NO_MERGE_RANK = np.iinfo(np.int64).max


def _pair_key(left, right):
    """Pack two ids, or two arrays of ids elementwise, into a single integer key."""
    return left << 32 | right


class MergeTable:
    """The ``model`` section of a ``tokenizers`` BPE file, as arrays. A merge's rank is its position in the file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        n_tokens = max(vocabulary.values()) + 1

        self._pairs = pd.Index(_pair_key(left_ids, right_ids))
        self._rank_of = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._results = merged_ids.tolist()
        self._left, self._right, self._rank = np.full((3, n_tokens), -1)
        self._left[merged_ids], self._right[merged_ids], self._rank[merged_ids] = (
            left_ids,
            right_ids,
            ranks,
        )
        if (self._rank[merged_ids] != ranks).any() or (
            np.maximum(self._rank[left_ids], self._rank[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, from tokens that earlier merges make"
            )

        alphabet = [
            token
            for token in vocabulary
            if len(token) == 1 and token + word_suffix in vocabulary
        ]
        self._inner, self._final = np.full((2, max(map(ord, alphabet)) + 1), -1)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + word_suffix],
            )
        self._build_trie(merges, self.compatible(left_ids, right_ids, before=ranks))

    def _build_trie(
        self, merges: list[tuple[int, int, int]], valid_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens that encode to themselves. Transition ``i`` in ``_steps`` leads to state ``i + 1``."""
        token_symbols = {
            token: [token]
            for token in {*self._inner.tolist(), *self._final.tolist()} - {-1}
        }
        for (left, right, merged), is_valid in zip(merges, valid_mask, strict=True):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        transitions, terminal_states = {}, []
        for symbols in token_symbols.values():
            state = 0
            for symbol in symbols:
                state = transitions.setdefault(
                    _pair_key(state, symbol), len(transitions) + 1
                )
            terminal_states.append(state)
        self._steps, self._token_at = pd.Index(list(transitions)), np.full(
            len(transitions) + 1, -1
        )
        self._token_at[terminal_states] = list(token_symbols)

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        symbols, offsets = self.symbols(words)
        tokens, token_offsets = self.propose(symbols, offsets)
        failed = np.flatnonzero(~self.verify(tokens, token_offsets))
        merged = [
            self.merge(symbols[offsets[i] : offsets[i + 1]].tolist()) for i in failed
        ]

        proposed = to_list_array(token_offsets, tokens.astype(np.int32))
        indices = np.arange(len(words))
        indices[failed] = len(words) + np.arange(len(failed))
        return pa.concat_arrays([proposed, pa.array(merged, proposed.type)]).take(
            indices
        )

    def symbols(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each character in the words, and the word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        return symbols, offsets

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match. Returns the tokens and their per-word offsets."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest = symbols.copy()
        token_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            states = (
                self._steps.get_indexer(_pair_key(states, symbols[starts + depth])) + 1
            )
            depth += 1
            matched = np.flatnonzero(self._token_at[states] >= 0)
            longest[starts[matched]], token_ends[starts[matched]] = (
                self._token_at[states[matched]],
                starts[matched] + depth,
            )
            is_active = (states > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            states = states[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = token_ends[starts][token_ends[starts] < word_ends[starts]]
        return longest[is_token_start], sizes_to_offsets(is_token_start)[offsets]

    def verify(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Check, for each word, whether all its adjacent token pairs are compatible."""
        is_invalid = np.ones(len(tokens), bool)
        is_invalid[offsets[:-1]] = False
        right_indices = np.flatnonzero(is_invalid)
        is_invalid[right_indices] = ~self.compatible(
            tokens[right_indices - 1],
            tokens[right_indices],
            np.full(len(right_indices), _NO_MERGE_RANK),
        )
        return segment_sums(is_invalid, offsets) == 0

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Check, for each pair, that no merge with a rank below ``before`` would cross the token boundary.

        Each iteration undoes the later of the two tokens' merges. The subtokens then adjacent at the boundary must not
        have a merge that would have been applied first. For equal ranks, the leftmost merge is applied first.
        """
        result = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            boundary_ranks = self._pairs.get_indexer(_pair_key(left, right))
            result[pair_indices[(boundary_ranks >= 0) & (boundary_ranks < before)]] = (
                False
            )
            is_active = result[pair_indices] & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            before = np.where(left_is_later, self._rank[left], self._rank[right] + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return result

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge one word's symbols in ascending rank order. A heap keeps this fast for words of any length."""
        size, get_rank = len(tokens), self._rank_of.get
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*map(get_rank, map(_pair_key, tokens, tokens[1:])), None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                self._results[rank],
                -1,
                None,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                right = next_pos[left]
                ranks[left] = rank = (
                    get_rank(tokens[left] << 32 | tokens[right])
                    if right < size
                    else None
                )
                if rank is not None:
                    heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
