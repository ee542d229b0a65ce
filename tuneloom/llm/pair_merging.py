"""Batched byte-pair encoding (BPE) of pre-tokens, using vectorized, rank-ordered merges over ragged arrays."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from tuneloom.llm import ragged

TOMBSTONE = -1
# Each vectorized step scans the whole pre-token, so longer ones, such as separator lines and blobs, use a heap.
MAX_VECTORIZED_LENGTH = 256

_NO_MERGE = 1 << 30


class MergeTable:
    """A vocabulary's BPE merge rules, built from ``(left, right, merged, rank)`` rows of symbol ids and ranks."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]) -> None:
        left, right, merged, ranks = np.array(list(merges), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Append sentinels, since looking up an unknown pair returns index -1.
        self._merged = np.append(merged, TOMBSTONE)
        self._ranks = np.append(ranks, _NO_MERGE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge the lowest-ranked pair in each non-empty sequence, leftmost on ties, until no rule applies.

        The result is aligned with ``symbols``: each token is stored at its start position, with ``TOMBSTONE`` elsewhere.
        """
        tokens = symbols.astype(np.int64)
        offsets = ragged.lengths_to_offsets(lengths)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        self._merge_in_step(
            tokens, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            sequence = tokens[offsets[i] : offsets[i + 1]]
            sequence[:] = self._merge_by_heap(sequence.tolist())
        return tokens

    def _merge_in_step(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply each sequence's best merge in place at every step, dropping finished sequences from ``positions``."""
        while len(lengths):
            symbols = tokens[positions]
            offsets = ragged.lengths_to_offsets(lengths)
            rule_indices = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            rule_indices[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[rule_indices] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            left_indices = best_merges[has_merge] & 0xFFFFFFFF

            tokens[positions[left_indices]], tokens[positions[left_indices + 1]] = (
                self._merged[rule_indices[left_indices]],
                TOMBSTONE,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[left_indices + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence in O(n log n) using a heap, in the same order as ``_merge_in_step``."""
        count = len(symbols)
        symbols = [*symbols, TOMBSTONE]
        prev_index = list(range(-1, count))
        next_index = list(range(1, count + 2))
        heap = []

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_index[left]]

        def push_candidate(left: int) -> None:
            if left >= 0 and get_pair_key(left) in self._pairs:
                rule_index = self._pairs.get_loc(get_pair_key(left))
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[rule_index]),
                        left,
                        get_pair_key(left),
                        int(self._merged[rule_index]),
                    ),
                )

        for position in range(count):
            push_candidate(position)
        while heap:
            _, left, pair_key, merged = heapq.heappop(heap)
            if get_pair_key(left) == pair_key:
                right = next_index[left]
                symbols[left], symbols[right] = merged, TOMBSTONE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols[:count]
