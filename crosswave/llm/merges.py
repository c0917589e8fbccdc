"""Check which pieces of a byte-pair encoding (BPE) model can be adjacent in a tokenization.

A sequence of pieces is the greedy BPE tokenization of a text if and only if every adjacent pair is the tokenization
of its own concatenated text (Berglund and van der Merwe, 2023). This lets a single left-to-right pass identify the
model's canonical segmentation in the lattice.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

NO_MERGE = np.iinfo(np.int32).max
PAIR_CACHE_SIZE = 1_000_003


class MergeOrder:
    """The sequence of merges that builds each piece from its characters.

    Each step records the leftmost and rightmost symbols and the rank of the next merge. `ids` and `ranks` are keyed
    by the text of the regular pieces. All other IDs below `size` never merge.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, int], size: int):
        self._size = size + 1
        self._first_step = np.zeros(size, np.int64)
        self._is_reached = np.ones(size, bool)
        steps, merges = [(size, size, NO_MERGE)], {}
        for text, piece_id in ids.items():
            self._first_step[piece_id], symbols, rank = len(steps), list(text), None
            while rank != NO_MERGE:
                self._is_reached[piece_id] = len(symbols) == 1
                candidates = (
                    (ranks.get("".join(pair), NO_MERGE), pos)
                    for pos, pair in enumerate(pairwise(symbols))
                )
                rank, pos = min(candidates, default=(NO_MERGE, 0))
                steps.append(
                    (ids.get(symbols[0], size), ids.get(symbols[-1], size), rank)
                )
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            for left, right in (
                (text[:split], text[split:]) for split in range(1, len(text))
            ):
                if left in ids and right in ids:
                    merges[ids[left] * self._size + ids[right]] = ranks[text]
        self._leftmost, self._rightmost, self._next_rank = np.array(steps).T.copy()
        self._merges = pd.Index(list(merges))
        self._merge_ranks = np.array([*merges.values(), NO_MERGE])
        self._rank_of = merges

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is a canonical tokenization, given that its left piece is. Results are cached."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys % PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def pair_stays_apart(self, left: int, right: int) -> bool:
        """Scalar version of `stay_apart` that avoids array overhead."""
        is_reachable = self._is_reached.item(right)
        left = self._first_step.item(left)
        right = self._first_step.item(right)
        while True:
            boundary_rank = self._rank_of.get(
                self._rightmost.item(left) * self._size + self._leftmost.item(right),
                NO_MERGE,
            )
            left_rank = self._next_rank.item(left)
            right_rank = self._next_rank.item(right)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == NO_MERGE:
                return is_reachable
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(PAIR_CACHE_SIZE, -1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first on ties, and reject pairs that merge across the boundary."""
        is_canonical = self._is_reached[right]
        pair_idx = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_idx):
            boundary_keys = self._rightmost[left] * self._size + self._leftmost[right]
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_keys)]
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merges_across = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_canonical[pair_idx[merges_across]] = False
            is_active = ~merges_across & (np.minimum(left_rank, right_rank) < NO_MERGE)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_canonical
