"""An automaton that constrains shortest-path segmentation to match byte-pair encoding (BPE).

BPE scores are merge priorities, so their sum does not determine the segmentation. However, a sequence of pieces is
the BPE output if and only if every adjacent pair, when encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). This is a regular constraint: the state is the previous piece, and an arc has
weight 0 if the pair is valid and infinity otherwise. There are around a billion arcs, so they are expanded lazily.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd

_CACHE_SLOTS = 1_048_573


class MergeFilter:
    """BPE pair filter built from piece texts, ids and costs. Lower costs merge first; ties merge left to right."""

    def __init__(self, ids: dict[str, int], costs: np.ndarray):
        self.reachable: set[str] = set()
        self._size = len(costs)
        self._first_stage = np.zeros(self._size, np.int32)
        piece_costs = {piece: float(costs[piece_id]) for piece, piece_id in ids.items()}
        # Stage 0 is reserved for ids that never merge, such as the unknown-character id.
        stages = [(self._size, self._size, math.inf)]
        for piece, piece_id in ids.items():
            history = _merge_history(piece, piece_costs)
            if history[-1][0] == piece:
                self.reachable.add(piece)
                self._first_stage[piece_id] = len(stages)
                stages += [
                    (ids[left], ids[right], cost) for left, right, cost in history
                ]
        left, right, next_cost = zip(*stages)
        self._left = np.array(left, np.int32)
        self._right = np.array(right, np.int32)
        self._next_cost = np.array(next_cost, np.float32)
        merge_costs = {
            self._pair(ids[piece[:split]], ids[piece[split:]]): cost
            for piece, cost in piece_costs.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._joins = pd.Index(list(merge_costs), dtype=np.int64)
        self._join_cost = np.array([*merge_costs.values(), math.inf], np.float32)
        self._cache: tuple[np.ndarray, np.ndarray] | None = None

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return the arc weight for each state in `prev_ids` and the corresponding piece in `next_ids`."""
        if self._cache is None:
            self._cache = np.full(_CACHE_SLOTS, -1), np.zeros(_CACHE_SLOTS, np.float32)
        cached_pairs, cached_weights = self._cache
        pairs = self._pair(prev_ids.astype(np.int64), next_ids)
        slots = pairs % _CACHE_SLOTS
        weights = cached_weights[slots]
        is_miss = cached_pairs[slots] != pairs
        if is_miss.any():
            codes, uncached_pairs = pd.factorize(pairs[is_miss])
            weights[is_miss] = self._expand(*np.divmod(uncached_pairs, self._size + 1))[
                codes
            ]
            cached_pairs[slots[is_miss]], cached_weights[slots[is_miss]] = (
                pairs[is_miss],
                weights[is_miss],
            )
        return weights

    def _pair(self, left, right):
        return left * (self._size + 1) + right

    def _expand(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order. Reject a pair if a merge across its boundary comes first."""
        weights = np.zeros(len(prev_ids), np.float32)
        pair_idx = np.arange(len(prev_ids))
        left_stage = self._first_stage[prev_ids]
        right_stage = self._first_stage[next_ids]
        while len(pair_idx):
            boundary_pair = self._pair(
                self._right[left_stage].astype(np.int64), self._left[right_stage]
            )
            boundary_cost = self._join_cost[self._joins.get_indexer(boundary_pair)]
            left_cost = self._next_cost[left_stage]
            right_cost = self._next_cost[right_stage]
            is_invalid = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            weights[pair_idx[is_invalid]] = math.inf
            active = ~is_invalid & np.isfinite(np.minimum(left_cost, right_cost))
            pair_idx = pair_idx[active]
            left_stage = (left_stage + (left_cost <= right_cost))[active]
            right_stage = (right_stage + (left_cost > right_cost))[active]
        return weights


def _merge_history(
    piece: str, piece_costs: dict[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge cost) for each stage of merging a piece's characters."""
    symbols, history = list(piece), []
    while True:
        merges = [
            (piece_costs.get(a + b, math.inf), idx)
            for idx, (a, b) in enumerate(pairwise(symbols))
        ]
        cost, idx = min(merges, default=(math.inf, 0))
        history.append((symbols[0], symbols[-1], cost))
        if cost == math.inf:
            return history
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
