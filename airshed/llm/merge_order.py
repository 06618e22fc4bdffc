"""Adjacency checks for the pieces of a SentencePiece BPE model.

BPE repeatedly merges the adjacent pair with the highest score, leftmost first. A sequence of pieces
is a valid BPE encoding if and only if every adjacent pair, encoded on its own, yields that same
pair. So of all pieces that end at a position, only one is compatible with the piece that ends where
it starts. This reduces BPE to finding a path through the same lattice as a unigram model.
"""

from collections.abc import Mapping

import numpy as np

from airshed.llm import ragged

_MEMO_BITS = 21


class MergeOrder:
    """The merge steps that build each piece from its characters, stored for pairwise replay."""

    def __init__(self, piece_ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in piece_ids.items()
        }
        pair_scores = {
            piece_ids[piece[:split]] * self._size + piece_ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self._pairs = np.array([*sorted(pair_scores), self._size**2], np.int64)
        self._pair_scores = np.array(
            [pair_scores.get(pair, -np.inf) for pair in self._pairs.tolist()]
        )

        # Each step records the first and last part before a merge, and that merge's score.
        steps = [[(piece_id, piece_id, -np.inf)] for piece_id in range(self._size)]
        self.is_reachable = np.zeros(self._size, bool)
        for piece, piece_id in piece_ids.items():
            parts, steps[piece_id] = list(piece), []
            while True:
                merge_scores = [
                    piece_scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
                ]
                best_score = max(merge_scores, default=-np.inf)
                steps[piece_id].append(
                    (piece_ids[parts[0]], piece_ids[parts[-1]], best_score)
                )
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self.is_reachable[piece_id] = len(parts) == 1
        self._first_step = ragged.lengths_to_offsets(
            [len(piece_steps) for piece_steps in steps]
        )
        flat_steps = [step for piece_steps in steps for step in piece_steps]
        self._head, self._tail, self._next_score = map(np.array, zip(*flat_steps))
        self._memo = None

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unchanged. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1, np.int64)
        pairs = left * self._size + right
        slots = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            64 - _MEMO_BITS
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = pairs[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order and check that no cross-boundary merge comes first."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(active):
            pairs = self._tail[left] * self._size + self._head[right]
            indices = np.searchsorted(self._pairs, pairs)
            cross_score = np.where(
                self._pairs[indices] == pairs, self._pair_scores[indices], -np.inf
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[active[merges_across]] = False
            still_active = ~merges_across & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return is_separate
