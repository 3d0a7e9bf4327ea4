"""Byte-pair encoding (BPE) merges of adjacent symbols, highest score first and leftmost on ties.

Long sequences use a heap of candidate pairs. Short sequences, by far the most common, are merged
in a vectorised batch: each is one row of a matrix, and each step merges every row's best pair.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from textscreen.llm.ragged import lengths_to_offsets, concat_ranges

MAX_MATRIX_WIDTH = 48
NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    """Lookup from symbol pair to merged piece and merge rank. Equal scores share a rank."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        rules = [
            (ids[piece[:split]] << 32 | ids[piece[split:]], ids[piece], score)
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        self._pairs = pd.Index([pair for pair, _, _ in rules], dtype=np.int64)
        self._results = np.array([merged_id for _, merged_id, _ in rules], np.int32)
        ranks = np.unique([-score for _, _, score in rules], return_inverse=True)[1]
        # A pair with no rule gets index -1, which selects the trailing NO_MERGE_RANK sentinel.
        self._turns = np.append(ranks, NO_MERGE_RANK).astype(np.int32)
        self._by_pair: dict[int, tuple[int, int]] = {}

    def merge_all(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence until no rule applies, and return the new offsets and symbols."""
        symbols = symbols.copy()
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        final_lengths = lengths.copy()
        for row in np.flatnonzero(lengths > MAX_MATRIX_WIDTH):
            merged = self.merge_one(symbols[starts[row] : offsets[row + 1]].tolist())
            symbols[starts[row] : starts[row] + len(merged)] = merged
            final_lengths[row] = len(merged)

        # Each merge shortens a row by one, so the row joins the batch for the next smaller width.
        rows = np.zeros(0, np.int64)
        matrix, ranks = np.zeros((2, 0, MAX_MATRIX_WIDTH), np.int32)
        for width in range(MAX_MATRIX_WIDTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = symbols[starts[new_rows, None] + np.arange(width)]
            new_ranks = np.full_like(new_symbols, NO_MERGE_RANK)
            new_ranks[:, :-1] = self._turns[
                self._find(new_symbols[:, :-1], new_symbols[:, 1:])
            ]
            rows = np.append(rows, new_rows)
            matrix = np.vstack([matrix, new_symbols])
            ranks = np.vstack([ranks, new_ranks])
            best_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), best_positions] == NO_MERGE_RANK
            symbols[starts[rows[done], None] + np.arange(width)] = matrix[done]
            final_lengths[rows[done]] = width
            rows = rows[~done]
            matrix, ranks = self._merge_at(
                matrix[~done], ranks[~done], best_positions[~done]
            )
        return (
            lengths_to_offsets(final_lengths),
            symbols[concat_ranges(starts, final_lengths)],
        )

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single sequence of any length in O(n log n) time."""
        if not self._by_pair:
            ranked_merges = zip(self._turns.tolist(), self._results.tolist())
            self._by_pair = dict(zip(self._pairs.tolist(), ranked_merges))
        # -1 matches no rule. It marks deleted symbols and acts as the sentinel for both ends.
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if rule := self._by_pair.get(pair):
                heapq.heappush(heap, (rule[0], left, pair, rule[1]))

        for position in range(len(symbols) - 2):
            push_candidate(position, position + 1)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merged_id, -1
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol >= 0]

    def _merge_at(
        self, matrix: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row and update the ranks of the two new adjacent pairs."""
        rows = np.arange(len(matrix))
        width = matrix.shape[1] - 1
        rule_indices = self._find(matrix[rows, positions], matrix[rows, positions + 1])
        keep_mask = np.arange(width + 1) != positions[:, None]
        matrix, ranks = (
            array[keep_mask].reshape(len(rows), width) for array in (matrix, ranks)
        )
        matrix[rows, positions] = self._results[rule_indices]
        for pair_starts in (positions - 1, positions):
            in_bounds = (pair_starts >= 0) & (pair_starts < width - 1)
            row = rows[in_bounds]
            left = pair_starts[in_bounds]
            ranks[row, left] = self._turns[
                self._find(matrix[row, left], matrix[row, left + 1])
            ]
        return matrix, ranks

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(pairs.reshape(-1)).reshape(pairs.shape)
