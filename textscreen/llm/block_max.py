"""Exact nearest-neighbour search over sparse rows using a block-max inverted index.

Rows are split into blocks, and each posting list stores its maximum weight per block (Ding and
Suel, 2011). These maxima give an upper bound on every score in a block. Blocks are scored in
descending order of bound until no remaining block can match the current k-th best score.
"""

from typing import NamedTuple

import numpy as np

from textscreen.llm.ragged import parent_indices, concat_ranges, run_starts

BLOCK_ROWS = 32
INITIAL_BLOCKS = 8


class SparseRows(NamedTuple):
    """Sparse rows in CSR format, each with distinct terms and positive weights."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[entries], self.weights[entries]


class TopKResult(NamedTuple):
    """The top rows and their scores in descending score order, and the number of blocks scored."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_opened: int


class BlockMaxIndex:
    """Posting lists grouped into (term, block) runs. Keep similar rows adjacent to aid pruning."""

    def __init__(self, rows: SparseRows, n_terms: int):
        order = np.argsort(rows.terms, kind="stable")
        self._rows = parent_indices(rows.offsets)[order]
        self._weights = rows.weights[order]
        terms = rows.terms[order]
        blocks = self._rows // BLOCK_ROWS
        self._run_start = run_starts(terms, blocks)
        self._run_length = np.diff(self._run_start, append=len(terms))
        self._run_block = blocks[self._run_start]
        self._run_max = np.maximum.reduceat(self._weights, self._run_start)
        self._term_runs = np.searchsorted(
            terms[self._run_start], np.arange(n_terms + 1)
        )

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> TopKResult:
        """Return the top ``k`` rows by positive inner product, breaking ties by lowest index."""
        n_runs = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._run_block[runs]
        # Bounds and scores sum terms in the same order, so rounding cannot make a bound too low.
        upper_bounds = np.bincount(blocks, query_weights * self._run_max[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_scored = 0
        while len(pending):
            block_batch, pending = np.split(pending, [INITIAL_BLOCKS + 2 * n_scored])
            new_rows, new_scores = self._score(
                block_batch, runs, query_weights, len(upper_bounds)
            )
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(block_batch)
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return TopKResult(rows, scores, n_scored)

    def _score(
        self,
        block_batch: np.ndarray,
        runs: np.ndarray,
        query_weights: np.ndarray,
        n_blocks: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``block_batch`` that contain a query term, and their exact scores."""
        block_slots = np.full(n_blocks, -1)
        block_slots[block_batch] = np.arange(len(block_batch))
        in_batch = block_slots[self._run_block[runs]] >= 0
        lengths = self._run_length[runs[in_batch]]
        postings = concat_ranges(self._run_start[runs[in_batch]], lengths)
        blocks, row_offsets = np.divmod(self._rows[postings], BLOCK_ROWS)
        products = np.repeat(query_weights[in_batch], lengths) * self._weights[postings]
        scores = np.bincount(block_slots[blocks] * BLOCK_ROWS + row_offsets, products)
        hits = np.flatnonzero(scores)
        return (
            block_batch[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS,
            scores[hits],
        )
