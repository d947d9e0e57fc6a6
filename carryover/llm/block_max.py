"""Exact top-k inner-product search over sparse non-negative vectors using a block-max inverted index.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. All posting lists share the same
block boundaries, so the weighted sum of the query terms' block maxima is an upper bound on every score in a block.
"""

from __future__ import annotations

import numpy as np

from carryover.llm.arrays import lengths_to_offsets, concat_ranges


class BlockMaxIndex:
    """Block-max inverted index over a sparse matrix in coordinate format (``rows``, ``terms``, ``weights``)."""

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 128,
    ) -> None:
        self._block_size = block_size
        self._blocks = rows.max(initial=0) // block_size + 1
        term_blocks = terms * self._blocks + rows // block_size
        order = np.argsort(term_blocks, kind="stable")
        self._places = rows[order] % block_size
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(term_blocks, minlength=term_count * self._blocks)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.ravel(), term_blocks, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with positive scores, and their scores. Ties are broken by lowest row index."""
        # Inflate the bounds slightly so that rounding error cannot push one below an actual score.
        upper_bounds = weights @ self._maxima[terms] * (1 + 1e-12)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_scores = self._scores(terms, weights, blocks)
            indices = np.flatnonzero(
                batch_scores >= scores[-1] if len(rows) == k else batch_scores
            )
            rows = np.append(
                rows,
                blocks[indices // self._block_size] * self._block_size
                + indices % self._block_size,
            )
            scores = np.append(scores, batch_scores[indices])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the scores of all rows in ``blocks``, concatenated in the given block order."""
        term_blocks = (terms[:, None] * self._blocks + blocks).ravel()
        lengths = self._offsets[term_blocks + 1] - self._offsets[term_blocks]
        postings = concat_ranges(self._offsets[term_blocks], lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(term_blocks)), lengths), len(blocks)
        )
        indices = block_idx * self._block_size + self._places[postings]
        return np.bincount(
            indices,
            self._weights[postings] * weights[term_idx],
            len(blocks) * self._block_size,
        )
