"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from shiftbook.llm.arrays import offsets_to_row_indices, concat_ranges

# Scores that are equal when rounded to this many decimal places are treated as ties.
_DIGITS = 12


class BlockMaxIndex:
    """Inverted index of positive-weight vectors that stores each posting block's maximum weight.

    Vector i has the `terms` and `weights` in `bounds[i]:bounds[i + 1]`. Vectors are grouped into
    blocks by their highest-weighted term, which keeps the blocks' upper bounds tight.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        block_size: int = 64,
    ):
        vector_ids = offsets_to_row_indices(bounds)
        max_weight_idx = np.lexsort((weights, vector_ids))[
            bounds[1:][np.diff(bounds) > 0] - 1
        ]
        self._vectors = vector_ids[max_weight_idx][
            np.argsort(terms[max_weight_idx], kind="stable")
        ]
        slots = np.empty(len(bounds) - 1, np.int64)
        slots[self._vectors] = np.arange(len(self._vectors))

        order = np.lexsort((slots[vector_ids], terms))
        self._slots = slots[vector_ids][order]
        self._weights = weights[order]
        keys = terms[order].astype(np.int64) << 32 | self._slots // block_size
        keys, self._starts, self._sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._terms = keys >> 32
        self._blocks = keys & 0xFFFFFFFF
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and scores of the top-k vectors by dot product with a query, including ties.

        Vectors that share no term with the query, and the vector with ID `without`, are excluded.
        Blocks are scored by descending upper bound until none can reach the k-th best score.
        """
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, "right") - starts
        list_ids = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[list_ids]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[list_ids])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            ids, scores = self._score(
                list_ids[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, ids[ids != without])
            top_scores = np.append(top_scores, scores[ids != without])
            cutoff = np.partition(top_scores, -k)[-k] if len(top_scores) >= k else 0
            top_ids = top_ids[top_scores >= cutoff]
            top_scores = top_scores[top_scores >= cutoff]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            pending = pending[upper_bounds[pending] >= cutoff - 10**-_DIGITS]
        order = np.lexsort((top_ids, -top_scores))
        return top_ids[order], top_scores[order]

    def _score(
        self, list_ids: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        term_scores = (
            np.repeat(query_weights, self._sizes[list_ids]) * self._weights[postings]
        )
        scores = np.bincount(self._slots[postings], term_scores)
        slots = np.flatnonzero(scores > 0)
        return self._vectors[slots], scores[slots].round(_DIGITS)
