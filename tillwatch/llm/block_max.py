"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel 2011)."""

from collections.abc import Sequence

import numpy as np

from tillwatch.llm.batches import ranges, run_starts

SparseVector = tuple[np.ndarray, np.ndarray]

# Round scores so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over sparse, non-negative vectors (terms, weights), partitioned into blocks.

    Each posting list stores its maximum weight per block. These give an upper bound on a query's
    dot product with any vector in the block, so most blocks are pruned without reading postings.
    A term lists only the blocks that contain it, so index size scales with the number of postings.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], terms: int, block_size: int = 32
    ):
        self._block_size = block_size
        self._blocks = -(-len(vectors) // block_size)
        term_ids = np.concatenate(
            [np.zeros(0, np.int64), *(vector[0] for vector in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(vector[1] for vector in vectors)])
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector[0]) for vector in vectors]
        )
        cell_keys = term_ids * self._blocks + vector_ids // block_size
        order = np.argsort(cell_keys, kind="stable")
        self._places = vector_ids[order] % block_size
        self._weights = weights[order]
        self._cells = cell_keys[order]
        cell_starts = np.flatnonzero(run_starts(self._cells))
        self._maxima = np.maximum.reduceat(self._weights, cell_starts)
        self._listed_blocks = vector_ids[order[cell_starts]] // block_size
        self._list_starts = np.searchsorted(
            term_ids[order[cell_starts]], np.arange(terms + 1)
        )

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top k vectors sharing a term with ``query``.

        Ties are broken by lowest index.
        """
        terms, weights = query
        lengths = self._list_starts[terms + 1] - self._list_starts[terms]
        entries = ranges(self._list_starts[terms], lengths)
        max_scores = np.repeat(weights, lengths) * self._maxima[entries]
        upper_bounds = np.bincount(self._listed_blocks[entries], max_scores)
        candidates = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        indices = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = k
        while len(candidates):
            batch_indices, batch_scores = self._score(query, candidates[:batch_size])
            indices = np.append(indices, batch_indices)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((indices, -scores))[:k]
            indices, scores = indices[top_k], scores[top_k]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            if len(indices) == k:
                candidates = candidates[
                    upper_bounds[candidates] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return indices, scores

    def _score(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms, weights = query
        cell_keys = (blocks[:, None] + terms * self._blocks).ravel()
        starts = self._cells.searchsorted(cell_keys)
        lengths = self._cells.searchsorted(cell_keys, "right") - starts
        postings = ranges(starts, lengths)
        block_idx, term_idx = np.divmod(
            np.repeat(np.arange(len(cell_keys)), lengths), len(terms)
        )
        slots = block_idx * self._block_size + self._places[postings]
        scores = np.bincount(slots, weights[term_idx] * self._weights[postings])
        hits = np.flatnonzero(scores)
        block_idx, offsets = np.divmod(hits, self._block_size)
        return blocks[block_idx] * self._block_size + offsets, scores[hits].round(
            _DECIMALS
        )
