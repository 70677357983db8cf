"""Exact top-k dot product search over an inverted index with block-max pruning.

Indexed vectors are split into blocks, and each term's posting list stores its maximum weight per
block. This gives an upper bound on the score of any vector in the block. A query visits blocks in
descending order of upper bound and stops once no remaining block can change its top k (Mallia,
Suel and Tonellotto: Faster learned sparse retrieval with block-max pruning, 2024).
"""

from typing import NamedTuple

import numpy as np

from cardwatch.llm.arrays import SparseRows, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 32

_QUERY_BATCH_SIZE = 128
_BLOCKS_PER_VISIT = 4
# Tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


class Neighbours(NamedTuple):
    """The top-k ``rows`` and their ``similarities`` for each query, by descending similarity.

    If fewer than k vectors share a term with the query, it is padded with row -1 and similarity 0.
    """

    rows: np.ndarray
    similarities: np.ndarray
    blocks_visited: int


class BlockMaxIndex:
    """An inverted index of vectors with positive weights and term ids in ``[0, num_terms)``."""

    def __init__(self, vectors: SparseRows, num_terms: int):
        # Cluster vectors by their highest-weighted term to keep the block upper bounds tight.
        by_weight = np.lexsort((-vectors.values, vectors.rows))
        nonempty_rows, row_starts = np.unique(
            vectors.rows[by_weight], return_index=True
        )
        top_entries = by_weight[row_starts]
        order = nonempty_rows[
            np.lexsort((-vectors.values[top_entries], vectors.columns[top_entries]))
        ]
        sorted_vectors = vectors.take(order)

        self.blocks = -(-len(order) // BLOCK_SIZE)
        padded_rows = np.pad(order, (0, -len(order) % BLOCK_SIZE), constant_values=-1)
        self._rows = padded_rows.reshape(self.blocks, BLOCK_SIZE)
        term_block_ids = (
            sorted_vectors.columns * self.blocks + sorted_vectors.rows // BLOCK_SIZE
        )
        postings = np.argsort(term_block_ids, kind="stable")
        self._places = (sorted_vectors.rows[postings] % BLOCK_SIZE).astype(np.uint8)
        self._weights = sorted_vectors.values[postings]
        self._run_bounds = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=num_terms * self.blocks)
        )
        self._maxima = np.zeros((num_terms, self.blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, sorted_vectors.values)

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Return the top ``k`` vectors per query by dot product, breaking ties by lowest row."""
        rows = np.full((queries.height, k), -1)
        similarities = np.zeros((queries.height, k))
        query_ids = np.unique(queries.rows)
        blocks_visited = 0
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = query_ids[start : start + _QUERY_BATCH_SIZE]
            rows[batch], similarities[batch], num_blocks = self._search_together(
                queries.take(batch), k
            )
            blocks_visited += num_blocks
        return Neighbours(rows, similarities, blocks_visited)

    def _search_together(self, queries: SparseRows, k: int) -> Neighbours:
        dense_queries = np.zeros((queries.height, len(self._maxima)))
        dense_queries[queries.rows, queries.columns] = queries.values
        upper_bounds = dense_queries @ self._maxima
        block_order = np.argsort(-upper_bounds, axis=1)
        top_rows = np.full((queries.height, k), -1)
        top_scores = np.zeros((queries.height, k))
        active = np.arange(queries.height)
        blocks_visited = 0
        for start in range(0, self.blocks, _BLOCKS_PER_VISIT):
            upper_bound = upper_bounds[active, block_order[active, start]]
            active = active[
                (upper_bound > 0)
                & (upper_bound + _ROUNDING_TOLERANCE >= top_scores[active, -1])
            ]
            if not len(active):
                break
            blocks = block_order[active, start : start + _BLOCKS_PER_VISIT]
            scores = self._score(
                queries.take(np.repeat(active, blocks.shape[1])), blocks.ravel()
            )
            candidates = np.hstack(
                [top_rows[active], self._rows[blocks].reshape(len(active), -1)]
            )
            scores = np.hstack([top_scores[active], scores.reshape(len(active), -1)])
            top_indices = np.lexsort((candidates, -scores))[:, :k]
            top_rows[active] = np.take_along_axis(candidates, top_indices, axis=1)
            top_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
            blocks_visited += blocks.size
        return Neighbours(top_rows, top_scores, blocks_visited)

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every vector in its corresponding block."""
        term_block_ids = queries.columns * self.blocks + blocks[queries.rows]
        starts = self._run_bounds[term_block_ids]
        lengths = self._run_bounds[term_block_ids + 1] - starts
        postings = concat_ranges(starts, lengths)
        score_indices = (
            np.repeat(queries.rows * BLOCK_SIZE, lengths) + self._places[postings]
        )
        products = np.repeat(queries.values, lengths) * self._weights[postings]
        return np.bincount(score_indices, products, queries.height * BLOCK_SIZE)
