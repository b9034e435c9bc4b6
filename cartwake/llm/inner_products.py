"""Exact top-k inner products between two blocks of vectors, as computed by each nearest-neighbour search task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartwake.llm.arrays import lengths_to_offsets

_PRODUCT_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 256


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncated or zero-padded to `dimension` (default: the longest vector)."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), dimension or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _first_n_per_group_mask(group_ids: np.ndarray, n: int) -> np.ndarray:
    """Return a mask selecting the first `n` entries of each group. `group_ids` must be sorted in ascending order."""
    return (
        np.arange(len(group_ids))
        - lengths_to_offsets(np.bincount(group_ids))[group_ids]
        < n
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, rows: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices sorted by id, dropping duplicate rows and keeping at most `max_copies` of each vector."""
    vector_codes = np.unique(
        np.ascontiguousarray(rows).view(f"V{rows[0].nbytes}").ravel(),
        return_inverse=True,
    )[1]
    order = np.unique(np.column_stack([vector_codes, ids]), axis=0, return_index=True)[
        1
    ]
    indices = order[_first_n_per_group_mask(vector_codes[order], max_copies)]
    return indices[np.argsort(ids[indices], kind="stable")]


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, row ids and scores for each query's top `k` rows that reach its minimum score.

    Ties go to the smaller id, and a row with the query's own id is excluded. Candidates are selected with a matrix
    product, whose rounding error depends on a row's position in the block. Their scores are therefore recomputed by
    summing in component order, so identical vectors tie exactly, even across tasks.
    """
    # Duplicate vectors tie, so only the first k can be returned. Keep one more in case one is the query itself.
    indices = _limit_duplicate_vectors(row_ids, rows, k + 1)
    row_ids, rows = row_ids[indices], rows[indices]
    tolerance = (
        4
        * rows.shape[1]
        * np.finfo(np.float64).eps
        * np.abs(rows).max()
        * np.abs(queries).sum(axis=1)
    )
    results = []
    batch_size = max(1, min(_QUERY_BATCH_SIZE, _PRODUCT_BATCH_SIZE // len(rows)))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        not_self = query_ids[batch, None] != row_ids
        approx = np.where(not_self, queries[batch] @ rows.T, -np.inf)
        kth = np.partition(approx, -k, axis=1)[:, -k] if len(rows) > k else -np.inf
        query_idx, row_idx = np.nonzero(
            not_self
            & ~(
                approx
                < (np.maximum(kth, min_scores[batch]) - tolerance[batch])[:, None]
            )
        )
        query_idx += start
        scores = np.cumsum(queries[query_idx] * rows[row_idx], axis=1)[:, -1]
        order = np.lexsort((row_idx, -scores, query_idx))
        top_k = order[_first_n_per_group_mask(query_idx[order], k)]
        results.append(
            (query_ids[query_idx[top_k]], row_ids[row_idx[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))
