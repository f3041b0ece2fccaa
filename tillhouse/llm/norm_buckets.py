"""Exact top-k inner product search within one tile, using norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

Buckets are scanned in descending order of norm. A query's current k-th best score, divided by its norm and the bucket's
largest norm, is the minimum cosine similarity that a vector in the bucket needs: the *local threshold*. Above 1, the
bucket is skipped. If the threshold is high, few directions qualify, so candidates are pruned on individual coordinates.
If it is low, pruning by norm is more effective. The remaining candidates are scored exactly in integer arithmetic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BUCKET_ROWS = range(32, 1025)
_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 3
_HIGH_COSINE = 0.8
# Every bound is relaxed by this tolerance, which far exceeds any floating-point rounding error.
_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return np.clip(self.values / np.maximum(self.lengths, 1)[:, None], -1, 1)


def build_vectors(ids: np.ndarray, values: np.ndarray) -> Vectors:
    return Vectors(ids, values, np.linalg.norm(values.astype(float), axis=1))


def _bucket_by_norm(candidates: Vectors) -> Iterator[Vectors]:
    remaining = candidates.take(np.argsort(-candidates.lengths))
    while len(remaining.ids):
        n_similar = np.count_nonzero(
            remaining.lengths[: _BUCKET_ROWS[-1]]
            >= _LENGTH_RATIO * remaining.lengths[0]
        )
        size = max(n_similar, _BUCKET_ROWS[0])
        yield remaining.take(slice(size))
        remaining = remaining.take(slice(size, None))


def _passes_norm_bound(
    queries: Vectors, bucket: Vectors, needed: np.ndarray
) -> np.ndarray:
    return (
        np.outer(queries.lengths * (1 + _TOLERANCE), bucket.lengths) >= needed[:, None]
    )


def _passes_angle_bound(
    queries: Vectors, bucket: Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Prune by the triangle inequality: two vectors' angles to an axis differ by at most the angle between them."""
    directions = queries.directions()
    max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None] + _TOLERANCE
    bucket_angles = np.arccos(bucket.directions()).T
    is_possible = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        query_angles = np.arccos(np.take_along_axis(directions, axes[:, None], axis=1))
        is_possible &= np.abs(bucket_angles[axes] - query_angles) <= max_angles
    return is_possible


def _find_candidate_pairs(
    queries: Vectors, bucket: Vectors, needed: np.ndarray
) -> np.ndarray:
    """Return a mask of the query-vector pairs whose inner product could reach the query's threshold in `needed`."""
    min_cosines = needed / np.maximum(queries.lengths * bucket.lengths[0], 1)
    use_norm = min_cosines < _HIGH_COSINE
    use_angle = ~use_norm & (min_cosines <= 1 + _TOLERANCE)
    is_possible = np.zeros((len(needed), len(bucket.ids)), bool)
    is_possible[use_norm] = _passes_norm_bound(
        queries.take(use_norm), bucket, needed[use_norm]
    )
    if use_angle.any():
        is_possible[use_angle] = _passes_angle_bound(
            queries.take(use_angle), bucket, min_cosines[use_angle]
        )
    return is_possible & (queries.ids[:, None] != bucket.ids)


def _verified(
    queries: Vectors,
    bucket: Vectors,
    is_possible: np.ndarray,
    needed: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query index, candidate id and exact score of each pair that can still be in the top `k`."""
    rows = np.flatnonzero(is_possible.any(axis=1))
    columns = np.flatnonzero(is_possible.any(axis=0))
    active_queries = queries.take(rows)
    candidates = bucket.take(columns)
    is_possible = is_possible[np.ix_(rows, columns)]
    estimates = np.where(
        is_possible,
        active_queries.values.astype(float) @ candidates.values.T.astype(float),
        -np.inf,
    )
    needed = needed[rows]
    if len(columns) > k:
        needed = np.maximum(needed, np.partition(estimates, -k, axis=1)[:, -k])
    margins = _TOLERANCE * active_queries.lengths * bucket.lengths[0]
    query_idx, candidate_idx = np.nonzero(
        is_possible & (estimates >= (needed - margins)[:, None])
    )
    if (np.abs(estimates[query_idx, candidate_idx]) >= 2.0**63).any():
        raise OverflowError(
            "an inner product doesn't fit in 64 bits; scale the vectors down"
        )
    per_query = np.split(candidate_idx, query_idx.searchsorted(np.arange(1, len(rows))))
    scores = [
        candidates.values[indices] @ query
        for query, indices in zip(active_queries.values, per_query)
    ]
    return np.array(
        [
            rows[query_idx],
            candidates.ids[candidate_idx],
            np.concatenate([query_idx[:0], *scores]),
        ]
    )


def top_k_inner_products(queries: Vectors, candidates: Vectors, k: int) -> np.ndarray:
    """Return each query's top `k` matches, excluding its own id, as three rows: query index, candidate id and score."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for bucket in _bucket_by_norm(candidates):
        is_possible = _find_candidate_pairs(queries, bucket, thresholds)
        if is_possible.any():
            query_idx, ids, scores = top_k = np.hstack(
                [top_k, _verified(queries, bucket, is_possible, thresholds, k)]
            )
            query_idx, _, scores = top_k = top_k[
                :, np.lexsort((ids, -scores, query_idx))
            ]
            ranks = np.arange(len(query_idx)) - query_idx.searchsorted(query_idx)
            thresholds[query_idx[ranks == k - 1]] = scores[ranks == k - 1]
            top_k = top_k[:, ranks < k]
    return top_k
