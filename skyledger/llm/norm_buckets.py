"""Per-task top-k inner product search over a block of queries and a block of vectors.

An inner product is |q| |p| cos(q, p). To reach a query's threshold, a vector in a bucket with
maximum norm L needs a cosine of at least threshold / (|q| L). This local threshold selects the
pruning strategy, as in LEMP (Teflioudi, Gemulla and Mykytiuk 2015): above 1, skip the bucket;
near 1, where few directions qualify, prune by individual coordinates; otherwise, prune by norm.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import lengths_to_offsets

# Scores outside the int64 range are clamped to these bounds.
NO_THRESHOLD, HIGHEST_SCORE = -(2**63), 2**63 - 1

# An inner product cannot overflow int64 if the product of the two norms is below this limit.
_NARROW_PRODUCT_LIMIT = 2.0**62

# Every floating-point bound is widened by this much, so that rounding never prunes a result.
TOLERANCE = 1e-6

_VECTORS_PER_BUCKET = 2048
_QUERY_BATCH_SIZE = 512
_MAX_COMPONENTS_PER_BATCH = 1 << 21
_MIN_COSINE_FOR_COORDINATES = 0.95
_FOCUS_COORDINATES = 5

# Angles are at most pi, so this per-axis offset lets all axes share one sorted array.
_AXIS_STRIDE = 4.0

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass
class Vectors:
    ids: np.ndarray
    components: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, n_axes: int) -> "Vectors":
        """Build from the `vec_id`, `vector` and `norm` columns, zero-padding short vectors."""
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        values = np.asarray(pc.list_flatten(rows["vector"]))
        components = np.zeros((len(lengths), n_axes), values.dtype)
        components[np.arange(n_axes) < lengths[:, None]] = values
        return cls(rows["vec_id"].to_numpy(), components, rows["norm"].to_numpy())

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.components[rows], self.norms[rows])

    @cached_property
    def angles(self) -> np.ndarray:
        """The angle between each vector and each axis."""
        return np.arccos(
            np.clip(self.components / np.maximum(self.norms, 1)[:, None], -1, 1)
        )

    @cached_property
    def angle_index(self) -> tuple[np.ndarray, np.ndarray]:
        """Angle keys sorted by axis and then by angle, and the vector row index of each key."""
        keys = (self.angles + _AXIS_STRIDE * np.arange(self.angles.shape[1])).ravel()
        order = np.argsort(keys)
        return keys[order], order // self.angles.shape[1]


class Hits(NamedTuple):
    query_rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def search(
    queries: Vectors, thresholds: np.ndarray, vectors: Vectors, k: int
) -> tuple[Hits, np.ndarray]:
    """Return each query's top `k` non-self hits that meet its threshold, and updated thresholds."""
    vectors = vectors[np.argsort(-vectors.norms, kind="stable")]
    thresholds = thresholds.copy()
    # Batch queries by the minimum norm they require, so they scan a similar prefix of each bucket.
    query_order = np.argsort(thresholds / np.maximum(queries.norms, 1))
    batches = np.array_split(query_order, len(query_order) // _QUERY_BATCH_SIZE + 1)
    top_hits = [Hits(*np.empty((3, 0), np.int64)) for _ in batches]
    for start in range(0, len(vectors.ids), _VECTORS_PER_BUCKET):
        bucket = vectors[start : start + _VECTORS_PER_BUCKET]
        for batch_idx, rows in enumerate(batches):
            query_rows, bucket_rows = find_candidate_pairs(
                queries[rows], thresholds[rows], bucket
            )
            query_rows = rows[query_rows]
            scores = _exact_products(queries, query_rows, bucket, bucket_rows)
            is_hit = (scores >= thresholds[query_rows]) & (
                bucket.ids[bucket_rows] != queries.ids[query_rows]
            )
            hits = Hits(
                query_rows[is_hit], bucket.ids[bucket_rows[is_hit]], scores[is_hit]
            )
            top_hits[batch_idx], kth_hits = _top_k_hits(
                _concat_hits([top_hits[batch_idx], hits]), k
            )
            thresholds[kth_hits.query_rows] = kth_hits.scores
    return _concat_hits(top_hits), thresholds


def find_candidate_pairs(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> IndexPairs:
    """Return the (query, bucket) row pairs whose inner product may reach the threshold.

    `bucket` must be sorted by descending norm.
    """
    thresholds = np.where(thresholds == NO_THRESHOLD, -np.inf, thresholds)
    min_cosines = thresholds / np.maximum(queries.norms * bucket.norms[0], TOLERANCE)
    use_coords = min_cosines >= _MIN_COSINE_FOR_COORDINATES
    coord_rows = np.flatnonzero(use_coords & (min_cosines <= 1 + TOLERANCE))
    norm_rows = np.flatnonzero(~use_coords)
    candidates = [np.empty((2, 0), np.int64)]
    if len(coord_rows):
        query_rows, bucket_rows = _prune_by_coordinates(
            queries[coord_rows], min_cosines[coord_rows], bucket
        )
        candidates.append([coord_rows[query_rows], bucket_rows])
    if len(norm_rows):
        query_rows, bucket_rows = _prune_by_norm(
            queries[norm_rows], thresholds[norm_rows], bucket
        )
        candidates.append([norm_rows[query_rows], bucket_rows])
    return tuple(np.concatenate(candidates, axis=1))


def _prune_by_norm(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> IndexPairs:
    bounds = thresholds - TOLERANCE * queries.norms * bucket.norms[0]
    prefix_size = np.count_nonzero(
        bucket.norms >= np.min(bounds / np.maximum(queries.norms, 1))
    )
    approx_scores = (
        queries.components.astype(float)
        @ bucket.components[:prefix_size].astype(float).T
    )
    return np.nonzero(approx_scores >= bounds[:, None])


def _prune_by_coordinates(
    queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
) -> IndexPairs:
    """Prune candidates by their angles to each query's focus axes.

    The angles of two vectors to any axis differ by no more than the angle between the vectors.
    """
    max_angles = np.arccos(np.minimum(min_cosines, 1) - TOLERANCE)
    focus_axes = np.argsort(-np.abs(queries.components), axis=1)[
        :, :_FOCUS_COORDINATES
    ].T
    keys, key_rows = bucket.angle_index
    query_angles = queries.angles[np.arange(len(min_cosines)), focus_axes[0]]
    axis_offsets = _AXIS_STRIDE * focus_axes[0]
    starts = np.searchsorted(
        keys, axis_offsets + np.maximum(query_angles - max_angles, 0), "left"
    )
    sizes = (
        np.searchsorted(
            keys, axis_offsets + np.minimum(query_angles + max_angles, np.pi), "right"
        )
        - starts
    )
    query_rows = np.repeat(np.arange(len(min_cosines)), sizes)
    bucket_rows = key_rows[
        np.arange(len(query_rows))
        + np.repeat(starts - lengths_to_offsets(sizes)[:-1], sizes)
    ]
    for axes in focus_axes[1:]:
        angle_diffs = (
            bucket.angles[bucket_rows, axes[query_rows]]
            - queries.angles[query_rows, axes[query_rows]]
        )
        in_range = np.abs(angle_diffs) <= max_angles[query_rows]
        query_rows = query_rows[in_range]
        bucket_rows = bucket_rows[in_range]
    return query_rows, bucket_rows


def _exact_products(
    queries: Vectors, query_rows: np.ndarray, bucket: Vectors, bucket_rows: np.ndarray
) -> np.ndarray:
    def compute_products(left: Vectors, right: Vectors) -> np.ndarray:
        may_overflow = (
            np.maximum(left.norms, 1) * np.maximum(right.norms, 1)
            >= _NARROW_PRODUCT_LIMIT
        )
        int64_operands = (
            side.components[~may_overflow].astype(np.int64) for side in (left, right)
        )
        scores = np.zeros(len(may_overflow), np.int64)
        scores[~may_overflow] = np.einsum("ij,ij->i", *int64_operands)
        for pair in np.flatnonzero(may_overflow):
            terms = zip(left.components[pair], right.components[pair])
            exact_score = sum(int(a) * int(b) for a, b in terms)
            scores[pair] = min(max(exact_score, NO_THRESHOLD), HIGHEST_SCORE)
        return scores

    n_batches = (
        len(query_rows) * queries.components.shape[1] // _MAX_COMPONENTS_PER_BATCH + 1
    )
    batches = zip(
        np.array_split(query_rows, n_batches), np.array_split(bucket_rows, n_batches)
    )
    return np.concatenate([compute_products(queries[q], bucket[b]) for q, b in batches])


def _concat_hits(hits: list[Hits]) -> Hits:
    return Hits(*np.concatenate(hits, axis=1))


def _top_k_hits(hits: Hits, k: int) -> tuple[Hits, Hits]:
    """Return each query's top `k` hits and, separately, its k-th hit."""
    sorted_hits = np.array(hits)[
        :, np.lexsort((hits.ids, ~hits.scores, hits.query_rows))
    ]
    ranks = np.arange(len(hits.ids)) - np.searchsorted(sorted_hits[0], sorted_hits[0])
    return Hits(*sorted_hits[:, ranks < k]), Hits(*sorted_hits[:, ranks == k - 1])
