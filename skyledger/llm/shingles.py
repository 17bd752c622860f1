"""Executor-side shingling, MinHash and Jaccard similarity routines for the near-duplicate join."""

from collections.abc import Sequence

import numpy as np

SIGNATURE_TOKENS = 128

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 2048

# Constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    values = (values.astype(np.uint64) + 1) * _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


_PERMUTATIONS = _splitmix64(np.arange(SIGNATURE_TOKENS))[:, None] | 1


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of `width`-word shingles. Shorter input is one shingle."""
    words = word_hashes.view(np.uint64)
    shingles = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        shingles = shingles * _GOLDEN_GAMMA + words[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[_run_starts(shingles)]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures agree on each token with probability equal to the sets' Jaccard similarity.
    """
    starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    batch_minima = [
        (_PERMUTATIONS * shingles[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
        for i in starts
    ]
    return np.min(batch_minima, axis=0).astype(np.int32)


def majority_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that appear in more than half of the sets."""
    values, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return values[2 * counts > len(shingle_sets)]


def find_matching_buckets(
    sketches: np.ndarray, buckets: np.ndarray, cliques: np.ndarray, min_shared: int
) -> list[list[int]]:
    """For each sketch, return the buckets of other sketches sharing at least `min_shared` tokens.

    The search stops at a sketch's first match in each bucket, so a large near-duplicate cluster
    needs only a few comparisons per sketch. Members of the same nonzero clique are never compared.
    """
    matches = [[] for _ in buckets]
    for bucket in set(buckets.tolist()):
        members = np.flatnonzero(buckets == bucket)
        pending_rows = np.arange(len(buckets))
        pending_sketches = sketches
        if clique := cliques[members[0]]:
            pending_rows = pending_rows[cliques != clique]
            pending_sketches = sketches[cliques != clique]
        for member in members:
            n_shared = (pending_sketches == sketches[member]).sum(
                axis=1, dtype=np.uint8
            )
            is_match = (n_shared >= min_shared) & (pending_rows != member)
            if is_match.any():
                for row in pending_rows[is_match]:
                    matches[row].append(bucket)
                pending_rows = pending_rows[~is_match]
                pending_sketches = pending_sketches[~is_match]
            if not len(pending_rows):
                break
    return matches


def jaccard_similarity(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the sets indexed by `left` and `right`.

    Intersection sizes are a product of incidence matrices. Shingles that occur in the same sets are
    merged into one weighted column, so long passages shared by near-duplicates add little cost.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    starts = _run_starts(shingles[order])
    membership_hashes = np.add.reduceat(
        _splitmix64(np.arange(len(shingle_sets)))[set_ids], starts
    )
    _, representatives, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    shingle_to_column = np.full(len(starts), -1)
    shingle_to_column[representatives] = np.arange(len(representatives))
    columns = np.repeat(shingle_to_column, np.diff(starts, append=len(set_ids)))

    intersections = np.zeros((len(left), len(right)))
    for offset in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[offset : offset + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= offset) & (columns < offset + len(batch_weights))
        incidence = np.zeros((len(shingle_sets), len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - offset] = 1
        intersections += (incidence[left] * batch_weights) @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )
