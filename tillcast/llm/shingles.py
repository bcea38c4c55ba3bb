"""Word shingling, MinHash signatures, and pairwise comparison of two blocks of texts within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    segment_ids,
    mix64,
    whitespace_rule,
    split_words,
)

# A signature stores one byte per MinHash value. Pairs are compared ``HASHES_PER_STEP`` bytes at a time.
NUM_HASHES = 192
HASHES_PER_STEP = 32

_COLUMN_BATCH_SIZE = 8192


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes. Set ``i`` is the sorted slice ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def only(self, mask: np.ndarray) -> "ShingleSets":
        """Return the sets selected by a boolean mask."""
        return ShingleSets(
            self.hashes[np.repeat(mask, self.sizes())],
            sizes_to_bounds(self.sizes()[mask]),
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each set. All sets must be non-empty."""
        return np.add.reduceat(self.hashes, self.bounds[:-1]).view(np.int64)

    def signatures(self, hashes_per_band: int | None = None) -> np.ndarray:
        """Return a MinHash signature of ``NUM_HASHES`` bytes for each set. All sets must be non-empty.

        If ``hashes_per_band`` is set, append a two-byte checksum for each LSH band. Without it, bands
        with different MinHash values would occasionally collide.
        """
        values = self.hashes.astype(np.uint32)
        multipliers = (
            mix64(
                np.arange(1, NUM_HASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * factor, self.bounds[:-1])
                for factor in multipliers
            ],
            1,
        )
        mixed = mix64(min_hashes)
        if not hashes_per_band:
            return mixed.astype(np.uint8)
        checksums = np.add.reduceat(
            mixed >> 8, np.arange(0, NUM_HASHES, hashes_per_band), axis=1
        ).astype("<u2")
        return np.hstack([mixed.astype(np.uint8), checksums.view(np.uint8)])


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's case-insensitive word shingles. Short texts yield one shingle if they have any words."""
    words = split_words(texts, whitespace_rule)
    pad_sizes = np.where(
        words.sizes() > 0, np.maximum(shingle_size - words.sizes(), 0), 0
    )
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_sizes), 0)
    row_ids = segment_ids(sizes_to_bounds(words.sizes() + pad_sizes))
    n_windows = max(0, len(padded) - shingle_size + 1)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + padded[offset : offset + n_windows]
        )
    is_same_row = row_ids[:n_windows] == row_ids[shingle_size - 1 :]
    hashes = mix64(window_hashes[is_same_row])
    row_ids = row_ids[:n_windows][is_same_row]
    for row_hashes in np.split(hashes, np.flatnonzero(np.diff(row_ids)) + 1):
        row_hashes.sort()
    is_distinct = (hashes != np.roll(hashes, 1)) | (np.diff(row_ids, prepend=-1) != 0)
    return ShingleSets(
        hashes[is_distinct],
        sizes_to_bounds(np.bincount(row_ids[is_distinct], minlength=len(texts))),
    )


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching bytes needed after each step for the posterior
    probability of similarity >= ``threshold`` to be at least ``tolerance``.

    Assumes a uniform prior and a 1/256 chance that different MinHash values collide on the same byte.
    """
    n_bins = 2000
    similarity = (np.arange(n_bins) + 0.5) / n_bins
    match_prob = similarity + (1 - similarity) / 256
    meets_threshold = similarity + 1 / n_bins >= threshold
    min_matches = []
    for n_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
        matches = np.arange(n_compared + 1)[:, None]
        likelihood = np.exp(
            matches * np.log(match_prob)
            + (n_compared - matches) * np.log1p(-match_prob)
        )
        posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(axis=1)
        min_matches.append(int(np.count_nonzero(posterior < tolerance)))
    return min_matches


def prune_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray,
    min_matches: list[int],
) -> np.ndarray:
    """Compare candidate signatures incrementally, pruning pairs with too few matching bytes."""
    rows, columns = np.nonzero(candidate_mask)
    matches = np.zeros(len(rows), np.uint64)
    for step, n_required in enumerate(min_matches):
        step_slice = slice(step * HASHES_PER_STEP, (step + 1) * HASHES_PER_STEP)
        is_equal = left[:, step_slice].take(rows, axis=0) == right[:, step_slice].take(
            columns, axis=0
        )
        matches = matches + np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1)
        keep_mask = matches >= n_required
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        matches = matches[keep_mask]
        if not len(rows):
            break
    remaining_mask = np.zeros_like(candidate_mask)
    remaining_mask[rows, columns] = True
    return remaining_mask


def jaccard_matrix(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying incidence matrices of shared shingles."""
    unique_hashes, shingle_ids = np.unique(
        np.concatenate([left.hashes, right.hashes]), return_inverse=True
    )
    shingle_ids = np.split(shingle_ids, [len(left.hashes)])
    is_shared = np.logical_and(
        *(np.bincount(ids, minlength=len(unique_hashes)) for ids in shingle_ids)
    )
    shingle_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    sides = [
        (segment_ids(sets.bounds), shingle_to_column[ids], len(sets.bounds) - 1)
        for sets, ids in zip((left, right), shingle_ids)
    ]

    def build_incidence(
        rows: np.ndarray, columns: np.ndarray, n_rows: int, start: int, end: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, end - start), np.float32)
        in_batch = (start <= columns) & (columns < end)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        return matrix

    n_shared = np.count_nonzero(is_shared)
    intersection_sizes = np.zeros((len(left.bounds) - 1, len(right.bounds) - 1))
    for start in range(0, n_shared, _COLUMN_BATCH_SIZE):
        lhs, rhs = (
            build_incidence(*side, start, min(start + _COLUMN_BATCH_SIZE, n_shared))
            for side in sides
        )
        intersection_sizes += lhs @ rhs.T
    return intersection_sizes / (
        np.add.outer(left.sizes(), right.sizes()) - intersection_sizes
    )


def find_connected_components(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node of a bipartite graph with the smallest id in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        updated_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1)
        )
        if np.array_equal(updated_left, left):
            return left, right
        left = updated_left
