"""Fingerprints, MinHash signatures and exact Jaccard similarity for sets of word shingles."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cellmeter.llm.kernels.hashing import hash_runs, mix64
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

_COLUMN_BATCH_SIZE = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of shingle hashes, stored as a ragged array with its offsets in ``bounds``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each word range. A shorter non-empty range is one shingle."""
        sizes = ends - starts
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        shingle_starts = concat_ranges(starts, counts)
        offsets = counts_to_offsets(counts)
        shingles = hash_runs(
            word_hashes,
            shingle_starts,
            np.minimum(shingle_starts + width, np.repeat(ends, counts)),
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[:-1][counts > 0]] = True
        return cls(shingles[is_new], counts_to_offsets(is_new)[offsets])

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each set."""
        return segment_sums(self.shingles, self.bounds)

    def where(self, mask: np.ndarray) -> "ShingleSets":
        """Return the sets for which ``mask`` is true."""
        return ShingleSets(
            self.shingles[np.repeat(mask, self.sizes())],
            counts_to_offsets(self.sizes()[mask]),
        )

    def band_keys(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Compute an LSH key per set and band by hashing the band index and its MinHash values. Empty sets get 0."""
        non_empty = self.sizes() > 0
        starts = self.bounds[:-1][non_empty]
        permuted = np.empty_like(self.shingles)
        multipliers = (
            mix64(np.arange(n_bands * rows_per_band, dtype=np.uint64)).reshape(
                n_bands, rows_per_band
            )
            | 1
        )
        keys = np.zeros((len(non_empty), n_bands), np.uint64)
        for band in range(n_bands):
            key = np.full(len(starts), band, np.uint64)
            for multiplier in multipliers[band]:
                np.multiply(self.shingles, multiplier, out=permuted)
                key = mix64(key + np.minimum.reduceat(permuted, starts))
            keys[non_empty, band] = key
        return keys

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
        order = np.argsort(self.shingles, kind="stable")
        shingles = self.shingles[order]
        set_ids = parent_indices(self.bounds)[order]
        is_duplicate = np.diff(shingles, prepend=~shingles[:1]) == 0
        is_shared = is_duplicate | np.roll(is_duplicate, -1)
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~is_duplicate[is_shared]) - 1

        n_sets = len(self.bounds) - 1
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        batch_offsets = np.flatnonzero(
            np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1, append=-1)
        )
        for start, end in pairwise(batch_offsets):
            incidence = np.zeros(
                (n_sets, columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps

    def leaders(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are connected if their Jaccard similarity is at least ``threshold``.
        """
        overlaps, sizes = self.overlaps(), self.sizes()
        is_similar = (
            overlaps * threshold.denominator
            >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
        )
        labels = np.arange(len(sizes), dtype=np.int32)
        while True:
            min_labels = np.where(is_similar, labels, labels[:, None]).min(axis=1)
            if np.array_equal(min_labels, labels):
                return labels
            labels = min_labels[min_labels]
