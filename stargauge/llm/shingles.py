"""Shingle sets and their min-max hash signatures.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum under each permutation. Each matches between two sets with probability equal to their
Jaccard similarity, so a signature needs half as many permutations as MinHash. In a set with more
than one element, the two always come from different elements, which lowers the estimate's variance.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stargauge.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    mix64,
    is_run_start,
    segment_sums,
    window_hashes,
)
from stargauge.llm.words import Words


class ShingleSets:
    """The distinct ``width``-word shingles of each text, stored as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, fold_case=True)
        # Zero-pad each text so that a short text still forms one full shingle.
        padded_offsets = lengths_to_offsets(words.counts + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[expand_ranges(padded_offsets[:-1], words.counts)[1]] = words.hashes()
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_indices, starts = expand_ranges(padded_offsets[:-1], shingle_counts)
        hashes = window_hashes(padded, width)[starts]
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        is_first = is_run_start(text_indices, hashes)
        self.hashes = hashes[is_first]
        self.owners = text_indices[is_first]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.bounds = lengths_to_offsets(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per set. Identical sets have identical digests."""
        checksums = [
            segment_sums(values, self.bounds)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return [pair.tobytes() for pair in np.column_stack(checksums)]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return one signature row per set: the per-permutation minima, then the maxima."""
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = self.hashes.astype(np.uint32)
        nonempty_rows = np.flatnonzero(self.sizes)
        starts = self.bounds[nonempty_rows]
        signatures = np.zeros((len(self.sizes), 2 * n_permutations), np.uint64)
        for i, multiplier in enumerate(multipliers):
            permuted = values * multiplier
            signatures[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
            signatures[nonempty_rows, n_permutations + i] = np.maximum.reduceat(
                permuted, starts
            )
        return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` values, seeded by the band index."""
    n_bands = signatures.shape[1] // band_size
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = mix64(keys + signatures[:, row : n_bands * band_size : band_size])
    return keys.view(np.int64)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature value down to one byte. Equal values produce equal bytes."""
    return mix64(signatures).astype(np.int8)
