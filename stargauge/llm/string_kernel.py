"""A gap-weighted subsequence kernel, and a support vector machine on its Nyström features.

See Lodhi et al., "Text Classification using String Kernels" (2002), and Williams and Seeger,
"Using the Nyström Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd

from stargauge.llm.arrays import lengths_to_offsets, expand_ranges, is_run_start

_BOUNDARY, _OTHER_LETTER, _FIRST_LETTER = range(3)
_HASH_BASE = 0x2545F4914F6CDD1D
_STRINGS_PER_BATCH = 512
_UPPER_BOUNDS_PER_BATCH = 4096
_EXAMPLES_PER_BATCH = 8192
_NEWTON_STEPS = 30
_ROUNDING_TOLERANCE = 1e-6
# Lookup table size for subsequences of the most frequent characters. Does not affect results.
_TABLE_ENTRIES = 3 << 20


@cache
def _subsequence_positions(length: int, order: int, max_gaps: int) -> np.ndarray:
    """Return the character positions of every subsequence occurrence in a string of ``length``."""
    positions = []
    for start in range(length):
        window = range(start + 1, min(start + order + max_gaps, length))
        positions += [(start, *rest) for rest in combinations(window, order - 1)]
    return np.array(positions)


def _hash_subsequences(char_columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute polynomial hashes of subsequences, given one array of character ids per position."""
    return reduce(lambda acc, char_ids: acc * _HASH_BASE + char_ids, char_columns)


class SubsequenceKernel(NamedTuple):
    """Cosine similarity between two strings' weighted counts of ``order``-character subsequences.

    An occurrence may skip up to ``max_gaps`` characters, and each gap multiplies its weight by
    ``decay``. The start and end of a string count as characters. All characters outside
    ``alphabet`` share one id. Subsequences are identified by 64-bit hashes, so the alphabet can be
    any size.
    """

    alphabet: str
    order: int = 4
    decay: float = 0.85
    max_gaps: int = 3

    def numbered(self, text: str) -> np.ndarray:
        """Encode ``text`` as an array of character ids."""
        code_points = [ord(char) for char in self.alphabet]
        id_lookup = np.full(max(code_points, default=0) + 2, _OTHER_LETTER, np.int64)
        id_lookup[code_points] = np.arange(len(code_points)) + _FIRST_LETTER
        return id_lookup.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )

    def features(self, strings: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (indices, subsequence hashes, weights, norms) per batch of equal-length strings.

        The hash matrix has one row per string, and there is one weight per column.
        """
        char_ids = self.numbered("".join(strings))
        lengths = np.fromiter(map(len, strings), np.int64)
        starts = lengths_to_offsets(lengths)
        for length in np.unique(lengths[lengths + 2 >= self.order]):
            same_length_rows = np.flatnonzero(lengths == length)
            for batch_start in range(0, len(same_length_rows), _STRINGS_PER_BATCH):
                rows = same_length_rows[batch_start : batch_start + _STRINGS_PER_BATCH]
                hashes, gaps = self.subsequences(char_ids, starts[rows], length)
                yield rows, hashes, self.decay**gaps, self._norms(hashes, gaps)

    def subsequences(
        self, char_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return subsequence hashes (one row per slice of ``char_ids``) and gaps per column."""
        positions = _subsequence_positions(length + 2, self.order, self.max_gaps)
        padded = np.full((length + 2, len(starts)), _BOUNDARY, np.int64)
        padded[1:-1] = char_ids[starts + np.arange(length)[:, None]]
        hashes = np.ascontiguousarray(
            _hash_subsequences(padded[indices] for indices in positions.T).T
        )
        return hashes, (positions[:, -1] - positions[:, 0] + 1 - self.order).astype(
            np.int32
        )

    def norm_limits(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return norm bounds per length: lower (all subsequences distinct), upper (all equal)."""
        gaps = np.arange(self.max_gaps + 1)
        n_positions = np.arange(max_length + 1)[:, None] + 3 - self.order - gaps
        counts = n_positions.clip(0) * [comb(self.order - 2 + n, n) for n in gaps]
        weights = self.decay**gaps
        return np.sqrt(counts @ weights**2).clip(1), (counts @ weights).clip(1)

    def _norms(self, hashes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        gap_bits = self.max_gaps.bit_length()
        packed = np.sort(hashes << gap_bits | gaps, axis=1).ravel()
        is_start = is_run_start(packed >> gap_bits)
        is_start[:: len(gaps)] = True
        decays = self.decay ** np.arange(1 << gap_bits)
        # Only duplicate subsequences, which are rare, add cross terms to the sum of squares.
        duplicates = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        weights = decays[packed[duplicates] % len(decays)]
        run_starts = np.flatnonzero(is_start[duplicates])
        cross_terms = np.add.reduceat(weights, run_starts) ** 2 - np.add.reduceat(
            weights**2, run_starts
        )
        cross_term_sums = np.bincount(
            duplicates[run_starts] // len(gaps), cross_terms, len(hashes)
        )
        return np.sqrt(np.sum(decays[gaps] ** 2) + cross_term_sums)

    def vectors(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (string indices, hashes, normalised weights) of all occurrences, in hash order."""
        parts = [
            (
                np.repeat(rows, len(weights)),
                hashes.ravel(),
                np.outer(1 / norms, weights).ravel(),
            )
            for rows, hashes, weights, norms in self.features(strings)
        ]
        empty = np.zeros(0, np.int64)
        string_indices, hashes, values = map(
            np.concatenate, zip((empty,) * 3, *parts, strict=True)
        )
        sort_order = np.argsort(hashes, kind="stable")
        return string_indices[sort_order], hashes[sort_order], values[sort_order]

    def matrix(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and ``landmarks``."""
        landmark_indices, landmark_hashes, values = self.vectors(landmarks)
        kernel = np.zeros((len(strings), len(landmarks)), np.float32)
        for rows, hashes, weights, norms in self.features(strings):
            starts, ends = (
                landmark_hashes.searchsorted(hashes.ravel(), side)
                for side in ("left", "right")
            )
            flat_indices, matches = expand_ranges(starts, ends - starts)
            row, column = np.divmod(flat_indices, len(weights))
            pairs = row * len(landmarks) + landmark_indices[matches]
            sums = np.bincount(
                pairs, weights[column] * values[matches], len(rows) * len(landmarks)
            )
            kernel[rows] = sums.reshape(len(rows), -1) / norms[:, None]
        return kernel


class KernelMachine:
    """A kernel SVM whose margin is ``bias`` plus a weighted sum of similarities to the landmarks.

    Weights are pre-aggregated by subsequence, so scoring cost is independent of the landmark count.
    """

    def __init__(
        self,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        coefficients: np.ndarray,
        bias: float,
    ):
        self.kernel, self.landmarks = kernel, landmarks
        self.coefficients, self.bias = coefficients, bias
        landmark_indices, hashes, values = kernel.vectors(landmarks)
        is_first = is_run_start(hashes)
        weights = np.bincount(
            np.cumsum(is_first) - 1, values * coefficients[landmark_indices]
        )
        self._known = pd.Index(hashes[is_first])
        self._summed = np.append(weights, 0.0)
        self._table: np.ndarray | None = None

    def __getstate__(self) -> dict[str, object]:
        """Omit the lookup table when pickling, as it is faster to rebuild than to transfer."""
        return {**vars(self), "_table": None}

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        margins = np.full(len(strings), self.bias)
        for rows, hashes, weights, norms in self.kernel.features(strings):
            margins[rows] += (self._weigh(hashes) * weights).sum(axis=1) / norms
        return margins

    def margins_above(self, strings: Sequence[str], min_margin: float) -> np.ndarray:
        """Return margins clipped below at ``min_margin``, without scoring strings that can't reach it."""
        candidates = []
        for batch_start in range(0, len(strings), _UPPER_BOUNDS_PER_BATCH):
            batch = strings[batch_start : batch_start + _UPPER_BOUNDS_PER_BATCH]
            offsets = lengths_to_offsets(np.fromiter(map(len, batch), np.int64))
            upper_bounds = self.ceilings("".join(batch), offsets[:-1], offsets[1:])
            candidates += (
                batch_start + np.flatnonzero(upper_bounds >= min_margin)
            ).tolist()
        margins = np.full(len(strings), min_margin, float)
        margins[candidates] = self.margins([strings[i] for i in candidates]).clip(
            min_margin
        )
        return margins

    def ceilings(self, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an upper bound on the margin of each slice of ``text``.

        Overlapping slices share computation. The only approximation is that duplicate subsequences
        are not detected; they can only increase a slice's norm.
        """
        kernel, lengths = self.kernel, ends - starts
        char_ids = kernel.numbered(text)
        sums = self._slice_sums(char_ids, starts, ends)
        # Handle short slices separately, since one occurrence can span both boundary markers.
        short_rows = np.flatnonzero(lengths + 2 <= kernel.order + kernel.max_gaps)
        sums[short_rows] = 0
        for length in kernel.order - 2 + np.arange(kernel.max_gaps + 1):
            rows = short_rows[lengths[short_rows] == length]
            hashes, gaps = kernel.subsequences(char_ids, starts[rows], length)
            sums[rows] = self._weigh(hashes) @ kernel.decay**gaps
        min_norms, max_norms = kernel.norm_limits(lengths.max(initial=0))
        return (
            self.bias
            + _ROUNDING_TOLERANCE
            + np.maximum(sums / min_norms[lengths], sums / max_norms[lengths])
        )

    def _slice_sums(
        self, char_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each slice's weighted sum over occurrences, rounded up. Invalid for short slices.

        Uses prefix sums: occurrences ending by the slice's end, minus those starting before it.
        """
        kernel, n_chars = self.kernel, len(char_ids)
        max_span = kernel.order + kernel.max_gaps
        padded = np.zeros(n_chars + 2 * max_span, np.int32)
        padded[max_span:-max_span] = char_ids
        weights = kernel.decay ** np.arange(kernel.max_gaps + 1)

        interior_sums = self._spanning(
            [padded[max_span + offset :][:n_chars] for offset in range(max_span)]
        )
        start_sums, end_sums = np.zeros((2, n_chars + max_span))
        for gaps, weight in enumerate(weights):
            weighted = np.multiply(interior_sums[gaps], weight, dtype=float)
            start_sums[1:][:n_chars] += weighted
            end_sums[kernel.order + gaps :][:n_chars] += weighted
        start_sums = np.cumsum(start_sums)
        end_sums = np.cumsum(end_sums)

        unique_starts, unique_ends = (
            np.flatnonzero(np.bincount(positions) > 0) for positions in (starts, ends)
        )
        start_columns = [
            padded[max_span + offset :].take(unique_starts)
            for offset in range(max_span - 1)
        ]
        end_columns = [
            padded[max_span - offset :].take(unique_ends)
            for offset in range(1, max_span)
        ]
        for columns in (start_columns, end_columns):
            columns.insert(0, np.full_like(columns[0], _BOUNDARY))
        start_sums[unique_starts] -= weights @ self._spanning(start_columns)
        end_sums[unique_ends] += weights @ self._spanning(end_columns, direction=-1)
        return end_sums[ends] - start_sums[starts]

    def _spanning(
        self, columns: Sequence[np.ndarray], direction: int = 1
    ) -> np.ndarray:
        """Sum the weights of subsequences anchored at the first column, by gap count, rounding up.

        With ``direction=-1``, the columns run backwards through the text. Subsequences with a
        common prefix share the computation of their lookup table index.
        """
        table = self._tabulated()
        order = self.kernel.order
        n_gaps = self.kernel.max_gaps + 1
        char_ids = [np.minimum(column, len(table) - 1) for column in columns]
        strides = [len(table) ** i for i in range(order)][::-direction]
        prefixes = [(0, char_ids[0] * strides[0])]
        for i in range(1, order - 1):
            offsets = [column * strides[i] for column in char_ids[i : i + n_gaps]]
            prefixes = [
                (gaps, table_index + offsets[gaps])
                for prefix_gaps, table_index in prefixes
                for gaps in range(prefix_gaps, n_gaps)
            ]
        offsets = [column * strides[-1] for column in char_ids[-n_gaps:]]
        sums = np.zeros((n_gaps, len(char_ids[0])), np.float32)
        for prefix_gaps, table_index in prefixes:
            for gaps in range(prefix_gaps, n_gaps):
                sums[gaps] += table.take(table_index + offsets[gaps])

        if len(table_misses := np.flatnonzero(np.isnan(sums).any(axis=0))):
            first, *rest = (column[table_misses].astype(np.int64) for column in columns)
            exact_sums = np.zeros((n_gaps, len(table_misses)))
            for positions in combinations(range(len(rest)), order - 1):
                hashes = _hash_subsequences(
                    [first, *(rest[i] for i in positions)][::direction]
                )
                exact_sums[positions[-1] + 2 - order] += self._weigh(hashes)
            sums[:, table_misses] = self._rounded_up(exact_sums)
        return sums

    def _tabulated(self) -> np.ndarray:
        """Lazily build the lookup table of subsequence weights, rounded up.

        The table has one axis per character position, which avoids hashing. The last index of each
        axis holds NaN and is shared by all characters that do not fit in the table.
        """
        if self._table is None:
            order = self.kernel.order
            vocab_size = _FIRST_LETTER + len(self.kernel.alphabet)
            char_ids = np.arange(
                min(vocab_size, int(_TABLE_ENTRIES ** (1 / order)) - 1)
            )
            table = np.full([len(char_ids) + 1] * order, np.nan, np.float32)
            for first_char in char_ids:
                indices = np.ix_([first_char], *[char_ids] * (order - 1))
                table[indices] = self._rounded_up(
                    self._weigh(_hash_subsequences(indices))
                )
            self._table = table
        return self._table

    def _rounded_up(self, weights: np.ndarray) -> np.ndarray:
        """Cast to float32, adding enough slack to cover the summation error in ``_spanning``."""
        n_terms = comb(
            self.kernel.order - 2 + self.kernel.max_gaps, self.kernel.max_gaps
        )
        relative_error = (n_terms + 1) * float(np.finfo(np.float32).epsneg)
        return (weights + relative_error * np.abs(weights)).astype(np.float32)

    def _weigh(self, hashes: np.ndarray) -> np.ndarray:
        return self._summed.take(self._known.get_indexer(hashes.ravel())).reshape(
            hashes.shape
        )


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    strings: Sequence[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> KernelMachine:
    """Fit an SVM to labels of 1 or -1 by minimising the squared hinge loss with Newton's method."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.ones((len(strings), whitening.shape[1] + 1), np.float32)
    batches = [
        slice(start, start + _EXAMPLES_PER_BATCH)
        for start in range(0, len(strings), _EXAMPLES_PER_BATCH)
    ]
    for batch in batches:
        features[batch, :-1] = kernel.matrix(
            strings[batch], landmarks
        ) @ whitening.astype(np.float32)
    scales = np.sqrt(sample_weights).astype(np.float32)
    targets = (scales * labels).astype(np.float32)
    is_support = np.ones(len(strings), bool)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(features.shape[1])
        rhs = np.zeros(features.shape[1])
        for batch in batches:
            rows = batch.start + np.flatnonzero(is_support[batch])
            scaled = features[rows] * scales[rows, None]
            hessian += scaled.T @ scaled
            rhs += targets[rows] @ scaled
        weights = np.linalg.solve(hessian, rhs)
        was_support = is_support
        is_support = labels * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(was_support, is_support):
            break
    return KernelMachine(
        kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
    )
