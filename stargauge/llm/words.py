"""Vectorised word splitting and hashing for batches of text, with no per-word object allocation."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.arrays import lengths_to_offsets, expand_ranges, mix64, segment_sums

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table mapping bytes that match ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words in a batch of texts, defined as maximal runs of bytes in ``word_class``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words starting at index
    ``bounds[t]``. Its bytes start at ``byte_bounds[t]`` and end with an appended newline.
    ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_class: bytes = NOT_SPACE, fold_case: bool = False
    ):
        raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
        # Pad the buffer so that an 8-byte read from any word start stays in bounds.
        data = b"\n".join([b"", *raw.to_pylist(), b"\n" * 8])
        self.data = data.lower() if fold_case else data
        self.byte_bounds = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1) + 1
        in_word = self.marks(word_class)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class`` table."""
        return segment_sums(self.marks(byte_table), self.byte_bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, self.ends) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_ids, chunk_ids = expand_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[long_words[word_ids]] + 8 * chunk_ids,
            self.ends[long_words[word_ids]],
        )
        hashes[long_words] += segment_sums(
            mix64(tail_hashes + chunk_ids.view(np.uint64)),
            lengths_to_offsets(n_tail_chunks),
        )
        return mix64(hashes)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return ranges of ``data`` as a binary array. Ranges must be sorted and not overlap."""
        offsets = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))
