"""Document-level text statistics used by quality rules and quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    first_occurrence_indices,
    mix64,
    segment_sums,
    window_hashes,
)
from stargauge.llm.blocks import Columns, block_column
from stargauge.llm.words import Words, byte_class

_REPEAT_WIDTH = 3
_LINE_FEED = byte_class(rb"\n")
_COUNTED_BYTES = {
    # Every UTF-8 code point has exactly one byte outside the continuation range 0x80-0xBF.
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)


def text_statistics(text_col: str = "text") -> Column:
    """Return a struct column of counts, all of which are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``: occurrences of ``#*$%&|<>``,
      A-Z, 0-9 and ``.!?``, respectively.
    """
    ddl = ", ".join(f"{name} long" for name in STATISTICS)
    return block_column(_compute_statistics, ddl, text=F.col(text_col))


def _compute_statistics(block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    # Salt with the text index so that hashes match only for equal words in the same text.
    hashes = words.hashes() + mix64(words.owners().view(np.uint64))
    is_first_occurrence = first_occurrence_indices(hashes) == np.arange(len(hashes))
    return {
        "n_words": words.counts,
        "n_distinct_words": segment_sums(is_first_occurrence, words.bounds),
        "n_repeat_words": segment_sums(
            _in_repeated_window(words, hashes), words.bounds
        ),
        **_count_lines(words),
        **{
            name: words.count_bytes(byte_table)
            for name, byte_table in _COUNTED_BYTES.items()
        },
    }


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    _, starts = words.windows(_REPEAT_WIDTH)
    first_indices = first_occurrence_indices(
        window_hashes(hashes, _REPEAT_WIDTH)[starts]
    )
    repeated_starts = starts[np.bincount(first_indices)[first_indices] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _count_lines(words: Words) -> Columns:
    newline_offsets = np.flatnonzero(words.marks(_LINE_FEED))
    has_word = np.diff(np.searchsorted(words.starts, newline_offsets)) > 0
    starts = newline_offsets[:-1][has_word] + 1
    ends = newline_offsets[1:][has_word]
    text_ids = np.searchsorted(words.byte_bounds, starts, side="right") - 1
    line_ids = words.slices(starts, ends).dictionary_encode().indices.to_numpy()
    is_duplicate = first_occurrence_indices(text_ids << 32 | line_ids) != np.arange(
        len(text_ids)
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(words.counts)),
        "n_dup_lines": np.bincount(text_ids[is_duplicate], minlength=len(words.counts)),
    }
