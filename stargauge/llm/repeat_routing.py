"""Select the corpus segments that must be compared to find every duplicate word window.

Comparing every document with every shard of the corpus would take quadratic time. Two filters,
neither of which has false negatives, generate the candidates:

1. Identical windows have the same minimiser (Schleimer et al., "Winnowing", 2003). Only the
   *segments* (runs of windows) whose minimiser occurs more than once are kept.
2. Each window of a segment is routed to an earlier segment that contains its 64-bit fingerprint.

Both filters resolve duplicates within a block map-side to limit skew, so a passage that occurs
throughout the corpus shuffles only one row per block to the partition for its hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    first_occurrence_indices,
    mix64,
    is_run_start,
    window_hashes,
)
from stargauge.llm.blocks import Columns, map_blocks
from stargauge.llm.documents import KEY_TYPE, join_findings
from stargauge.llm.words import Words
from stargauge.scratch import materialize

_WINDOWS_PER_SEGMENT = 1024
_BLOCK_BYTES = 4 << 20
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into sorted ``spans`` per ``key``."""
    ranges = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    boundaries = ranges.select(
        "key",
        F.sort_array("ranges.start").alias("starts"),
        F.sort_array("ranges.end").alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs where a start exceeds the prior end.
    starts = F.filter(
        "starts", lambda x, i: F.coalesce(x > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda x, i: F.coalesce(x < F.get("starts", i + 1), F.lit(True))
    )
    return boundaries.select(
        "key", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def find_candidate_segments(keyed_docs: DataFrame, width: int) -> DataFrame:
    """Return segments covering every occurrence of every duplicate window of ``width`` words.

    ``keyed_docs`` has each document's ``key`` and ``text``. Each segment has that ``key``, a
    ``start`` word offset, ``n_words``, its ``text`` as bytes, and an id, ``stretch``, that
    increases in corpus order. No window belongs to more than one segment.
    """
    key_hash = F.xxhash64("key")
    ddl = "minimiser long, key long, start int, end int, is_repeat boolean"
    # A run's shuffle key depends on its block, so sort to get the same blocks on a task retry.
    texts = keyed_docs.select(key_hash.alias("key"), "text").sortWithinPartitions("key")
    runs = map_blocks(texts, partial(_minimiser_runs, width), ddl, _BLOCK_BYTES)
    is_shared = F.count("*").over(Window.partitionBy("minimiser")) > 1
    candidates = runs.withColumn("is_repeat", F.col("is_repeat") | is_shared).filter(
        "is_repeat"
    )
    docs_with_spans = join_findings(
        keyed_docs, key_hash, merge_spans(candidates), "inner"
    )
    ddl = f"key {KEY_TYPE}, start int, n_words int, text binary"
    return materialize(
        map_blocks(docs_with_spans, partial(_extract_segments, width), ddl)
        .dropDuplicates(["key", "start"])
        .orderBy("key", "start")
        .withColumn("stretch", F.monotonically_increasing_id()),
        "stretches",
    )


def _mask_duplicate_hashes(hashes: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
    """Keep the first occurrence of each hash and salt its duplicates so they do not collide."""
    positions = np.arange(len(hashes))
    salted = mix64(hashes + hashes.sum() + positions.view(np.uint64))
    return np.where(first_indices == positions, hashes, salted).view(np.int64)


def _minimiser_runs(width: int, block: pa.RecordBatch) -> Columns:
    """Return the runs of consecutive windows that share the same minimiser position."""
    words = Words(block["text"])
    ngram_size = max(1, 2 * width // 5)
    ngram_hashes = window_hashes(words.hashes(), ngram_size)
    sort_keys = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    rolling_min = sort_keys.copy()
    for step in range(1, width - ngram_size + 1):
        np.minimum(rolling_min[:-step], sort_keys[step:], out=rolling_min[:-step])
    rows, windows = words.windows(width)
    min_positions = (rolling_min[windows] & _LOW_32_BITS_MASK).view(np.int64)
    runs = np.flatnonzero(is_run_start(min_positions))
    starts = windows[runs] - words.bounds[rows[runs]]
    minimisers = ngram_hashes[min_positions[runs]]
    first_indices = first_occurrence_indices(minimisers)
    return {
        "minimiser": _mask_duplicate_hashes(minimisers, first_indices),
        "key": block["key"].take(rows[runs]),
        "start": starts,
        "end": starts + np.diff(runs, append=len(windows)),
        "is_repeat": np.bincount(first_indices)[first_indices] > 1,
    }


def _extract_segments(width: int, block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    segments = [
        (row, start, min(_WINDOWS_PER_SEGMENT, span["end"] - start) + width - 1)
        for row, spans in enumerate(block["spans"].to_pylist())
        for span in spans
        for start in range(span["start"], span["end"], _WINDOWS_PER_SEGMENT)
        if start + width <= words.counts[row]
    ]
    rows, starts, lengths = np.array(segments, np.int64).reshape(-1, 3).T
    # Documents with colliding key hashes share spans, which may be out of bounds for one of them.
    lengths = np.minimum(lengths, words.counts[rows] - starts)
    first_words = words.bounds[rows] + starts
    byte_ranges = zip(
        words.starts[first_words], words.ends[first_words + lengths - 1], strict=True
    )
    return {
        "key": block["key"].take(rows),
        "start": starts,
        "n_words": lengths,
        "text": [words.data[start:end] for start, end in byte_ranges],
    }


def route_segments(segments: DataFrame, width: int) -> DataFrame:
    """Return the word range ``[first, last)`` of each segment that may duplicate a ``source``.

    ``stretch`` is the segment's id. The source is an earlier segment or the segment itself.
    """
    ddl = "fingerprint long, stretch long, position int, source long"
    texts = segments.select("stretch", "text")
    windows = map_blocks(
        texts, partial(_compute_fingerprints, width), ddl, _BLOCK_BYTES
    )
    preceding_rows = (
        Window.partitionBy("fingerprint")
        .orderBy("stretch", "position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn(
            "source", F.coalesce("source", F.min("stretch").over(preceding_rows))
        )
        .filter(F.col("source").isNotNull())
        .groupBy("stretch", "source")
        .agg(
            F.min("position").alias("first"), (F.max("position") + width).alias("last")
        )
    )


def _compute_fingerprints(width: int, block: pa.RecordBatch) -> Columns:
    block = block.sort_by("stretch")
    words = Words(block["text"])
    rows, windows = words.windows(width)
    fingerprints = window_hashes(words.hashes(), width)[windows]
    first_indices = first_occurrence_indices(fingerprints)
    segment_ids = block["stretch"].to_numpy()[rows]
    sources = np.where(
        first_indices == np.arange(len(first_indices)), -1, segment_ids[first_indices]
    )
    # For a run of windows with the same in-block source, the first and last determine the range.
    starts_run = is_run_start(segment_ids, sources)
    emit_mask = (sources < 0) | starts_run | np.roll(starts_run, -1)
    return {
        "fingerprint": _mask_duplicate_hashes(fingerprints, first_indices)[emit_mask],
        "stretch": segment_ids[emit_mask],
        "position": (windows - words.bounds[rows])[emit_mask],
        "source": pa.array(sources[emit_mask], mask=sources[emit_mask] < 0),
    }
