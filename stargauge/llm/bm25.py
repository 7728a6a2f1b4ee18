"""A BM25 inverted index that finds all entries above a threshold with block-max WAND.

Posting weights are computed globally in Spark, so any shard of the index can be searched
independently. The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes" (2011). Here, blocks are aligned to the same entry ranges in all posting lists, so cursor
updates can be vectorized across many queries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    segmented_cumsum,
    is_run_start,
)
from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import lookup
from stargauge.scratch import materialize

# Scores are fixed-point integers (millionths), so sums and bounds are exact.
_FULL_SCORE = 1_000_000
# Queries are long, so with wider ranges the summed block maxima would reach the threshold too often.
_ENTRIES_PER_RANGE = 4
_LANES_AT_ONCE = 1 << 18

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_posting_weights(
    words: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Aggregate word occurrences into one weighted posting per ``entry`` and ``term``.

    ``impact`` is the term's BM25 weight, normalized by the total weight of the entry's terms, so
    a single threshold between 0 and 1 works for entries of any length.
    """
    postings = materialize(count_by(words, "entry", "term", name="uses"), "postings")
    term_freq = F.col("uses")
    doc_freq = F.col("n_holders")
    by_entry = Window.partitionBy("entry")
    n_entries, n_words = postings.agg(
        F.count_distinct("entry"), F.sum(term_freq)
    ).first()
    idf = F.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (
        1 - b + b * F.sum(term_freq).over(by_entry) * n_entries / (n_words or 1)
    )
    return (
        lookup(postings, count_by(postings, "term", name="n_holders"), ["term"])
        .withColumn("weight", idf * term_freq * (k1 + 1) / (term_freq + length_norm))
        .select(
            "entry",
            "term",
            (F.col("weight") / F.sum("weight").over(by_entry)).alias("impact"),
        )
    )


class BlockMaxIndex:
    """An in-memory index built from parallel arrays of entry ids, term hashes and impacts.

    A query is a set of terms. Its score for an entry is the sum of their impacts in that entry.
    """

    def __init__(self, entries: np.ndarray, hashes: np.ndarray, impacts: np.ndarray):
        self._n_ranges = entries.max(initial=0) // _ENTRIES_PER_RANGE + 1
        self._stride = self._n_ranges * _ENTRIES_PER_RANGE

        # Assign term ids in descending order of document frequency.
        vocabulary, terms, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        freq_order = np.argsort(-doc_freqs, kind="stable")
        self._vocabulary = pa.array(vocabulary[freq_order])
        keys = np.argsort(freq_order)[terms] * self._stride + entries
        order = np.argsort(keys)
        self._postings = keys[order]
        self._impacts = np.ceil(impacts[order] * _FULL_SCORE).astype(np.int64)
        terms, self._entries = np.divmod(self._postings, self._stride)

        starts = np.flatnonzero(is_run_start(self._postings // _ENTRIES_PER_RANGE))
        self._blocks = self._postings[starts] // _ENTRIES_PER_RANGE
        self._block_bounds = np.append(starts, len(self._postings))
        self._block_max = np.maximum.reduceat(self._impacts, starts)
        self._n_blocks = np.bincount(terms[starts])
        self._first_block = lengths_to_offsets(self._n_blocks)[:-1]
        self._term_max = np.maximum.reduceat(self._block_max, self._first_block)

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 for out-of-vocabulary words."""
        return pc.index_in(hashes, self._vocabulary).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score: float
    ) -> Iterator[Hits]:
        """Yield all (query, entry, score) hits that reach ``min_score``, given each query's terms."""
        threshold = max(1, round(min_score * _FULL_SCORE))
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[is_run_start(pairs)]
        batch_ids = (pairs >> 32) // max(1, _LANES_AT_ONCE // self._n_ranges)
        for batch in np.split(pairs, np.flatnonzero(is_run_start(batch_ids)))[1:]:
            offset = batch[0] >> 32
            lanes, blocks = self._live_blocks(
                (batch >> 32) - offset, batch & 0xFFFFFFFF, threshold
            )
            for hit_queries, entries, scores in self._wand(lanes, blocks, threshold):
                yield hit_queries + offset, entries, np.minimum(
                    scores / _FULL_SCORE, 1.0
                )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of each *lane* (query, entry range) that may reach the threshold.

        A query's most frequent terms are non-essential while their maximum impacts sum to less
        than half the threshold. Their long posting lists are probed only for the candidate lanes
        produced by the essential terms.
        """
        max_impacts = self._term_max[terms]
        is_nonessential = (
            2 * segmented_cumsum(max_impacts, is_run_start(queries)) < threshold
        )
        n_queries = queries[-1] + 1
        essential = terms[~is_nonessential]
        parent_idx, blocks = expand_ranges(
            self._first_block[essential], self._n_blocks[essential]
        )
        lanes = (
            queries[~is_nonessential][parent_idx] * self._n_ranges
            + self._blocks[blocks] % self._n_ranges
        )
        upper_bounds = np.bincount(
            lanes, self._block_max[blocks], n_queries * self._n_ranges
        )
        slack = np.bincount(
            queries[is_nonessential], max_impacts[is_nonessential], n_queries
        )
        candidates = np.flatnonzero(
            upper_bounds + np.repeat(slack, self._n_ranges) >= threshold
        )

        n_probes = np.bincount(queries[is_nonessential], minlength=n_queries)
        query_ids, ranges = np.divmod(candidates, self._n_ranges)
        parent_idx, term_idx = expand_ranges(
            lengths_to_offsets(n_probes)[query_ids], n_probes[query_ids]
        )
        probe_keys = (
            terms[is_nonessential][term_idx] * self._n_ranges + ranges[parent_idx]
        )
        block_idx = np.minimum(
            np.searchsorted(self._blocks, probe_keys), len(self._blocks) - 1
        )
        exists = self._blocks[block_idx] == probe_keys
        lanes = np.append(lanes, candidates[parent_idx[exists]])
        blocks = np.append(blocks, block_idx[exists])
        is_candidate = np.bincount(lanes, self._block_max[blocks])[lanes] >= threshold
        return lanes[is_candidate], blocks[is_candidate]

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[Hits]:
        """Run WAND in every lane, with one cursor per block.

        The pivot is the first entry at which the cumulative block maxima reach the threshold. It
        is scored if no cursor precedes it; otherwise the preceding cursors advance to it.
        """
        cursors = self._block_bounds[blocks]
        while len(lanes):
            order = np.argsort(lanes * self._stride + self._entries[cursors])
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            is_start = is_run_start(lanes)
            starts = np.flatnonzero(is_start)
            lane_idx = np.cumsum(is_start) - 1
            may_reach_threshold = (
                segmented_cumsum(self._block_max[blocks], is_start) >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(may_reach_threshold, entries, self._stride), starts
            )
            is_scored = entries[starts] == pivots
            scores = np.add.reduceat(
                self._impacts[cursors] * (entries == pivots[lane_idx]), starts
            )
            is_hit = is_scored & (scores >= threshold)
            yield lanes[starts[is_hit]] // self._n_ranges, pivots[is_hit], scores[
                is_hit
            ]

            skips = np.maximum((pivots + is_scored)[lane_idx] - entries, 0)
            cursors = np.searchsorted(self._postings, self._postings[cursors] + skips)
            is_active = cursors < self._block_bounds[blocks + 1]
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
