"""Benchmark decontamination: detect training documents that leak benchmark items.

Questions and answers are indexed separately with BM25. Each document passage is run as a query,
and each candidate item is verified by the exact n-gram overlap of its question and answer with the
document. An item's retrieval threshold is a lower bound on the score of any leak of that item, so
the results match brute-force verification of every item.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    expand_ranges,
    segmented_cumsum,
    is_run_start,
    window_hashes,
)
from stargauge.llm.blocks import Columns, block_column, map_blocks
from stargauge.llm.bm25 import BlockMaxIndex, compute_posting_weights
from stargauge.llm.documents import join_findings, document_key, temp_column_name
from stargauge.llm.words import ALPHANUMERIC, Words
from stargauge.operators.relational import union_all
from stargauge.scratch import materialize

INDEX_BYTES = 16 << 20
_ITEM_FIELDS = ("question", "answer")
_LEAK_SCHEMA = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


class LeakRules(NamedTuple):
    """Parameters for candidate retrieval and leak verification.

    Passages have ``passage_words`` words and overlap by half. A question or answer longer than
    half a passage is indexed in parts, so each part fits in one passage at any offset.

    The overlap of a question or answer is the fraction of its words covered by phrases (n-grams of
    ``phrase_words`` words) that also occur in the document. An item has leaked if either overlap
    reaches ``min_overlap``, and at least ``min_words`` words or 80% of the item overlap in total.
    """

    passage_words: int = 128
    phrase_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 13

    def has_leaked(self, overlap_counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Check the leak thresholds. Both arguments are word counts given as (question, answer)."""
        total = overlap_counts.sum(axis=0)
        has_enough_words = (total >= self.min_words) | (
            5 * total >= 4 * lengths.sum(axis=0)
        )
        has_min_overlap = (overlap_counts / np.maximum(lengths, 1)).max(
            axis=0
        ) >= self.min_overlap
        return (total > 0) & has_enough_words & has_min_overlap


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _assign_parts(words: Words, rules: LeakRules) -> np.ndarray:
    """Return each word's part index, splitting texts evenly into parts of at most half a passage."""
    rows, positions = expand_ranges(0, words.counts)
    n_parts = -(-words.counts // (rules.passage_words // 2))
    return positions * n_parts[rows] // words.counts[rows]


class _IndexShard:
    """An index shard with postings for retrieval and phrase hashes for verification."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items = items.sort_by("item")
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in _ITEM_FIELDS]
        )
        words = _words(texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel()))
        hashes = words.hashes()
        word_fields = words.owners()
        self._sizes = words.counts.reshape(-1, 2).T

        self._widths = np.minimum(words.counts, rules.phrase_words)
        phrase_fields, starts = expand_ranges(
            words.bounds[:-1], words.counts - self._widths + (words.counts > 0)
        )
        widths = self._widths[phrase_fields]
        self._phrase_bounds = np.searchsorted(
            phrase_fields, np.arange(len(words.bounds))
        )
        self._phrases = np.zeros(len(starts), np.uint64)
        self._phrases_by_width = {}
        for width in np.unique(widths):
            self._phrases[widths == width] = window_hashes(hashes, width)[
                starts[widths == width]
            ]
            self._phrases_by_width[width] = pa.array(
                np.unique(self._phrases[widths == width])
            )
        is_indexed = self._searched_sides()
        self._searched_phrases = pa.array(
            np.unique(self._phrases[is_indexed[phrase_fields]])
        )

        keys = ("item", "side", "part", "term")
        postings = postings.sort_by([(name, "ascending") for name in keys])
        self._terms = postings["term"].to_numpy().view(np.uint64)
        self._impacts = postings["impact"].to_numpy()
        self._entries = (
            np.cumsum(is_run_start(*(postings[key].to_numpy() for key in keys[:3]))) - 1
        )
        is_entry_start = is_run_start(word_fields, _assign_parts(words, rules))
        entries = np.cumsum(is_entry_start) - 1
        entry_fields = word_fields[is_entry_start]
        self._item_of_entry = entry_fields // 2
        posting_items = self._item_of_entry[self._entries]
        self._posting_bounds = np.searchsorted(posting_items, np.arange(len(items) + 1))

        # Split each term's impact across its occurrences, so summed word impacts are a lower bound.
        order = np.lexsort((hashes.view(np.int64), entries))
        word_impacts = np.zeros(len(hashes))
        posting_idx = np.cumsum(is_run_start(entries[order], hashes[order])) - 1
        word_impacts[order] = (self._impacts / np.bincount(posting_idx))[posting_idx]
        min_scores = (
            _min_phrase_scores(word_impacts, entries, starts, widths)
            * is_indexed[word_fields]
        )
        thresholds = self._least_scores(min_scores, word_fields)
        # Normalize impacts by each item's threshold so one search threshold works for all items.
        mask = is_indexed[entry_fields[self._entries]]
        impacts = self._impacts[mask] / thresholds[posting_items[mask]]
        self._index = BlockMaxIndex(
            self._entries[mask], self._terms[mask], np.minimum(impacts, 1)
        )

    def _searched_sides(self) -> np.ndarray:
        """Return a mask of the question and answer fields to index for retrieval.

        A short field such as "yes" matches too many documents. It is skipped if a leak also
        requires a phrase from the longer field, since that phrase retrieves the item.
        """
        is_shorter = np.arange(2)[:, None] == self._sizes.argmin(axis=0)
        can_leak_alone = self._rules.has_leaked(self._sizes * is_shorter, self._sizes)
        return (
            ~is_shorter | can_leak_alone | (self._sizes >= self._rules.phrase_words)
        ).T.ravel()

    def _least_scores(
        self, min_scores: np.ndarray, word_fields: np.ndarray
    ) -> np.ndarray:
        """Return a per-item lower bound on the best passage score of any document that leaks it.

        The phrases of a leak may all occur in different passages. However, phrases scoring below
        this bound cover too few words to count as a leak, even when combined.
        """
        order = np.lexsort((min_scores, word_fields // 2))
        items, fields = np.divmod(word_fields[order], 2)
        counts = np.array(
            [segmented_cumsum(1 * (fields == n), is_run_start(items)) for n in (0, 1)]
        )
        is_leak = self._rules.has_leaked(counts, self._sizes[:, items])
        thresholds = np.ones(len(self._ids))
        np.minimum.at(thresholds, items[is_leak], min_scores[order][is_leak])
        return thresholds

    def find_leaks(self, block: pa.RecordBatch) -> Columns:
        words = _words(block["text"])
        hashes = words.hashes()
        stride = self._rules.passage_words // 2
        rows, passage_idx = expand_ranges(
            0, np.maximum((words.counts - 1) // stride, words.counts > 0)
        )
        starts = words.bounds[rows] + passage_idx * stride
        ends = np.minimum(starts + 2 * stride, words.bounds[rows + 1])

        # Only words in a matched phrase contribute to overlap, so queries can omit the rest.
        doc_phrases, matched_positions = self._find_phrases(words, hashes)
        terms = self._index.terms_of(hashes[matched_positions])
        offsets = np.searchsorted(matched_positions, starts)
        n_terms = np.searchsorted(matched_positions, ends) - offsets
        query_passages = np.flatnonzero(n_terms)
        queries, positions = expand_ranges(
            offsets[query_passages], n_terms[query_passages]
        )
        candidates = defaultdict(set)
        for hit_queries, entries, _ in self._index.search(
            queries, terms[positions], 1.0
        ):
            pairs = (
                rows[query_passages[hit_queries]].tolist(),
                self._item_of_entry[entries].tolist(),
            )
            for row, item in zip(*pairs, strict=True):
                candidates[row].add(item)

        leaks = [[] for _ in words.counts]
        for row, items in candidates.items():
            verified = {
                item: overlaps
                for item in items
                if (overlaps := self._verify(item, doc_phrases[row]))
            }
            if verified:
                span = slice(*np.searchsorted(rows, [row, row + 1]))
                passages, positions = expand_ranges(
                    starts[span], ends[span] - starts[span]
                )
                for item, score in self._best_scores(
                    verified, passages, hashes[positions]
                ):
                    leaks[row].append((self._ids[item], score, *verified[item]))
        return {"leaks": leaks}

    def _find_phrases(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return matched phrases per document and the word positions covered by indexed phrases."""
        doc_phrases = defaultdict(set)
        is_covered = np.zeros(len(hashes), bool)
        for width, phrases in self._phrases_by_width.items():
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(np.asarray(pc.is_in(windows, phrases)))
            rows = np.searchsorted(words.bounds, positions, side="right") - 1
            is_within_doc = positions + width <= words.bounds[rows + 1]
            positions = positions[is_within_doc]
            rows = rows[is_within_doc]
            for row, phrase in zip(
                rows.tolist(), windows[positions].tolist(), strict=True
            ):
                doc_phrases[row].add(phrase)
            is_indexed = np.asarray(
                pc.is_in(windows[positions], self._searched_phrases)
            )
            is_covered[positions[is_indexed, None] + np.arange(width)] = True
        return doc_phrases, np.flatnonzero(is_covered)

    def _verify(self, item: int, doc_phrases: set[int]) -> list[float | None] | None:
        """Return the item's question and answer overlaps, or None if it has not leaked."""
        start, answer_start, end = self._phrase_bounds[2 * item : 2 * item + 3].tolist()
        phrases = self._phrases[start:end].tolist()
        if doc_phrases.isdisjoint(phrases):
            return None
        matches = np.split(
            np.array([phrase in doc_phrases for phrase in phrases]),
            [answer_start - start],
        )
        counts = np.array(
            list(
                map(
                    _count_covered_words, matches, self._widths[2 * item : 2 * item + 2]
                )
            )
        )
        lengths = self._sizes[:, item]
        overlaps = [
            n / length if length else None
            for n, length in zip(counts, lengths, strict=True)
        ]
        return overlaps if self._rules.has_leaked(counts, lengths) else None

    def _best_scores(
        self, items: Iterable[int], passages: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield each item with its highest BM25 score over all (passage, entry) pairs."""
        order = np.lexsort((passages, hashes))
        order = order[is_run_start(hashes[order], passages[order])]
        passages, hashes = passages[order], hashes[order]
        for item in items:
            span = slice(*self._posting_bounds[item : item + 2])
            starts, ends = (
                hashes.searchsorted(self._terms[span], side)
                for side in ("left", "right")
            )
            postings, matches = expand_ranges(starts, ends - starts)
            pairs = passages[matches] << 32 | self._entries[span][postings]
            pairs = np.unique(pairs, return_inverse=True)[1]
            yield item, round(
                np.bincount(pairs, self._impacts[span][postings]).max(), 6
            )


def _min_phrase_scores(
    word_impacts: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Return a per-word lower bound on the score of a passage with any phrase covering that word."""
    phrases, positions = expand_ranges(starts, widths)
    # If a phrase spans several entries, at least one of them scores the mean or higher.
    n_entries = entries[starts + widths - 1] - entries[starts] + 1
    min_scores = np.ones(len(word_impacts))
    np.minimum.at(
        min_scores,
        positions,
        (np.bincount(phrases, word_impacts[positions]) / n_entries)[phrases],
    )
    return min_scores


def _count_covered_words(is_found: np.ndarray, width: int) -> int:
    return np.count_nonzero(np.convolve(is_found, np.ones(width, int))) if width else 0


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``.

    The answer is the text after the last question mark. An item without one is treated as a
    completion task, and its answer is the last third of its words.
    """
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    n_question_words = F.size(words) - F.floor(F.size(words) / 3)
    suffix = F.substring_index("text", "?", -1)
    has_question_mark = F.col("text").contains("?")
    return items.select(
        "item_id",
        F.when(has_question_mark, F.left("text", F.length("text") - F.length(suffix)))
        .otherwise(F.array_join(F.slice(words, 1, n_question_words), " "))
        .alias("question"),
        F.when(has_question_mark, suffix)
        .otherwise(
            F.array_join(F.slice(words, n_question_words + 1, F.size(words)), " ")
        )
        .alias("answer"),
    )


def _explode_words(rules: LeakRules, block: pa.RecordBatch) -> Columns:
    """Explode a block of questions and answers into one row per word, with its part index."""
    words = _words(block["text"])
    rows = words.owners()
    return {
        "item": block["item"].take(rows),
        "side": block["side"].take(rows),
        "part": _assign_parts(words, rules),
        "term": words.hashes().view(np.int64),
    }


def _iter_shard_searches(
    items: DataFrame, rules: LeakRules, n_shards: int
) -> Iterator[Column]:
    """Yield a column of the leaks in ``text`` per index shard, collecting each shard lazily."""
    texts = items.select(
        "item", F.posexplode(F.array(*_ITEM_FIELDS)).alias("side", "text")
    )
    schema = "item long, side int, part long, term long"
    words = map_blocks(texts, partial(_explode_words, rules), schema)
    index = compute_posting_weights(
        words.withColumn("entry", F.struct("item", "side", "part"))
    )
    index = materialize(index.select("entry.*", "term", "impact"), "index")
    for shard_id in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_id
        shard = _IndexShard(
            items.filter(in_shard).toArrow(), index.filter(in_shard).toArrow(), rules
        )
        text = F.make_valid_utf8("text")
        yield block_column(shard.find_leaks, f"leaks array<{_LEAK_SCHEMA}>", text=text)[
            "leaks"
        ]


def _with_leaks(
    docs: DataFrame, name: str, items: DataFrame, rules: LeakRules, index_bytes: int
) -> DataFrame:
    """Add each document's leaks as the column ``name``.

    The last shard is searched inline. Results from earlier shards are materialized and joined.
    """
    if rules.phrase_words > rules.passage_words // 2 + 1:
        raise ValueError("passages must overlap enough to hold every phrase whole")
    fields = (
        F.coalesce(F.make_valid_utf8(field), F.lit("")).alias(field)
        for field in _ITEM_FIELDS
    )
    items = items.select(F.col("item_id").cast("long"), *fields).distinct()
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    n_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / index_bytes)
    searches = _iter_shard_searches(items, rules, n_shards)
    if n_shards == 1:
        return docs.withColumn(name, F.sort_array(next(searches)))

    def materialize_leaks(leaks: Column) -> DataFrame:
        shard_leaks = docs.select(document_key().alias("key"), leaks.alias("leaks"))
        return materialize(
            shard_leaks.select("key", F.explode("leaks").alias("leak")), "leaks"
        )

    earlier_leaks = union_all(
        materialize_leaks(next(searches)) for _ in range(n_shards - 1)
    )
    earlier_leaks = earlier_leaks.groupBy("key").agg(F.collect_set("leak").alias(name))
    leaks = F.sort_array(F.concat(F.coalesce(name, F.array()), next(searches)))
    return join_findings(docs, document_key(), earlier_leaks).withColumn(name, leaks)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` array to ``docs``, and a ``contaminated`` flag set when it is non-empty.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Each leak holds the
    ``item_id``, the highest BM25 ``score`` of either field, and the ``question_overlap`` and
    ``answer_overlap``, which are null for a field with no words. Matching ignores case and ASCII
    punctuation.

    Null or empty texts and items never match, and long ones are not truncated. Items are
    deduplicated, and each row of ``docs`` is evaluated independently, regardless of its id. Score
    and overlap thresholds are inclusive. If ``items`` is empty, no document is flagged. The two
    output columns overwrite columns of the same names, and all others pass through.

    The index is broadcast one shard at a time, each covering about ``index_bytes`` of items and
    requiring one pass over the documents. The shard size does not affect results.
    """
    temp_col = temp_column_name()
    annotated = _with_leaks(docs, temp_col, items, rules, index_bytes)
    return annotated.withColumns(
        {"leaks": F.col(temp_col), "contaminated": F.size(temp_col) > 0}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would flag, preserving all input columns."""
    temp_col = temp_column_name()
    return (
        _with_leaks(docs, temp_col, items, rules, index_bytes)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )
