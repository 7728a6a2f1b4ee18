import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.llm import bm25
from stargauge.llm.decontamination import drop_contaminated, find_leaks, split_items
from stargauge.llm.queries import bm25_decontamination
from stargauge.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (2.2 * term_freq / (term_freq + length_norm))
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(query))
            yield (query_id, entry_id), score / sum(weights.values())


def test_block_max_wand_matches_exhaustive_scoring(spark, monkeypatch):
    monkeypatch.setattr(bm25, "_LANES_AT_ONCE", 500)
    rng = random.Random(1)

    def make_term_lists(count, max_length):
        lengths = [rng.randint(1, max_length) for _ in range(count)]
        rows = [[int(400 ** rng.random()) for _ in range(length)] for length in lengths]
        return rows, np.repeat(np.arange(count), lengths), np.concatenate(rows)

    (entries, *entry_columns), (queries, query_ids, query_terms) = make_term_lists(
        300, 25
    ), make_term_lists(80, 90)
    terms_df = create_df(
        spark, zip(*entry_columns, strict=True), "entry long, term long"
    )
    postings = bm25.compute_posting_weights(terms_df).toArrow()
    index = bm25.BlockMaxIndex(*(column.to_numpy() for column in postings.columns))
    term_ids = index.terms_of(query_terms)
    expected = dict(reference_bm25_scores(entries, queries))
    for min_score in (0.05, 0.3, 0.6, 1.0):
        hits = index.search(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0], min_score
        )
        actual = [
            (tuple(pair), score)
            for batch in hits
            for *pair, score in zip(*batch, strict=True)
        ]
        assert len(actual) == len(dict(actual)) > 0
        assert {
            pair for pair in expected if expected[pair] >= min_score - 1e-12
        } <= set(dict(actual))
        assert all(
            score >= min_score and abs(score - expected[pair]) < 1e-4
            for pair, score in actual
        )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized(table):
        rows = collect_rows(read_corpus_table(spark, sample_dir, table))
        return [(n, " ".join(re.findall(r"\w+", text.lower()))) for n, text, *_ in rows]

    items = read_normalized("benchmark")
    expected_leaks = [
        (n, [str(i) for i, item in items if item in text])
        for n, text in read_normalized("documents")
    ]
    assert any(item_ids for _, item_ids in expected_leaks)
    assert_rows_equal(
        bm25_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated", "leaked_items"
        ),
        [(n, bool(item_ids), ",".join(item_ids)) for n, item_ids in expected_leaks],
    )


def test_question_and_answer_leaks_match_for_single_and_sharded_index(spark):
    question = random_text(1, 30)
    answer = random_text(2, 10)
    essay = random_text(3, 500)
    items = [(1, question, answer)] * 2 + [
        (2, essay, None),
        (None, random_text(4, 20), "42"),
    ]
    items += [
        (3, None, None),
        (4, "", "?"),
        *((n, random_text(n, 20), "yes") for n in range(10, 30)),
    ]
    texts = [
        f"{random_text(5, 200_000)} {question.upper()}?\n({answer}) {random_text(6, 57)}",
        f"{random_text(7, 110)} {question} {random_text(8, 90)}",
        " ".join(sorted(f"{question} {answer}".split())),
        answer,
        replace_random_words(essay, 1, 10),
        f"{random_text(4, 20)}: 42",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, question)])
    )
    result_df = find_leaks(docs, create_df(spark, items, ITEMS_SCHEMA))
    leaks_df = result_df.select("doc_id", F.inline("leaks"))
    assert_rows_equal(
        leaks_df.select(
            "doc_id", "item_id", F.round("question_overlap", 1), "answer_overlap"
        ),
        [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (4, 2, 1.0, None), (5, None, 1.0, 1.0)]
        + [(None, 1, 1.0, 0.0)],
    )
    sharded_df = find_leaks(
        docs.union(docs), create_df(spark, items, ITEMS_SCHEMA), index_bytes=2000
    )
    assert_rows_equal(
        sharded_df.select("doc_id", F.inline("leaks")), collect_rows(leaks_df) * 2
    )
    clean_df = drop_contaminated(docs, create_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(
        clean_df.select("doc_id"), [(n,) for n in (2, 3, *range(6, len(texts)))]
    )


def test_flags_full_answer_or_half_question_as_leak(spark):
    question = random_text(1, 40)
    answer = random_text(2, 14)
    question_words = question.split()
    scattered = f" {random_text(3, 300)} ".join(
        " ".join(question_words[i : i + 5]) for i in range(0, 40, 10)
    )
    texts = [
        answer,
        " ".join(question_words[10:30]),
        scattered,
        " ".join(question_words[10:29]),
    ]
    docs = documents(spark, list(enumerate(texts)))
    result_df = find_leaks(
        docs, create_df(spark, [(1, question, answer)], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", F.inline("leaks")).drop("item_id", "score"),
        [(0, 0.0, 1.0), (1, 0.5, 0.0), (2, 0.5, 0.0)],
    )


def test_find_leaks_matches_brute_force_verification(spark):
    rng = random.Random(2)

    def sample_skewed_words(length):
        return [f"w{int(300 ** rng.random())}" for _ in range(length)]

    def count_overlapping_words(field, text):
        ngram_size = min(5, len(field))
        starts = range(len(field) - ngram_size + 1)
        match_starts = [
            i
            for i in starts
            if f" {' '.join(field[i : i + ngram_size])} " in f" {text} "
        ]
        return len({i + offset for i in match_starts for offset in range(ngram_size)})

    lengths = [0, 1, 3, 5, 14, 30, 150]
    items = [
        (sample_skewed_words(q_len), sample_skewed_words(a_len))
        for q_len in lengths
        for a_len in lengths
    ]
    texts = []
    for fields in items * 8:
        words = []
        for field in rng.choices(fields, k=3):
            start = rng.randint(0, len(field) // 2)
            words += field[start : start + rng.randint(1, len(field) + 1)]
            words += sample_skewed_words(rng.choice([0, 3, 200]))
        texts.append(" ".join(words))
    expected = []
    for (doc_id, text), (item_id, fields) in product(
        enumerate(texts), enumerate(items)
    ):
        counts = [count_overlapping_words(field, text) for field in fields]
        ratios = [
            c / len(field) if field else None
            for c, field in zip(counts, fields, strict=True)
        ]
        has_min_overlap = sum(counts) >= 13 or 5 * sum(counts) >= 4 * sum(
            map(len, fields)
        )
        if has_min_overlap and max(ratio or 0 for ratio in ratios) >= 0.5:
            expected.append((doc_id, item_id, *ratios))
    assert len(expected) > 100
    rows = [(n, *map(" ".join, fields)) for n, fields in enumerate(items)]
    result_df = find_leaks(
        documents(spark, list(enumerate(texts))), create_df(spark, rows, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", F.inline("leaks")).drop("score"), expected
    )


def test_detects_benchmark_item_at_any_offset(spark):
    item = random_text(1, 64)
    rows = [
        (n, f"{random_text(2, n)} {item} {random_text(3, n % 3)}") for n in range(140)
    ]
    items = split_items(create_df(spark, [(1, item)], SCHEMAS["benchmark"]))
    scores = find_leaks(documents(spark, rows), items).select("leaks.score")
    assert collect_rows(scores) == [([1.0],)] * 140


def test_splits_items_at_last_question_mark_or_last_third(spark):
    rows = [
        (1, "Why? How many? Two."),
        (2, "a b\nc d e f"),
        (3, "one"),
        (4, ""),
        (5, None),
    ]
    assert_rows_equal(
        split_items(create_df(spark, rows, SCHEMAS["benchmark"])),
        [
            (1, "Why? How many?", " Two."),
            (2, "a b c d", "e f"),
            (3, "one", ""),
            (4, "", ""),
        ]
        + [(5, None, None)],
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, random_text(1, 30))])
    items = create_df(spark, [(1, "a", "b")], ITEMS_SCHEMA)
    assert collect_rows(
        find_leaks(docs, create_df(spark, [], ITEMS_SCHEMA)).select("contaminated")
    ) == [(False,)]
    assert collect_rows(find_leaks(documents(spark, []), items)) == []
