import hashlib

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from stargauge.llm import documents as document_tools
from stargauge.llm.queries import suffix_automaton_dedup
from stargauge.llm.substrings import ShardingConfig, remove_repeated_spans
from stargauge.llm.suffix_automaton import SuffixAutomaton
from stargauge.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def reference_substring_removal(rows, ngram_size=20):
    """Remove previously seen n-grams; return (doc_id, n_words, n_removed, text) per document."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


def collect_removal_results(deduped_df):
    rows = collect_rows(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    return sorted(
        (*id_and_counts, " ".join(split_words(text))) for *id_and_counts, text in rows
    )


@given(st.text("abc", max_size=30), st.text("abcd", max_size=20), st.integers(0, 30))
@trials(deadline=None, database=None)
def test_matching_statistics_match_brute_force_search(reference, text, first_limit):
    limits = range(first_limit, first_limit + len(text))
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in reference[:limit])
        for end, limit in enumerate(limits, 1)
    ]
    assert SuffixAutomaton(reference).matching_statistics(text, limits) == expected


def test_query_matches_reference(spark, sample_dir):
    texts = collect_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    expected = [
        (*id_and_counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, deduped_text in reference_substring_removal(texts)
    ]
    assert_rows_equal(suffix_automaton_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(300, 2, 500), ShardingConfig(5000, 0, 500)],
)
def test_result_is_independent_of_sharding_config(spark, monkeypatch, sharding):
    if not sharding.broadcast_shards:
        monkeypatch.setattr(document_tools, "BROADCAST_BYTES", 0)
    long_text = random_text(1, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 150),
        f"{random_text(2, 1500)} " * 3,
        "a " * 21,
        "b " * 20,
    ]
    texts += [
        f"{random_text(n, 30)}\n{random_text(3, 15 + n % 12)}\t{random_text(-n, 9)}x"
        for n in range(10, 90)
    ]
    texts += [random_text(n, 3000, vocabulary=2) for n in range(3)]
    rows = [((n * 37) % 101 - 50, text) for n, text in enumerate(texts)]
    docs_df = documents(spark, rows).repartition(5)
    assert collect_removal_results(
        remove_repeated_spans(docs_df, sharding=sharding)
    ) == reference_substring_removal(rows)


def test_supports_custom_ngram_size(spark):
    rows = [(n, random_text(n, 80, vocabulary=9)) for n in range(12)]
    assert collect_removal_results(
        remove_repeated_spans(documents(spark, rows), 3)
    ) == reference_substring_removal(rows, 3)


def test_handles_null_and_duplicate_ids_and_preserves_whitespace(spark):
    passage = random_text(1, 20)
    rows = [(None, passage), (1, f" {passage} "), (1, f" {passage} "), (3, None)]
    rows += [(2, f"a\n\nb {passage}\nc  d"), (2, f"e\t{passage}\n")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_removed"),
        [(None, "", 20), (2, "a\n\nb c  d", 20), (2, "e", 20), (3, None, 0)]
        + [(1, f" {passage} ", 0)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []
