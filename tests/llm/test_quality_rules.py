import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stargauge.llm.quality_rules import (
    drop_low_quality,
    fit_beta_prior,
    extract_host,
    evaluate_documents,
)
from stargauge.llm.queries import host_quality_rules
from stargauge.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, collect_rows

BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    extra_texts = ["a\na\n a\n\n\n \n \na\r\na", "a", "a a a a", "a b c x a b c", "b c"]
    extra_texts.append(random_text(1, 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + extra_texts),
        (None, "no id"),
        (3, "one"),
        (3, "other text"),
    ]
    evaluated_df = evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        evaluated_df.select("doc_id", *BASE_RULE_COLUMNS),
        [(n, *reference_statistics(text)) for n, text in rows],
    )


def test_query_matches_reference(spark, sample_dir):
    texts = collect_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    evaluated_df = host_quality_rules(spark, sample_dir)
    assert_rows_equal(
        evaluated_df.select("doc_id", *BASE_RULE_COLUMNS),
        [(n, *reference_statistics(text)) for n, text in texts],
    )
    assert evaluated_df.filter("kept AND base_failed OR host_blocked").isEmpty()


def test_thresholds_are_inclusive(spark):
    repeated_span = random_text(1, 15)
    texts = [
        random_text(2, 49),
        random_text(2, 50),
        f"{repeated_span} {random_text(3, 30)} {repeated_span}",
    ]
    texts += [
        f"{repeated_span} {random_text(3, 29)} {repeated_span}",
        random_text(4, 100) + "#" * 25,
        random_text(4, 100) + "#" * 26,
    ]
    evaluated_df = evaluate_documents(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", "kept"),
        enumerate([False, True, True, False, True, False]),
    )


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark):
    failure_counts = {
        "https://www.Spam.example/a": (45, 50),
        "unlucky.example": (2, 3),
        None: (20, 21),
    }
    failure_counts |= {f"fine{n}.example": (n % 4, 30) for n in range(40)}
    rows = [
        ("short" if n < failed else random_text(n, 60), origin)
        for origin, (failed, total) in failure_counts.items()
        for n in range(total)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    evaluated_df = evaluate_documents(docs_df)
    kept_by_host = dict(
        collect_rows(evaluated_df.groupBy("host").agg(F.count_if("kept")))
    )
    assert (
        kept_by_host["spam.example"],
        kept_by_host["unlucky.example"],
        kept_by_host[None],
    ) == (0, 1, 1)
    assert kept_by_host["fine3.example"] == 27
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"),
        collect_rows(evaluated_df.filter("kept").select("doc_id")),
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    hosts = [(rng.randrange(5, 80), rng.betavariate(2, 8)) for _ in range(3000)]
    rows = [(n, sum(rng.random() < rate for _ in range(n))) for n, rate in hosts]
    prior = fit_beta_prior(create_df(spark, rows, "host_docs long, host_failures long"))
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_urls_and_source_names(spark):
    origins = ["HTTP://me@www.A.example:80/x?y", "a.example/b@c", " src1 ", "", None]
    df = create_df(spark, [(origin,) for origin in origins], "origin string")
    hosts = [host for (host,) in collect_rows(df.select(extract_host(F.col("origin"))))]
    assert hosts == ["a.example", "a.example", "src1", None, None]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(evaluate_documents(documents(spark, []))) == []
