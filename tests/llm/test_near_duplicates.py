from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stargauge.llm import documents as document_tools
from stargauge.llm import near_duplicates
from stargauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stargauge.llm.queries import minmax_near_duplicates
from stargauge.llm.shingles import ShingleSets
from stargauge.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    fold_case,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST, assert_rows_equal, collect_rows, settings


def reference_duplicate_groups(rows):
    """Group near-duplicates by computing the Jaccard similarity of every pair of shingle sets."""
    tokenized = [split_words(fold_case(text)) for _, text in rows]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    groups = [{n} for n in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs compared in each verification step."""
    counts = []
    original_confirm = near_duplicates._confirm

    def spy_confirm(pairs, *args):
        counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", spy_confirm)
    return counts


def test_query_matches_all_pairs_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_rows(read_documents(spark, data_dir).select("doc_id", "text"))
    assert_rows_equal(
        minmax_near_duplicates(spark, data_dir), reference_duplicate_groups(texts)
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(9, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "École",
        "école",
        long_text,
        replace_random_words(long_text, 1, 3000),
    ]
    texts += [
        random_text(1, 104),
        random_text(1, 79),
        random_text(2, 104),
        random_text(2, 78),
        random_text(3, 8),
        random_text(3, 7),
    ]
    rows = [*enumerate(texts), (None, random_text(1, 130)), (-5, random_text(1, 160))]
    rows += [(None, "alone"), (3, "one")]
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(groups_df, reference_duplicate_groups(rows))


def test_overlapping_buckets_match_reference_without_broadcast(
    spark, monkeypatch, compared_pairs
):
    monkeypatch.setattr(document_tools, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 40)
    words = random_text(1, 400).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    # Variants of a text absent from the input; most pairs fall just below the similarity threshold.
    texts += [replace_random_words(random_text(2, 120), seed, 2) for seed in range(90)]
    rows = list(enumerate(texts))
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(
            near_duplicate_groups(documents(spark, rows)),
            reference_duplicate_groups(rows),
        )
    assert len(compared_pairs) > 1


def test_large_groups_and_shared_passages_require_few_comparisons(
    spark, compared_pairs
):
    variants = [
        replace_random_words(random_text(1, 200), seed, 1) for seed in range(600)
    ]
    shared_prefix_texts = [
        f"{random_text(2, 100)} {random_text(seed, 30)}" for seed in range(100, 700)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(variants + shared_prefix_texts))
    )
    assert_rows_equal(
        groups_df.select("component_id"),
        [(0,)] * 600 + [(n,) for n in range(600, 1200)],
    )
    assert sum(compared_pairs) < 15 * 1200


def test_fetches_texts_once_and_only_for_pairs_with_similar_signatures(
    spark, monkeypatch
):
    fetch_counts = {"sketch": 0, "text": 0}
    original_with_both = near_duplicates._with_both

    def spy_with_both(pairs, texts, column):
        joined_df = original_with_both(pairs, texts, column)
        fetch_counts[column] += joined_df.count()
        return joined_df

    monkeypatch.setattr(near_duplicates, "_with_both", spy_with_both)
    rows = [
        (n, f"{random_text(n // 2, 100)} {random_text(1000 + n, 100)}")
        for n in range(100)
    ]
    rows += [(100, random_text(2000, 100)), (101, random_text(2000, 99))] * 20
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)), reference_duplicate_groups(rows)
    )
    assert fetch_counts["sketch"] > 10 and fetch_counts["text"] == 1


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 60)
    rows = [
        (4, text),
        (4, text),
        (4, replace_random_words(text, 1, 1)),
        (7, text),
        (None, text),
    ]
    rows += [(None, other_text), (None, other_text), (8, None), (9, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id"), [(4,), (None,), (8,), (9,)])


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    def make_text_pair(seed):
        return [
            " ".join(f"{seed}-{n}" for n in range(start, start + 3)) for start in (0, 1)
        ]

    texts = pa.array([text for seed in range(3000) for text in make_text_pair(seed)])
    signatures = ShingleSets(texts, 1).signatures(128)
    matches = signatures[::2] == signatures[1::2]
    minhash_estimates = matches[:, :128].mean(axis=1)
    min_max_estimates = np.hstack([matches[:, :64], matches[:, 128:192]]).mean(axis=1)
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
