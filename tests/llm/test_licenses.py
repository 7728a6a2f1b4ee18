import random
import re

import pytest

from stargauge.llm.license_templates import PHRASES, TEMPLATES, Template
from stargauge.llm.licenses import scan_licenses
from stargauge.llm.queries import license_scan
from stargauge.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold_case,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def reference_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))


def reference_phrase_matches(words):
    return sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def reference_block_matches(words, templates=TEMPLATES, min_percent=90):
    """Find matches by brute force, comparing every block with every template."""
    matches = []
    for template_id, (label, text) in enumerate(templates):
        notice, stride = reference_tokens(text), 1
        while stride < len(notice):
            stride *= 2
        for start in (i for i, word in enumerate(words) if word in notice):
            block = words[start : start + 2 * stride]
            overlap = len(set(block) & set(notice))
            if notice and 100 * overlap >= min_percent * len(set(notice)):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_id,
                        label,
                        overlap / len(set(notice)),
                    )
                )
    return sorted(matches)


def findings(scanned_df, name):
    rows = collect_rows(scanned_df.select("doc_id", name))
    return [
        (doc_id, [tuple(entry.values()) for entry in matches])
        for doc_id, matches in rows
    ]


@pytest.mark.parametrize("min_percent", [30, 75, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, min_percent):
    rng = random.Random(min_percent)

    def make_skewed_text(length_limit):
        return " ".join(
            f"w{int(40 ** rng.random())}" for _ in range(rng.randrange(length_limit))
        )

    templates = [Template(f"t{n}", make_skewed_text(20)) for n in range(40)] + [
        Template("empty", "?")
    ]
    rows = [(n, make_skewed_text(150)) for n in range(60)]
    expected = [
        (n, reference_block_matches(reference_tokens(text), templates, min_percent))
        for n, text in rows
    ]
    assert any(blocks for _, blocks in expected)
    scanned_df = scan_licenses(
        documents(spark, rows), templates, min_percent=min_percent
    )
    assert findings(scanned_df, "blocks") == expected


def test_query_matches_python_reference(spark, data_root):
    def summarize(text):
        words = reference_tokens(text)
        phrases = reference_phrase_matches(words)
        blocks = reference_block_matches(words)
        starts = [start for start, _ in phrases]
        phrase_labels = {label for _, label in phrases}
        labels = [
            ",".join(sorted(names))
            for names in (phrase_labels, phrase_labels | {block[3] for block in blocks})
        ]
        start_range = min(starts, default=None), max(starts, default=None)
        return (
            len(words),
            len(starts),
            *start_range,
            *labels,
            max([0.0, *(b[4] for b in blocks)]),
        )

    data_dir = str(data_root / "sf0.001")
    texts = collect_rows(read_documents(spark, data_dir).select("doc_id", "text"))
    assert_rows_equal(
        license_scan(spark, data_dir).drop("n_blocks"),
        [(n, *summarize(t)) for n, t in texts],
    )


@pytest.mark.parametrize(("n_more", "is_found"), [(0, True), (5, True), (6, False)])
def test_padded_notice_detection_is_independent_of_offset(spark, n_more, is_found):
    notice = (
        f"Licensed under the {'very ' * n_more}terms of the Apache License, Version 2.0"
    )
    rows = [(n, f"{'word ' * n}{notice}{' word' * 40}") for n in range(33)]
    actual = findings(scan_licenses(documents(spark, rows)), "blocks")
    expected = {("apache", 1.0)} if is_found else set()
    assert [{block[3:] for block in blocks} for _, blocks in actual] == [
        expected
    ] * len(rows)


def test_edge_case_rows(spark):
    wrapped_notice = "// Redistribution and use in source and binary forms, with or without\n// changes, "
    wrapped_notice += "are permitted provided that the following conditions\n// are met"
    texts = [
        *EDGE_CASE_TEXTS,
        "cc",
        "by CC-BY cc_by MIT\nLICENSE",
        "émit license",
        "mit",
        "license",
    ]
    rows = [
        *enumerate(texts),
        (None, f"{random_text(1, 30_000)} {wrapped_notice}"),
        (9, texts[9]),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert findings(scanned_df, "phrases") == [
        (n, reference_phrase_matches(reference_tokens(t))) for n, t in rows
    ]
    labels = {
        (n, block[3])
        for n, blocks in findings(scanned_df, "blocks")
        for block in blocks
    }
    assert labels == {(None, "bsd")}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []
