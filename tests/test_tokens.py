import random
from collections import defaultdict

import pytest

from stargauge.functions.text import bigrams, tokenize_text, strip_accents
from stargauge.operators.tokens import mask_stopwords, regroup_tokens, remove_stopwords
from tests.support import NO_BROADCAST, assert_rows_equal, create_df, settings


def test_tokenize_splits_only_on_listed_punctuation_and_spaces(spark):
    expected = [
        ('\t"Wi-Fi"\r\n(CHẬM)  ồn... \t', ["wi", "fi", "chậm", "ồn"]),
        ("50% a&b it's a\tb c\u00a0d", ["50%", "a&b", "it's", "a\tb", "c\u00a0d"]),
        ("Ê E\u0302", ["ê", "e\u0302"]),
        ("?!", []),
    ]
    texts_df = create_df(spark, [row[:1] for row in expected], "text string")
    assert_rows_equal(texts_df.select("text", tokenize_text("text")), expected)


def test_bigrams_of_short_arrays(spark):
    df = create_df(spark, [([],), (["a"],), (["a", None, "b"],)], "words array<string>")
    expected_bigrams = [{"first": "a", "second": None}, {"first": None, "second": "b"}]
    assert_rows_equal(df.select(bigrams(df.words)), [([],), ([],), (expected_bigrams,)])


def test_accents_are_removed_in_both_unicode_forms(spark):
    words_df = create_df(spark, [("đẹp",), ("đe\u0323p",), ("dep",)], "word string")
    assert_rows_equal(words_df.select(strip_accents("word")), [("dep",)] * 3)


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline list", "joined list"])
def test_mask_stopwords_replaces_exact_matches_with_null(spark, max_inline):
    stopwords = [
        ("a",),
        ("a",),
        ("B",),
        (" c",),
        (None,),
        ("",),
        ("it's",),
        ("\\",),
        ("${x}",),
    ]
    token_rows = [(["a", "b", "a", "c"],)] * 2 + [
        (["it's", "\\", "${x}"],),
        (["d"],),
        ([],),
        (None,),
    ]
    masked_df = mask_stopwords(
        create_df(spark, token_rows, "pieces array<string>"),
        "pieces",
        create_df(spark, stopwords, "stopwords"),
        max_inline,
    )
    assert_rows_equal(
        masked_df, [([None, "b", None, "c"],)] * 2 + [([None] * 3,), *token_rows[3:]]
    )


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline list", "joined list"])
def test_remove_stopwords_preserves_order_and_duplicates(spark, max_inline):
    edge_case_tokens = [
        "--",
        "/*",
        '"',
        "`",
        "\x00",
        "a\nb",
        "\U0001f600",
        ":x",
        "?",
        "{x}",
        "%_",
    ]
    tokens_df = create_df(
        spark,
        [(["z", *edge_case_tokens, "b", "z"],), (edge_case_tokens,)],
        "pieces array<string>",
    )
    stopwords_df = create_df(
        spark, [(token,) for token in edge_case_tokens], "stopwords"
    )
    assert_rows_equal(
        remove_stopwords(tokens_df, "pieces", stopwords_df, max_inline),
        [(["z", "b", "z"],), ([],)],
    )


@pytest.mark.parametrize(
    ("max_pooled_rows", "max_inline"),
    [(10**6, 100), (10, 100), (10, 1)],
    ids=["pooled", "hot keys counted", "hot keys joined"],
)
def test_regroup_tokens_sorts_all_tokens_per_key(
    spark, monkeypatch, max_pooled_rows, max_inline
):
    monkeypatch.setattr("stargauge.operators.tokens._MAX_INLINE_KEYS", max_inline)
    rng = random.Random(2)
    keys = ["hot"] * 40 + [None] * 20 + [str(i) for i in range(60)]
    words = ["a", "ab", "a&", "\tz", "é", "\uffee", "\U0001f600"]
    rows = [(rng.choice(keys), rng.choices(words, k=i % 5)) for i in range(600)]
    rows += [("silent", [])] * 30 + [("quiet", [])]
    tokens_by_key = defaultdict(list)
    for key, tokens in rows:
        tokens_by_key[key] += tokens
    with settings(spark, NO_BROADCAST):
        tokens_df = create_df(spark, rows, "id string, tokens array<string>")
        assert_rows_equal(
            regroup_tokens(tokens_df, ["id"], "review", max_pooled_rows),
            [
                (key, ",".join(sorted(tokens)))
                for key, tokens in tokens_by_key.items()
                if tokens
            ],
        )
