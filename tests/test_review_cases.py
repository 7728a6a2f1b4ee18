"""Tests for review queries on synthetic inputs small enough to verify by hand."""

from math import log

from tests.support import assert_rows_equal

GOOD, BAD = "positive", "negative"
STOPWORDS = [("the",)]


def review(text, sentiment=BAD, category="C", review_id="1", aspect="A"):
    return review_id, text, aspect, category, sentiment


def test_word_ranks_break_ties_by_word_and_cumulative_share_reaches_one(query):
    reviews = [review("b the B"), review("a, c", review_id="2"), review("a")]
    reviews.append(review("z", review_id="id"))
    assert_rows_equal(
        query("word_frequencies", reviews=reviews, stopwords=STOPWORDS),
        [("a", 2, 2, 1, 0.4), ("b", 2, 1, 2, 0.8), ("c", 1, 1, 3, 1.0)],
    )


def test_distinctive_words_require_five_occurrences_and_overrepresentation(query):
    reviews = [
        review("even own " * 5),
        review("even " * 5 + "four " * 4 + "one", category="D"),
    ]
    result = query("distinctive_words_by_category", reviews=reviews)
    assert_rows_equal(result, [("C", 1, "own", 5, 0.5 * log(2))])


def test_word_polarity_includes_rare_words_in_vocabulary_size(query):
    reviews = [review("a a a a b", GOOD), review("a b b b"), review("a b c", "neutral")]
    assert_rows_equal(
        query("word_polarity", reviews=reviews), [("a", 4, 1, log(5 / 7) - log(2 / 6))]
    )


def test_typical_complaints_rank_by_most_matched_words_then_shortest_length(query):
    texts = {"9": "a b", "10": "a b", "1": "a b a", "2": "c d e z", "3": "y"}
    reviews = [review(text, review_id=review_id) for review_id, text in texts.items()]
    assert_rows_equal(
        query("typical_complaints", reviews=[*reviews, review("y y y", GOOD)]),
        [
            ("C", 1, "2", 3, 4),
            ("C", 2, "10", 2, 2),
            ("C", 3, "9", 2, 2),
            ("C", 4, "1", 2, 3),
        ],
    )


def test_phrases_split_on_stopwords_but_not_punctuation(query):
    reviews = [review("cold the room. Dirty"), review("la la la", GOOD)]
    assert_rows_equal(
        query("top_phrases_by_category", reviews=reviews, stopwords=STOPWORDS),
        [("C", BAD, 1, "room dirty", 1), ("C", GOOD, 1, "la la", 2)],
    )


def test_compound_words_require_five_occurrences_in_same_order(query):
    reviews = [review("a b")] * 5 + [review("b a")] * 4 + [review("b the a")]
    result = query("compound_words", reviews=reviews, stopwords=STOPWORDS)
    assert_rows_equal(result, [("a b", 5, log(5 * 9 / 25))])


def test_duplicate_stopwords_do_not_inflate_removal_counts(query):
    stopwords = [("the",), ("the",), ("The",), ("the end",), (None,)]
    reviews = [review("The the end"), review("the", review_id="2")]
    assert_rows_equal(
        query("stopword_list_audit", reviews=reviews, stopwords=stopwords),
        [("the", 2, 3, 2), ("The", 1, 0, 0), ("the end", 1, 0, 0)],
    )


def test_sentiment_totals_count_cleaned_rows_of_any_sentiment(query):
    reviews = [review("a"), review("b"), review("a", None), review("the", GOOD)]
    reviews += [review("a", GOOD, "D"), review("a", category="")]
    metrics = {"C": (2, 0, 1, 0.5), "D": (1, 1, 0, 0.0), None: (3, 1, 1, 1 / 3)}
    assert_rows_equal(
        query("label_sentiment_totals", reviews=reviews, stopwords=STOPWORDS),
        [
            (category, aspect, *row)
            for category, row in metrics.items()
            for aspect in ("A", None)
        ],
    )


def test_label_conflicts_require_exact_opposite_sentiments_for_same_category_and_aspect(
    query,
):
    reviews = [review("a"), review("a"), review("A", GOOD), review("b", "neutral")]
    reviews += [review("a", BAD, "D"), review("a", "Positive", "D")]
    reviews.append(review("a", GOOD, "D", aspect="B"))
    assert_rows_equal(
        query("review_label_conflicts", reviews=reviews), [("1", "C", "A", 1, 2, 2)]
    )


def test_complaint_cooccurrence_deduplicates_and_reports_both_directions(query):
    complaints = ["1C", "1C", "1D", "2C", "3E"]
    reviews = [
        review("a", BAD, category, review_id) for review_id, category in complaints
    ]
    assert_rows_equal(
        query(
            "complaints_that_come_together",
            reviews=[*reviews, review("a", GOOD, "D", "2")],
        ),
        [("C", "D", 1, 0.5, 1.5), ("D", "C", 1, 1.0, 1.5)],
    )


def test_cleaning_funnel_accounts_for_every_row(query):
    reviews = [
        review("the a"),
        review("b"),
        review("the", GOOD),
        review("?", GOOD),
        review(""),
    ]
    reviews.append(review("review", "sentiment", "category", "id"))
    assert_rows_equal(
        query("review_cleaning_funnel", reviews=reviews, stopwords=STOPWORDS),
        [("C", 5, 4, 4, 2, 2, 1), ("category", 1, 0, 0, 0, 0, 0)],
    )


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(query):
    reviews = [
        review("a", GOOD, "c"),
        review("a", GOOD, "C"),
        review("a", "Positive ", None),
    ]
    assert_rows_equal(
        query("label_spelling_audit", reviews=reviews),
        [("sentiment", "Positive ", 1, GOOD), ("category", "c", 1, "C")],
    )


def test_stopword_suggestions_favor_evenly_distributed_words(query):
    reviews = [
        review("um good the", GOOD),
        review("um bad"),
        review("um other", "neutral"),
    ]
    assert_rows_equal(
        query("suggest_stopwords", reviews=reviews, stopwords=STOPWORDS),
        [("um", 2, 0.0), ("bad", 1, log(2)), ("good", 1, log(2))],
    )
