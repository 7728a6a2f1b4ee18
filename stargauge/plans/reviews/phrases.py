"""Bigram and keyword analyses. Each token is a single syllable, and many terms have two.

A *phrase* is a bigram: two adjacent tokens in one row, neither of them a stopword. These analyses
depend on word order, so they read raw reviews rather than the cleaned table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import exact_product
from stargauge.functions.text import bigrams
from stargauge.operators.aggregates import count_by, overall
from stargauge.operators.graph import page_rank
from stargauge.operators.margins import with_marginal_totals
from stargauge.operators.ranking import top_k_per_group
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.plans.reviews.cleaning import (
    NEGATIVE,
    POSITIVE,
    mask_review_stopwords,
    tokenize_reviews,
)
from stargauge.plans.reviews.words import MIN_FREQ, DEFAULT_TOP_K
from stargauge.scratch import materialize


def neighbours(df: DataFrame, tokens_col: str, *keep_cols: str) -> DataFrame:
    """Explode ``tokens_col`` into ``(first, second)`` bigrams, dropping any that contain a null."""
    pairs = df.select(*keep_cols, F.inline(bigrams(F.col(tokens_col))))
    return require_not_null(pairs, "first", "second")


def top_phrases_by_category(
    reviews: DataFrame, stopwords: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most frequent phrases per category and sentiment (positive or negative)."""
    group_keys = ("category", "sentiment")
    masked = require_not_null(mask_review_stopwords(reviews, stopwords), "category")
    pairs = neighbours(
        filter_by_label(masked, "sentiment", POSITIVE, NEGATIVE), "pieces", *group_keys
    )
    phrase = F.concat_ws(" ", "first", "second").alias("phrase")
    counts = count_by(pairs, *group_keys, phrase, name="freq")
    top_phrases = top_k_per_group(counts, group_keys, [F.desc("freq"), "phrase"], k)
    return top_phrases.select(*group_keys, "rank", "phrase", "freq")


def compound_words(
    reviews: DataFrame, stopwords: DataFrame, min_freq: int = MIN_FREQ
) -> DataFrame:
    """Find collocations: phrases with positive pointwise mutual information (``association``)."""
    pairs = neighbours(mask_review_stopwords(reviews, stopwords), "pieces")
    counts = materialize(count_by(pairs, "first", "second", name="freq"), "phrases")
    frequent = counts.filter(F.col("freq") >= min_freq)
    frequent = with_marginal_totals(frequent, counts, "freq", "first", "second")
    observed = exact_product(F.col("freq"), overall(counts, F.sum("freq")))
    expected = exact_product(F.col("n_first"), F.col("n_second"))
    return frequent.filter(observed > expected).select(
        F.concat_ws(" ", "first", "second").alias("phrase"),
        "freq",
        F.log(observed.cast("double") / expected.cast("double")).alias("association"),
    )


def category_keyword_scores(
    reviews: DataFrame,
    stopwords: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each category's words by their centrality in the token adjacency graph.

    Runs TextRank (Mihalcea and Tarau, 2004) on one graph per category.
    """
    tokenized = require_not_null(tokenize_reviews(reviews, stopwords), "category")
    pairs = (
        neighbours(tokenized, "tokens", "category")
        .filter(F.col("first") != F.col("second"))
        .select(
            "category",
            F.least("first", "second").alias("a"),
            F.greatest("first", "second").alias("b"),
        )
        .distinct()
    )
    edges = materialize(pairs, "word-links").select(
        *(
            F.struct("category", F.col(endpoint).alias("word")).alias(endpoint)
            for endpoint in ("a", "b")
        )
    )
    scores = page_rank(edges, iterations, damping)
    return scores.select("node.*", F.col("degree").alias("n_neighbours"), "score")
