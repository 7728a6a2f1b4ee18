"""Word frequencies and derived metrics. All occurrences are counted, even in duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import overall
from stargauge.operators.joins import lookup
from stargauge.operators.margins import with_marginal_totals
from stargauge.operators.ranking import running_sums, top_k, top_k_per_group
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.operators.tokens import explode_words, term_frequency
from stargauge.plans.reviews.cleaning import NEGATIVE, POSITIVE
from stargauge.scratch import materialize

DEFAULT_TOP_K = 5
MIN_FREQ = 5


def top_k_by_frequency(
    frequencies: DataFrame, *by: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rows by ``freq``, overall or per group."""
    order = [F.desc("freq"), "word"]
    if not by:
        return top_k(frequencies, order, k)
    return top_k_per_group(frequencies, by, order, k).drop("rank")


def top_words(tokenized: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the most frequent words in rows with a non-null category and aspect."""
    return top_k_by_frequency(
        term_frequency(require_not_null(tokenized, "category", "aspect")), k=k
    )


def top_words_by_category(
    tokenized: DataFrame, sentiment: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most frequent words per category, optionally filtered by sentiment."""
    filtered = require_not_null(tokenized, "category")
    if sentiment is not None:
        filtered = filter_by_label(filtered, "sentiment", sentiment)
    return top_k_by_frequency(term_frequency(filtered, "category"), "category", k=k)


def word_frequencies(tokenized: DataFrame) -> DataFrame:
    """Rank the full vocabulary by frequency, with the cumulative share of tokens at each rank."""
    counts = (
        explode_words(tokenized, "tokens", "id")
        .groupBy("word")
        .agg(F.count("*").alias("freq"), F.count_distinct("id").alias("n_reviews"))
    )
    counts = materialize(counts, "vocabulary")
    ranked = running_sums(
        counts, [F.desc("freq"), "word"], rank=F.lit(1), covered=F.col("freq")
    )
    share = F.col("covered") / overall(counts, F.sum("freq"))
    return ranked.select(
        "word", "freq", "n_reviews", "rank", share.alias("cumulative_share")
    )


def distinctive_words_by_category(
    tokenized: DataFrame, k: int = DEFAULT_TOP_K, min_freq: int = MIN_FREQ
) -> DataFrame:
    """Return the words that contribute most to each category's KL divergence from the corpus."""
    counts = term_frequency(require_not_null(tokenized, "category"), "category")
    counts = materialize(counts, "category-words")
    frequent = counts.filter(F.col("freq") >= min_freq)
    frequent = with_marginal_totals(frequent, counts, "freq", "category", "word")
    category_share = F.col("freq") / F.col("n_category")
    corpus_share = F.col("n_word") / overall(counts, F.sum("freq"))
    scored = frequent.filter(category_share > corpus_share).withColumn(
        "score", category_share * F.log(category_share / corpus_share)
    )
    top_df = top_k_per_group(scored, ["category"], [F.desc("score"), "word"], k)
    return top_df.select("category", "rank", "word", "freq", "score")


def word_polarity(tokenized: DataFrame, min_freq: int = MIN_FREQ) -> DataFrame:
    """Score each frequent word's polarity as a smoothed log ratio (above 0 means positive)."""
    filtered = filter_by_label(tokenized, "sentiment", POSITIVE, NEGATIVE)
    is_positive = (F.col("sentiment") == POSITIVE).alias("is_praise")
    counts = (
        explode_words(filtered, "tokens", is_positive)
        .groupBy("word")
        .agg(
            F.count_if("is_praise").alias("n_positive"),
            F.count_if(~F.col("is_praise")).alias("n_negative"),
        )
    )
    counts = materialize(counts, "sentiment-words")

    def log_share(column: str) -> Column:
        return F.log((F.col(column) + 1) / overall(counts, F.sum(F.col(column) + 1)))

    frequent = counts.filter(F.col("n_positive") + F.col("n_negative") >= min_freq)
    return frequent.withColumn(
        "polarity", log_share("n_positive") - log_share("n_negative")
    )


def typical_complaints(
    tokenized: DataFrame, k: int = 5, n_words: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the reviews matching the most top negative words per category, shortest on ties."""
    complaints = filter_by_label(
        require_not_null(tokenized, "category"), "sentiment", NEGATIVE
    )
    complaint_words = (
        top_words_by_category(complaints, k=n_words)
        .groupBy("category")
        .agg(F.collect_list("word").alias("complaint_words"))
    )
    joined = lookup(
        complaints, materialize(complaint_words, "complaint-words"), ["category"]
    )
    # collect_set holds at most 2**n_words subsets per review, regardless of its row count.
    matched_subsets = F.collect_set(F.array_intersect("complaint_words", "tokens"))
    per_review = joined.groupBy("category", "id").agg(
        F.size(F.array_distinct(F.flatten(matched_subsets))).alias("n_matched"),
        F.sum(F.size("tokens")).alias("n_tokens"),
    )
    order = [F.desc("n_matched"), "n_tokens", "id"]
    top_df = top_k_per_group(
        per_review.filter(F.col("n_matched") > 0), ["category"], order, k
    )
    return top_df.select("category", "rank", "id", "n_matched", "n_tokens")


def estimate_frequent_words(
    tokenized: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate frequent words per category in one pass, with memory independent of vocabulary size.

    Returns every word with at least ``min_share`` of the category's tokens, and none with a share
    below ``min_share - tolerance``. The error in ``freq`` is less than ``tolerance * n_tokens``.
    """
    # A frequent-items sketch has a maximum error of 3.5 / capacity, as a fraction of input size.
    max_error = tolerance / 2
    capacity = round(3.5 / max_error)
    max_items = int(1 / (min_share - tolerance)) + 1
    words = explode_words(require_not_null(tokenized, "category"), "tokens", "category")
    sketches = words.groupBy("category").agg(
        F.expr(f"approx_top_k(word, {max_items}, {capacity})").alias("top"),
        F.count("*").alias("n_tokens"),
    )
    estimates = sketches.select(
        "category", F.inline("top").alias("word", "freq"), "n_tokens"
    )
    return estimates.filter(
        F.col("freq") >= (min_share - max_error) * F.col("n_tokens")
    )
