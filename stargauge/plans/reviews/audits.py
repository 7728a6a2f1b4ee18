"""Data quality audits for review cleaning, stopword coverage and inconsistent labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.strings import trim_blanks
from stargauge.functions.text import tokenize_text
from stargauge.operators.aggregates import count_by, overall
from stargauge.operators.joins import lookup
from stargauge.operators.margins import with_marginal_totals
from stargauge.operators.ranking import top_k
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.operators.tokens import mask_stopwords, explode_words, term_frequency
from stargauge.plans.reviews.cleaning import (
    CLEANED_KEYS,
    LABEL_COLUMNS,
    NEGATIVE,
    POSITIVE,
    is_valid_review,
    split_review_text,
    filter_valid_reviews,
    nullify_empty_labels,
)
from stargauge.scratch import materialize


def review_cleaning_funnel(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the rows and tokens remaining after each cleaning step, per category.

    ``n_emptied`` counts valid rows with no tokens left, and ``n_cleaned`` counts cleaned rows.
    """
    raw_tokens = F.when(is_valid_review(), tokenize_text("review")).alias("pieces")
    tokenized = nullify_empty_labels(reviews).select(*CLEANED_KEYS, raw_tokens)
    token_counts = mask_stopwords(tokenized, "pieces", stopwords).select(
        *CLEANED_KEYS,
        F.array_size("pieces").alias("n_pieces"),
        F.array_size(F.array_compact("pieces")).alias("n_tokens"),
    )
    metrics = {
        "n_raw": F.count("*"),
        "n_valid": F.count("n_pieces"),
        "n_pieces": F.zeroifnull(F.sum("n_pieces")),
        "n_tokens": F.zeroifnull(F.sum("n_tokens")),
        "n_emptied": F.count_if(F.col("n_tokens") == 0),
    }
    per_key = token_counts.groupBy(*CLEANED_KEYS).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return per_key.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.count_if(F.col("n_tokens") > 0).alias("n_cleaned"),
    )


def stopword_list_audit(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count the list entries, removed tokens and affected reviews for each stopword."""
    entry_counts = count_by(
        require_not_null(stopwords, "stopword"), "stopword", name="n_listed"
    )
    raw_tokens = explode_words(
        split_review_text(reviews), "pieces", "id", name="stopword"
    )
    removal_counts = (
        lookup(raw_tokens, entry_counts, ["stopword"], "left_semi")
        .groupBy("stopword")
        .agg(F.count("*").alias("n_removed"), F.count_distinct("id").alias("n_reviews"))
    )
    return entry_counts.join(removal_counts, "stopword", "left").fillna(0)


def suggest_stopwords(
    tokenized: DataFrame, k: int = 20, support_divisor: int = 1_000
) -> DataFrame:
    """Return the ``k`` frequent tokens that are least informative about category and sentiment.

    These words add noise to the top-word reports and are stopword candidates. A word is frequent
    if it makes up at least ``1 / support_divisor`` of all tokens. Its Kullback-Leibler
    ``divergence`` is 0 if its distribution over category and sentiment matches that of all tokens.
    """
    labelled = filter_by_label(
        require_not_null(tokenized, "category"), "sentiment", POSITIVE, NEGATIVE
    )
    topic = F.concat_ws(" ", "sentiment", "category")
    counts = materialize(
        term_frequency(labelled.withColumn("topic", topic), "topic"), "topic-words"
    )
    contingency = with_marginal_totals(counts, counts, "freq", "word", "topic")
    contingency = contingency.withColumn("n_all", overall(counts, F.sum("freq")))
    p_topic_given_word = F.col("freq") / F.col("n_word")
    p_topic = F.col("n_topic") / F.col("n_all")
    scored = (
        contingency.filter(F.col("n_word") * support_divisor >= F.col("n_all"))
        .groupBy("word")
        .agg(
            F.sum("freq").alias("freq"),
            F.sum(p_topic_given_word * F.log(p_topic_given_word / p_topic)).alias(
                "divergence"
            ),
        )
    )
    # Round so that floating-point summation order does not affect ties.
    return top_k(scored, [F.round("divergence", 9), "word"], k)


def label_spelling_audit(reviews: DataFrame) -> DataFrame:
    """Find label values that differ from a more frequent value only in case or padding.

    Labels are matched exactly, so reports either count these ``n_rows`` separately from the
    ``usual_value`` or omit them.
    """
    label_values = filter_valid_reviews(reviews).unpivot(
        [], list(LABEL_COLUMNS), "label", "value"
    )
    spellings = count_by(
        require_not_null(label_values, "value"), "label", "value", name="n_rows"
    )
    variant_window = Window.partitionBy("label", F.lower(trim_blanks("value")))
    canonical = F.first("value").over(variant_window.orderBy(F.desc("n_rows"), "value"))
    return spellings.withColumn("usual_value", canonical).filter(
        F.col("value") != F.col("usual_value")
    )
