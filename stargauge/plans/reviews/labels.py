"""Counts of reviews by category, aspect and sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by, overall, sum_by
from stargauge.operators.ranking import top_k, top_k_per_group
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.plans.reviews.cleaning import (
    LABEL_COLUMNS,
    NEGATIVE,
    POSITIVE,
    get_cleaned_keys,
    filter_valid_reviews,
)
from stargauge.scratch import materialize


def label_counts(tokenized: DataFrame) -> DataFrame:
    """Count cleaned rows (``total``) per aspect, category and sentiment, including null labels."""
    return count_by(get_cleaned_keys(tokenized), *LABEL_COLUMNS).withColumn(
        "is_complete", F.lit(True)
    )


def count_cleaned_labels(cleaned: DataFrame) -> DataFrame:
    """Compute ``label_counts`` from a stored cleaned table, which needs no regrouping.

    Externally cleaned rows may lack an id or text, in which case ``is_complete`` is false.
    """
    is_complete = F.isnotnull("id") & F.isnotnull("review")
    return count_by(cleaned, *LABEL_COLUMNS, is_complete.alias("is_complete"))


def count_by_topic(counts: DataFrame, label: str) -> DataFrame:
    """Sum ``label_counts`` by category or aspect, over complete rows that have both labels."""
    labelled = require_not_null(counts.filter("is_complete"), "category", "aspect")
    return sum_by(labelled, label, column="total")


def count_by_aspect_sentiment(counts: DataFrame) -> DataFrame:
    """Sum ``label_counts`` by aspect and sentiment."""
    labelled = require_not_null(counts, "aspect", "sentiment")
    return sum_by(labelled, "aspect", "sentiment", column="total")


def leading_aspect(counts: DataFrame, sentiment: str) -> DataFrame:
    """Return the top aspect for ``sentiment`` in ``label_counts``, by row count rather than share.

    The result is empty if no row has that sentiment.
    """
    totals = count_by_aspect_sentiment(filter_by_label(counts, "sentiment", sentiment))
    return top_k(totals, [F.desc("total"), "aspect"], 1)


def get_top_aspects(counts: DataFrame) -> DataFrame:
    """Return the ``leading_aspect`` for each sentiment in ``counts``."""
    totals = count_by_aspect_sentiment(counts)
    return top_k_per_group(totals, ["sentiment"], [F.desc("total"), "aspect"], 1).drop(
        "rank"
    )


def label_sentiment_totals(counts: DataFrame) -> DataFrame:
    """Cube positive and negative ``label_counts`` by category and aspect; null marks a subtotal."""
    sentiment_counts = (
        F.sum(F.when(F.col("sentiment") == value, F.col("total")).otherwise(0)).alias(
            f"n_{value}"
        )
        for value in (POSITIVE, NEGATIVE)
    )
    return (
        require_not_null(counts, "category", "aspect")
        .cube("category", "aspect")
        .agg(F.sum("total").alias("n_rows"), *sentiment_counts)
        .filter(F.col("n_rows") > 0)
        .withColumn("negative_share", F.col("n_negative") / F.col("n_rows"))
    )


def review_label_conflicts(reviews: DataFrame) -> DataFrame:
    """Find reviews labelled both positive and negative for the same category and aspect."""
    group_keys = ("id", "category", "aspect")
    labelled = filter_by_label(
        require_not_null(filter_valid_reviews(reviews), *group_keys),
        "sentiment",
        POSITIVE,
        NEGATIVE,
    )
    # Count distinct hashes to avoid shuffling the full review text.
    summary = labelled.groupBy(*group_keys).agg(
        F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("n_negative"),
        F.count_distinct(F.unhex(F.sha2("review", 256))).alias("n_texts"),
    )
    return summary.filter((F.col("n_positive") > 0) & (F.col("n_negative") > 0))


def complaints_that_come_together(reviews: DataFrame) -> DataFrame:
    """Compute count, confidence and lift for category pairs labelled negative in the same review.

    Reviews are pre-aggregated by category set, so pairs are generated once per distinct set
    rather than once per review.
    """
    complaints = filter_by_label(
        require_not_null(filter_valid_reviews(reviews), "category"),
        "sentiment",
        NEGATIVE,
    )
    per_review = complaints.groupBy("id").agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )
    itemsets = materialize(
        count_by(per_review, "categories", name="n_reviews"), "complaint-sets"
    )
    exploded = itemsets.withColumn("category", F.explode("categories"))
    other_category = F.explode(F.array_remove("categories", F.col("category")))
    pair_counts = sum_by(
        exploded.withColumn("other_category", other_category),
        "category",
        "other_category",
        column="n_reviews",
    )
    category_counts = sum_by(
        exploded, "category", column="n_reviews", name="n_category"
    )
    confidence = F.col("n_reviews") / F.col("n_category")
    other_support = F.col("n_other") / overall(itemsets, F.sum("n_reviews"))
    return (
        pair_counts.join(category_counts, "category")
        .join(category_counts.toDF("other_category", "n_other"), "other_category")
        .withColumns({"confidence": confidence, "lift": confidence / other_support})
        .select("category", "other_category", "n_reviews", "confidence", "lift")
    )
