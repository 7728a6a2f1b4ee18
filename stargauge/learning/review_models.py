"""Naive Bayes models for review sentiment classification and multi-label category tagging."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import split_words
from stargauge.learning.storage import TableModel
from stargauge.learning.word_evidence import learn_weights, sum_evidence
from stargauge.operators.aggregates import count_by, overall
from stargauge.operators.relational import filter_by_label
from stargauge.operators.tokens import explode_words
from stargauge.plans.reviews.cleaning import (
    CLEANED_KEYS,
    NEGATIVE,
    POSITIVE,
    get_cleaned_keys,
)
from stargauge.scratch import materialize


def _distinct_tokens_text() -> Column:
    """Concatenate distinct tokens into ``text``, which is cheaper to shuffle than an array."""
    return F.array_join(F.array_distinct("tokens"), " ").alias("text")


def _explode_word_observations(examples: DataFrame) -> DataFrame:
    """Explode each example's ``text`` into one row per ``word``, keeping its ``labels``.

    Examples are deduplicated first so that heavily repeated reviews cannot dominate training.
    """
    return explode_words(examples.distinct(), split_words("text"), "labels")


@dataclass(frozen=True)
class SentimentModel(TableModel):
    """Binary sentiment classifier. Uses uniform priors although positive reviews are more common."""

    weights: DataFrame

    @classmethod
    def fit(cls, tokenized: DataFrame) -> Self:
        """Fit the model on rows labelled exactly positive or negative."""
        labelled = filter_by_label(tokenized, "sentiment", POSITIVE, NEGATIVE)
        labels = F.array("sentiment").alias("labels")
        examples = labelled.select(
            "aspect", "category", labels, _distinct_tokens_text()
        )
        return cls(
            learn_weights(_explode_word_observations(examples), F.lit([POSITIVE]))
        )

    def predict(self, tokenized: DataFrame) -> DataFrame:
        """Return the id, labels and ``predicted`` sentiment of each cleaned row."""
        key = F.struct(*CLEANED_KEYS).alias("key")
        evidence = sum_evidence(
            explode_words(tokenized, "tokens", key), self.weights, ["key"]
        )
        predicted = F.when(F.col("evidence") < 0, NEGATIVE).otherwise(POSITIVE)
        scored = get_cleaned_keys(tokenized).select(key).join(evidence, "key", "left")
        return scored.select("key.*", predicted.alias("predicted"))


def sentiment_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the row count and prediction accuracy for the positive and negative classes."""
    is_correct = (F.col("predicted") == F.col("sentiment")).cast("int")
    return (
        filter_by_label(predictions, "sentiment", POSITIVE, NEGATIVE)
        .groupBy("sentiment")
        .agg(F.count("*").alias("n_rows"), F.avg(is_correct).alias("accuracy"))
    )


def _review_texts(tokenized: DataFrame) -> DataFrame:
    """Materialize the distinct texts per id, with their categories collected as ``labels``.

    The input repeats a text once per label, so counting the duplicates would cause label leakage.
    """
    labels = F.sort_array(F.collect_set("category")).alias("labels")
    return materialize(
        tokenized.groupBy("id", _distinct_tokens_text()).agg(labels), "review-texts"
    )


def _review_labels(texts: DataFrame) -> DataFrame:
    """Return the sorted categories (``labels``) of each id that has at least one token."""
    reviews = (
        texts.select(
            "id", (F.col("text") != "").alias("has_token"), F.explode_outer("labels")
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set("col")).alias("labels"),
            F.max("has_token").alias("kept"),
        )
    )
    return reviews.filter("kept").drop("kept")


@dataclass(frozen=True)
class CategoryTagger(TableModel):
    """One-vs-rest multi-label classifier for review categories."""

    weights: DataFrame
    priors: DataFrame

    @classmethod
    def fit(cls, tokenized: DataFrame, min_reviews: int = 5) -> Self:
        """Fit the model for categories with at least ``min_reviews`` reviews."""
        texts = _review_texts(tokenized)
        reviews = materialize(_review_labels(texts), "review-categories")
        counts = count_by(
            reviews.select(F.explode("labels").alias("label")), "label", name="n"
        )
        odds = F.col("n") / (overall(reviews, F.count("*")) - F.col("n") + 1)
        priors = counts.filter(F.col("n") >= min_reviews).select(
            "label", F.log(odds).alias("prior")
        )
        priors = materialize(priors, "category-priors")
        categories = overall(priors, F.collect_list("label"))
        return cls(
            learn_weights(_explode_word_observations(texts.drop("id")), categories),
            priors,
        )

    def predict(self, tokenized: DataFrame) -> DataFrame:
        """Return ``actual`` and ``predicted`` flags for each id and fitted category."""
        texts = _review_texts(tokenized)
        all_priors = overall(self.priors, F.collect_list(F.struct("label", "prior")))
        candidates = (
            _review_labels(texts)
            .withColumn("priors", all_priors)
            .select("id", "labels", F.inline("priors"))
        )
        words = explode_words(texts, split_words("text"), "id")
        evidence = sum_evidence(words, self.weights, ["id"])
        return candidates.join(evidence, ["id", "label"], "left").select(
            "id",
            F.col("label").alias("category"),
            F.array_contains("labels", F.col("label")).alias("actual"),
            (F.col("prior") + F.zeroifnull("evidence") > 0).alias("predicted"),
        )


def tagging_quality(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per category; a metric is null if its denominator is zero."""
    true_positives = F.count_if(F.col("actual") & F.col("predicted"))
    return predictions.groupBy("category").agg(
        F.count_if("actual").alias("n_reviews"),
        F.try_divide(true_positives, F.count_if("predicted")).alias("precision"),
        F.try_divide(true_positives, F.count_if("actual")).alias("recall"),
    )
