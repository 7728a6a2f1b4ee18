"""The eight review report outputs, derived from shared word counts and label counts."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import sum_by
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.operators.tokens import term_frequency
from stargauge.plans.reviews import labels
from stargauge.plans.reviews.cleaning import NEGATIVE, POSITIVE, tokenize_cleaned
from stargauge.plans.reviews.words import top_k_by_frequency


class ReportInput(NamedTuple):
    """Report inputs: tokenized reviews and cleaned row counts per label combination."""

    tokenized: DataFrame
    label_counts: DataFrame


def input_from_tokenized(tokenized: DataFrame) -> ReportInput:
    """Build the report input from tokenized raw reviews, without building the cleaned table."""
    return ReportInput(tokenized, labels.label_counts(tokenized))


def input_from_cleaned(cleaned: DataFrame) -> ReportInput:
    """Build the report input from a stored table of cleaned reviews."""
    return ReportInput(tokenize_cleaned(cleaned), labels.count_cleaned_labels(cleaned))


class WordOutput(NamedTuple):
    """A top-words output. ``derive`` takes word counts grouped by the ``by`` columns, and k."""

    by: tuple[str, ...]
    derive: Callable[[DataFrame, int], DataFrame]


def compute_word_counts(
    tokenized: DataFrame, outputs: Iterable[WordOutput]
) -> DataFrame:
    """Compute word frequencies at the coarsest grain that supports all ``outputs``."""
    df = require_not_null(tokenized, "category").withColumn(
        "has_aspect", F.isnotnull("aspect")
    )
    return term_frequency(
        df, *sorted({column for output in outputs for column in output.by})
    )


def _get_top_words(counts: DataFrame, k: int) -> DataFrame:
    return top_k_by_frequency(
        sum_by(counts.filter("has_aspect"), "word", column="freq"), k=k
    )


def _get_top_category_words(counts: DataFrame, k: int) -> DataFrame:
    top_df = top_k_by_frequency(
        sum_by(counts, "category", "word", column="freq"), "category", k=k
    )
    return top_df.sortWithinPartitions("category", F.desc("freq"), "word")


def _build_sentiment_output(sentiment: str) -> WordOutput:
    def derive(counts: DataFrame, k: int) -> DataFrame:
        return _get_top_category_words(
            filter_by_label(counts, "sentiment", sentiment), k
        )

    return WordOutput(("category", "sentiment"), derive)


def _get_topic_totals(counts: DataFrame, label: str) -> DataFrame:
    return labels.count_by_topic(counts, label).sortWithinPartitions(label)


WORD_OUTPUTS = {
    "top_words": WordOutput(("has_aspect",), _get_top_words),
    "top_positive_words": _build_sentiment_output(POSITIVE),
    "top_negative_words": _build_sentiment_output(NEGATIVE),
    "top_related_words": WordOutput(("category",), _get_top_category_words),
}

# Each function takes ``ReportInput.label_counts``.
LABEL_OUTPUTS = {
    "category": partial(_get_topic_totals, label="category"),
    "aspect": partial(_get_topic_totals, label="aspect"),
    "most_negative_aspect": partial(labels.leading_aspect, sentiment=NEGATIVE),
    "most_positive_aspect": partial(labels.leading_aspect, sentiment=POSITIVE),
}
