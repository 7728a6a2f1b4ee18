"""Validate and tokenize raw reviews, and build the cleaned table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.strings import empty_to_null
from stargauge.functions.text import split_words, tokenize_text
from stargauge.operators.merge import ACTION_DELETED, UNCHANGED, UPDATED
from stargauge.operators.tokens import (
    TOKEN_SEPARATOR,
    mask_stopwords,
    regroup_tokens,
    remove_stopwords,
    explode_without_stopwords,
)
from stargauge.sources.reviews import REVIEW_COLUMNS

POSITIVE = "positive"
NEGATIVE = "negative"
HEADER_ID = "id"
LABEL_COLUMNS = ("aspect", "category", "sentiment")
CLEANED_KEYS = ("id", *LABEL_COLUMNS)


def is_valid_review() -> Column:
    """Return a predicate that is true for non-header rows with an id and text, else false or null."""
    return (F.col("id") != "") & (F.col("id") != HEADER_ID) & (F.col("review") != "")


def nullify_empty_labels(reviews: DataFrame) -> DataFrame:
    """Select the five review columns, replacing empty labels with null."""
    return reviews.select(
        "id", "review", *(empty_to_null(name).alias(name) for name in LABEL_COLUMNS)
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Drop header rows anywhere in the input, and rows missing an id or text."""
    return nullify_empty_labels(reviews.filter(is_valid_review()))


def split_review_text(reviews: DataFrame) -> DataFrame:
    """Split valid reviews into lowercase tokens (``pieces``), keeping stopwords."""
    return filter_valid_reviews(reviews).select(
        *CLEANED_KEYS, tokenize_text("review").alias("pieces")
    )


def mask_review_stopwords(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Split valid reviews into tokens (``pieces``), replacing each stopword with null."""
    return mask_stopwords(split_review_text(reviews), "pieces", stopwords)


def tokenize_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokenize valid reviews and remove stopwords. ``tokens`` keeps text order and may be empty."""
    tokenized = split_review_text(reviews).withColumnRenamed("pieces", "tokens")
    return remove_stopwords(tokenized, "tokens", stopwords)


def explode_review_words(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Explode valid reviews to one row of id, labels and ``word`` per token. Supports streaming."""
    return explode_without_stopwords(split_review_text(reviews), "pieces", stopwords)


def tokenize_cleaned(cleaned: DataFrame) -> DataFrame:
    """Tokenize the cleaned table for analyses that do not depend on word order."""
    tokens = F.array_remove(split_words("review", TOKEN_SEPARATOR), " ")
    return cleaned.select(*CLEANED_KEYS, tokens.alias("tokens"))


def build_cleaned_table(tokenized: DataFrame) -> DataFrame:
    """Group by id and labels, concatenating each group's sorted tokens into ``review``."""
    return regroup_tokens(tokenized, CLEANED_KEYS, "review").select(*REVIEW_COLUMNS)


def clean_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Clean raw reviews, merging rows by id and labels and dropping rows with no tokens."""
    return build_cleaned_table(tokenize_reviews(reviews, stopwords))


def apply_new_stopwords(cleaned: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove additional stopwords from each cleaned row, adding ``n_removed`` and ``action``.

    Tokens stay sorted, so no regrouping is needed. ``review`` is null if no tokens remain.
    """
    tokenized = tokenize_cleaned(cleaned).withColumn(
        "n_tokens", F.size("tokens").cast("long")
    )
    updated = remove_stopwords(tokenized, "tokens", stopwords).withColumns(
        {
            "review": empty_to_null(F.array_join("tokens", TOKEN_SEPARATOR)),
            "n_removed": F.col("n_tokens") - F.size("tokens"),
        }
    )
    action = F.when(F.col("n_removed") == 0, UNCHANGED).when(
        F.isnull("review"), ACTION_DELETED
    )
    return updated.select(
        *REVIEW_COLUMNS, "n_removed", action.otherwise(UPDATED).alias("action")
    )


def get_cleaned_keys(tokenized: DataFrame) -> DataFrame:
    """Return the id and labels of each cleaned row without shuffling any text."""
    max_token_counts = tokenized.groupBy(*CLEANED_KEYS).agg(
        F.max(F.size("tokens")).alias("n_tokens")
    )
    return max_token_counts.filter(F.col("n_tokens") > 0).drop("n_tokens")


def deduplicate_review_texts(tokenized: DataFrame) -> DataFrame:
    """Deduplicate by ``id`` and ``tokens``, since the input repeats a text for each of its labels."""
    texts = tokenized.select("id", F.array_join("tokens", " ").alias("text")).distinct()
    return texts.select("id", split_words("text").alias("tokens"))
