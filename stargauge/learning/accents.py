"""Accent restoration for reviews written without diacritics."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.text import fold_diacritics, normalize_unicode
from stargauge.learning.storage import TableModel
from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.relational import compute_once, drop_blank_values
from stargauge.operators.sizing import with_reliable_size, repartition_if_small
from stargauge.plans.reviews.cleaning import split_review_text
from stargauge.scratch import materialize

# Context a rule matches besides the unaccented word: none, the previous word, or the next word.
_CONTEXT_TYPES = ("alone", "before", "after")


def review_texts(reviews: DataFrame) -> DataFrame:
    """Materialize distinct ``(id, text)`` rows with unaccented ``bare`` and a unique ``number``.

    ``text`` is a valid row's tokens, joined by spaces and NFC-normalized. Empty texts are dropped.
    """
    joined = compute_once(split_review_text(reviews), text=F.array_join("pieces", " "))
    texts = drop_blank_values(joined, "text").select(
        "id", normalize_unicode("text", "NFC").alias("text")
    )
    derived_cols = {
        "bare": fold_diacritics("text"),
        "number": F.monotonically_increasing_id(),
    }
    return repartition_if_small(
        materialize(texts.distinct().withColumns(derived_cols), "review-texts")
    )


def is_accented() -> Column:
    return F.col("text") != F.col("bare")


@dataclass(frozen=True)
class AccentModel(TableModel):
    """A decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994).

    Each rule maps an unaccented ``word``, a context type (``cue``) and an unaccented ``neighbour``
    to a ``spelling``. The strongest matching rule is applied, falling back to the word's most
    frequent spelling.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame) -> Self:
        """Fit the rules on the accented rows of a ``review_texts`` DataFrame.

        A rule's strength is the relative frequency of its spelling in that context, smoothed with
        one pseudo-count split by the word's overall spelling distribution. Ties are broken by the
        lexicographically smallest spelling.
        """
        observations = _explode_tokens(texts.filter(is_accented())).unpivot(
            ["word", "spelling"], list(_CONTEXT_TYPES), "cue", "neighbour"
        )
        counts = materialize(
            count_by(observations, *observations.columns, name="n"), "spellings"
        )
        is_unigram = F.col("cue") == "alone"
        prior = (F.col("n") / F.sum("n").over(Window.partitionBy("word"))).alias(
            "share"
        )
        priors = with_reliable_size(
            counts.filter(is_unigram).select("word", "spelling", prior)
        )
        smoothed_count = F.col("n") + F.col("share")
        return cls(
            lookup(counts, priors, ["word", "spelling"])
            .filter(is_unigram | (F.col("share") < 1))
            .groupBy("cue", "word", "neighbour")
            .agg(
                F.when(is_unigram, 0.0)
                .otherwise(F.max(smoothed_count) / (F.sum("n") + 1))
                .alias("strength"),
                F.min(F.struct(-smoothed_count, "spelling"))["spelling"].alias(
                    "spelling"
                ),
            )
        )

    def restore(self, texts: DataFrame) -> DataFrame:
        """Return the ``restored`` text for each row of a ``review_texts`` DataFrame.

        Only the unaccented form is used, and out-of-vocabulary words stay unaccented. ``baseline``
        is the text with each word's most frequent spelling.
        """
        tokens = matched = _explode_tokens(texts).drop("spelling")
        for cue in _CONTEXT_TYPES:
            join_keys, rule = ["word", cue], F.struct("strength", "spelling").alias(
                f"by_{cue}"
            )
            rules = self.rules.filter(F.col("cue") == cue).withColumnRenamed(
                "neighbour", cue
            )
            matched = lookup(
                matched,
                rules.select(*join_keys, rule),
                join_keys,
                "left",
                KeySkew(tokens, join_keys),
            )
        best_rule = F.greatest(*(f"by_{cue}" for cue in _CONTEXT_TYPES))
        output_rules = {"restored": best_rule, "baseline": F.col("by_alone")}
        word_cols = (
            F.coalesce(rule["spelling"], "word").alias(name)
            for name, rule in output_rules.items()
        )
        sorted_tokens = F.sort_array(F.collect_list(F.struct("place", *word_cols)))
        text_cols = (
            F.array_join(sorted_tokens[name], " ").alias(name) for name in output_rules
        )
        return texts.join(matched.groupBy("number").agg(*text_cols), "number").select(
            "id",
            "text",
            "bare",
            *(normalize_unicode(name, "NFC").alias(name) for name in output_rules),
        )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per token. An accent-only token keeps its position with an empty ``word``."""
    words = F.col("words")
    padding = F.array(F.lit(""))
    tokens = F.arrays_zip(
        words.alias("word"),
        F.split("text", " ").alias("spelling"),
        F.slice(F.concat(padding, words), 1, F.size(words)).alias("before"),
        F.slice(F.concat(words, padding), 2, F.size(words)).alias("after"),
    )
    return (
        texts.withColumn("words", F.split("bare", " "))
        .select("number", F.posexplode(tokens).alias("place", "piece"))
        .select("number", "place", "piece.*", F.lit("").alias("alone"))
    )


def restoration_errors(restored: DataFrame) -> DataFrame:
    """Compute the token error count and rate against the original text for each ``method``."""
    actual_tokens = F.split("text", " ")
    mismatches = F.zip_with(
        actual_tokens,
        F.split("guess", " "),
        lambda actual, predicted: actual != predicted,
    )
    predictions = restored.withColumnRenamed("restored", "model")
    return (
        predictions.unpivot("text", ["model", "baseline"], "method", "guess")
        .groupBy("method")
        .agg(
            F.sum(F.size(actual_tokens)).alias("n_pieces"),
            F.sum(F.size(F.array_remove(mismatches, False))).alias("n_wrong"),
        )
        .withColumn("error_rate", F.col("n_wrong") / F.col("n_pieces"))
    )
