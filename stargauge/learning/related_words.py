"""Find related words by distributional similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.text import strip_accents
from stargauge.operators.aggregates import count_by, overall, sum_by
from stargauge.operators.joins import lookup
from stargauge.operators.margins import with_marginal_totals
from stargauge.operators.ranking import top_k, top_k_per_group
from stargauge.operators.sizing import with_reliable_size, repartition_if_small
from stargauge.plans.reviews.cleaning import deduplicate_review_texts
from stargauge.plans.reviews.phrases import neighbours
from stargauge.scratch import materialize


def _context_counts(tokenized: DataFrame) -> DataFrame:
    """Count each word's co-occurrences with its left and right neighbours.

    Accents are stripped from contexts but not from words. An unaccented word appears among other
    unaccented words, so it would otherwise not share contexts with its standard spelling.
    """
    bigram_counts = count_by(
        neighbours(deduplicate_review_texts(tokenized), "tokens"),
        "first",
        "second",
        name="n",
    )
    context_structs = (
        F.struct(
            F.col(word_col).alias("word"),
            F.concat(F.lit(prefix), context_col).alias("context"),
        )
        for word_col, prefix, context_col in (
            ("first", ">", "second"),
            ("second", "<", "first"),
        )
    )
    word_contexts = bigram_counts.select(F.inline(F.array(*context_structs)), "n")
    normalized = word_contexts.withColumn("context", strip_accents("context"))
    return sum_by(normalized, "word", "context", column="n")


def related_words(
    tokenized: DataFrame, n_top_words: int = 100, k: int = 5, min_count: int = 2
) -> DataFrame:
    """Return the ``k`` most similar words, by context, for each of the most frequent words.

    Each word is represented as a vector of t-scores over the contexts it occurs in at least
    ``min_count`` times and more often than expected by chance (Curran and Moens, 2002).
    ``similarity`` is the cosine similarity of two such vectors. ``tokens`` must be in text order.
    """
    counts = materialize(_context_counts(tokenized), "word-contexts")
    with_totals = with_marginal_totals(
        counts.filter(F.col("n") >= min_count), counts, "n", "word", "context"
    )
    expected_count = F.col("n_word") * (
        F.col("n_context") / overall(counts, F.sum("n"))
    )
    t_score = (F.col("n") - expected_count) / F.sqrt("n")
    vectors = with_totals.select("word", "context", t_score.alias("value")).filter(
        F.col("value") > 0
    )
    vectors = materialize(vectors, "word-vectors")
    norms = vectors.groupBy("word").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    )
    unit_vectors = lookup(
        repartition_if_small(vectors), with_reliable_size(norms), ["word"]
    ).select("word", "context", (F.col("value") / F.col("length")).alias("value"))

    top_words = top_k(
        sum_by(counts, "word", column="n"), [F.desc("n"), "word"], n_top_words
    )
    query_vectors = materialize(
        unit_vectors.join(F.broadcast(top_words), "word", "left_semi"),
        "top-word-vectors",
    )
    similarities = (
        lookup(
            unit_vectors.toDF("related_word", "context", "related_value"),
            query_vectors,
            ["context"],
        )
        .filter(F.col("word") != F.col("related_word"))
        .groupBy("word", "related_word")
        .agg(F.sum(F.col("value") * F.col("related_value")).alias("similarity"))
    )
    is_variant = strip_accents("word") == strip_accents("related_word")
    top_matches = top_k_per_group(
        similarities, ["word"], [F.desc("similarity"), "related_word"], k
    )
    return top_matches.select(
        "word",
        "rank",
        "related_word",
        "similarity",
        is_variant.alias("is_spelling_variant"),
    )
