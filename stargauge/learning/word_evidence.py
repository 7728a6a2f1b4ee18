"""Naive Bayes over words, using aggregations and joins to keep the vocabulary distributed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by, overall, sum_by
from stargauge.operators.joins import lookup
from stargauge.scratch import materialize

PRIOR_OBSERVATIONS = 2.0
# Three standard deviations. Weaker associations are mostly noise and would mask the signal.
MIN_G_STATISTIC = 9.0


def learn_weights(observations: DataFrame, target_labels: Column) -> DataFrame:
    """Compute the one-vs-rest log-likelihood ratio for each ``label`` and significant ``word``.

    Each row of ``observations`` is one occurrence of a ``word`` with its ``labels`` array. Only
    labels in the ``target_labels`` array are fitted. A word is significant if it passes the G-test
    of Dunning (1993).
    """
    counts = materialize(
        count_by(observations, "word", "labels", name="n"), "word-labels"
    )
    observed = sum_by(
        counts.withColumn("label", F.explode("labels")), "word", "label", column="n"
    )
    observed = observed.filter(F.array_contains(target_labels, F.col("label")))
    label_share = (F.col("n") / overall(counts, F.sum("n"))).alias("share")
    labels = materialize(
        sum_by(observed, "label", column="n").select("label", label_share), "labels"
    )
    totals = sum_by(counts, "word", column="n", name="total")

    # A zero count for a label is also significant, but only if the word is frequent enough.
    def is_absence_significant(label: Column) -> Column:
        return -2 * F.col("total") * F.log1p(-label["share"]) >= MIN_G_STATISTIC

    all_labels = overall(labels, F.collect_list(F.struct("label", "share")))
    zero_counts = totals.withColumn("all_labels", all_labels).select(
        "word",
        F.explode(F.filter("all_labels", is_absence_significant)["label"]).alias(
            "label"
        ),
        F.lit(0),
    )
    pair_counts = sum_by(
        observed.union(zero_counts), "word", "label", column="n", name="inside"
    )
    contingency = lookup(
        pair_counts.join(totals, "word"), labels, ["label"]
    ).withColumn("outside", F.col("total") - F.col("inside"))
    n_label = F.col("inside")
    n_rest = F.col("outside")
    share = F.col("share")

    def g_term(count: Column, prob: Column) -> Column:
        return F.zeroifnull(
            2 * count * F.log(F.try_divide(count, (n_label + n_rest) * prob))
        )

    def smoothed_log_rate(count: Column, prob: Column) -> Column:
        return F.log(F.try_divide(count, prob) + PRIOR_OBSERVATIONS)

    weight = smoothed_log_rate(n_label, share) - smoothed_log_rate(n_rest, 1 - share)
    significant = contingency.filter(
        g_term(n_label, share) + g_term(n_rest, 1 - share) >= MIN_G_STATISTIC
    )
    return significant.select("word", "label", weight.alias("weight"))


def sum_evidence(
    words: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the weights of distinct words per key and label into ``evidence``."""
    weighted_words = lookup(words, weights, ["word"]).distinct()
    return sum_by(weighted_words, *keys, "label", column="weight", name="evidence")
