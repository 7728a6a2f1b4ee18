"""Mean movie ratings adjusted for user effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import mean_rating, merge_totals
from stargauge.operators.graph import k_core
from stargauge.operators.joins import IterativeLookupJoin, lookup
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    pair_totals,
    materialize_by_user,
    average_user_movie_ratings,
)
from stargauge.scratch import IterationCheckpoint, materialize


@dataclass(frozen=True)
class MovieBiases:
    """The global ``mean`` rating and a table of each movie's offset from it (``bias``)."""

    mean: float
    movies: DataFrame


def compute_residual_bias(
    pairs: DataFrame, keys: Sequence[str], mean: float, damping: float
) -> DataFrame:
    """Compute each group's damped mean residual, net of ``mean`` and the other side's ``bias``."""
    residual = F.col("total") - F.col("n_ratings") * (mean + F.col("bias"))
    bias = F.sum(residual) / (F.sum("n_ratings") + damping)
    return pairs.groupBy(*keys).agg(bias.alias("bias"))


def fit_movie_biases(pairs: DataFrame, iterations: int, damping: float) -> MovieBiases:
    """Alternately estimate movie and user biases from materialized user-movie totals."""
    mean = merge_totals(pairs).select(mean_rating()).first()[0] or 0.0
    movie_biases = compute_residual_bias(
        pairs.withColumn("bias", F.lit(0.0)), ["movie_id"], mean, damping
    )
    checkpoint = IterationCheckpoint("movie-biases")
    with (
        IterativeLookupJoin(pairs, ["movie_id"]) as by_movie,
        IterativeLookupJoin(pairs, ["user_id"]) as by_user,
    ):
        for _ in range(iterations - 1):
            user_biases = compute_residual_bias(
                by_movie.join(movie_biases), ["user_id"], mean, damping
            )
            movie_biases = compute_residual_bias(
                by_user.join(user_biases), ["movie_id"], mean, damping
            )
            movie_biases = checkpoint.store(movie_biases)
    return MovieBiases(mean, movie_biases)


def debiased_movie_ratings(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return each movie's raw mean rating and its mean adjusted for user bias."""
    pairs = materialize_by_user(pair_totals(ratings))
    biases = fit_movie_biases(pairs, iterations, damping)
    adjusted_rating = (biases.mean + F.col("bias")).alias("adjusted_rating")
    raw_totals = merge_totals(pairs, "movie_id")
    return raw_totals.join(biases.movies, "movie_id").select(
        "movie_id", "n_ratings", mean_rating(), adjusted_rating
    )


def reputation_weighted_ratings(
    ratings: DataFrame, iterations: int = 10, error_floor: float = 0.25
) -> DataFrame:
    """Compute mean movie ratings, down-weighting users who deviate from the consensus.

    Each user has one vote per movie: the mean of their ratings for it. ``error_floor`` bounds
    the weight of a user who always matches the consensus.
    """
    votes = materialize_by_user(average_user_movie_ratings(ratings))
    vote, weight = F.col("vote"), F.col("weight")
    weighted_mean = F.try_divide(F.sum(weight * vote), F.sum(weight)).alias(
        "weighted_rating"
    )
    reputation = 1 / (error_floor + F.avg((vote - F.col("weighted_rating")) ** 2))

    def compute_consensus(weighted_votes: DataFrame) -> DataFrame:
        return weighted_votes.groupBy("movie_id").agg(
            F.count("*").alias("n_raters"), weighted_mean
        )

    consensus = compute_consensus(votes.withColumn("weight", F.lit(1.0)))
    checkpoint = IterationCheckpoint("consensus")
    with (
        IterativeLookupJoin(votes, ["movie_id"]) as by_movie,
        IterativeLookupJoin(votes, ["user_id"]) as by_user,
    ):
        for _ in range(iterations - 1):
            weights = (
                by_movie.join(consensus)
                .groupBy("user_id")
                .agg(reputation.alias("weight"))
            )
            consensus = checkpoint.store(compute_consensus(by_user.join(weights)))
    return consensus


def well_supported_ratings(
    ratings: DataFrame, min_degree: int = MIN_RATINGS
) -> DataFrame:
    """Compute mean movie ratings in the k-core of the user-movie graph, for k = ``min_degree``."""
    pairs = pair_totals(ratings).withColumns(
        {"a": F.concat(F.lit("u"), "user_id"), "b": F.concat(F.lit("m"), "movie_id")}
    )
    pairs = materialize(pairs.drop("user_id"), "pair-totals")
    core = k_core(pairs.select("a", "b"), min_degree)
    core_user_pairs = lookup(
        pairs, core.select(F.col("node").alias("a")), ["a"], "left_semi"
    )
    return (
        merge_totals(core_user_pairs, "b", "movie_id")
        .join(core.toDF("b", "n_raters"), "b")
        .select("movie_id", "n_raters", "n_ratings", mean_rating())
    )
