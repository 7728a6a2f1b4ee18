"""Statistics and rankings per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import (
    count_by,
    mean_rating,
    filter_by_min_support,
    overall,
)
from stargauge.operators.joins import lookup
from stargauge.operators.ranking import running_sums, top_k, top_k_per_group
from stargauge.operators.sizing import with_reliable_size
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    catalogue,
    filter_finite_ratings,
    deduplicate_movie_titles,
    movie_totals,
)
from stargauge.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def join_titles(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Add titles with a full outer join, keeping unrated movies and those not in the catalogue."""
    return totals.join(deduplicate_movie_titles(movies), "movie_id", "full")


def movie_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's title, mean rating (null if unrated) and rating count (0 if unrated)."""
    return join_titles(totals, movies).select(
        "movie_id", "title", mean_rating(), F.zeroifnull("n_ratings").alias("n_ratings")
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean rating and rating count for every movie in either input."""
    return movie_stats_from_totals(movie_totals(ratings), movies)


def get_top_rated_movie(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the movie with the highest positive mean and at least ``min_ratings`` ratings, if any.

    Ties are broken by the smallest movie id.
    """
    eligible = filter_by_min_support(stats, min_ratings).filter(F.col("avg_rating") > 0)
    return top_k(eligible, [F.desc("avg_rating"), "movie_id"], 1)


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each genre's ``k`` highest-rated movies with at least ``min_ratings`` ratings."""
    candidates = (
        filter_by_min_support(movie_totals(ratings), min_ratings)
        .join(catalogue(movies), "movie_id")
        .select(
            F.explode("genres").alias("genre"),
            "movie_id",
            "title",
            mean_rating(),
            "n_ratings",
        )
    )
    top_movies = top_k_per_group(
        candidates, ["genre"], [F.desc("avg_rating"), "movie_id"], k
    )
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "avg_rating", "n_ratings"
    )


def weighted_movie_ranking(
    ratings: DataFrame, movies: DataFrame, prior_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Rank the rated movies in the catalogue by Bayesian average.

    Each movie gets ``prior_ratings`` pseudo-ratings at the global mean. This keeps a movie with
    one perfect rating from ranking first, without excluding it.
    """
    totals = materialize(movie_totals(ratings), "movie-totals")
    global_mean = overall(totals, F.try_divide(F.sum("total"), F.sum("n_ratings")))
    score = (F.col("total") + prior_ratings * global_mean) / (
        F.col("n_ratings") + prior_ratings
    )
    scored = totals.join(deduplicate_movie_titles(movies), "movie_id").select(
        "movie_id", "title", "n_ratings", score.alias("score")
    )
    return running_sums(scored, [F.desc("score"), "movie_id"], rank=F.lit(1))


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's exact quartiles (no interpolation) and sample standard deviation.

    Quartiles come from a cumulative histogram to avoid collecting a movie's individual ratings.
    """
    histogram = count_by(filter_finite_ratings(ratings), "movie_id", "rating", name="n")
    histogram = materialize(histogram, "histogram")
    n, rating = F.col("n"), F.col("rating")
    summary = histogram.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"), (F.sum(n * rating) / F.sum(n)).alias("mean")
    )
    cumulative = running_sums(
        lookup(histogram, with_reliable_size(summary), ["movie_id"]),
        ["rating"],
        by=["movie_id"],
        n_up_to=n,
    )
    quartiles = (
        F.min(F.when(F.col("n_up_to") >= quantile * F.col("n_ratings"), rating)).alias(
            name
        )
        for name, quantile in QUARTILES.items()
    )
    squared_deviations = F.sum(n * (rating - F.col("mean")) ** 2)
    std_dev = F.sqrt(F.try_divide(squared_deviations, F.col("n_ratings") - 1))
    return cumulative.groupBy("movie_id", "n_ratings").agg(
        *quartiles, std_dev.alias("std_dev")
    )
