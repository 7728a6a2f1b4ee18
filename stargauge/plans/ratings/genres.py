"""Exact and approximate statistics per genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.genres import listed_genres
from stargauge.functions.times import utc_date
from stargauge.operators.aggregates import (
    max_values_by_key,
    mean_rating,
    merge_totals,
    filter_by_min_support,
)
from stargauge.operators.joins import lookup
from stargauge.operators.sampling import sample_parquet_rows
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    filter_dated_ratings,
    aggregate_genre_totals,
    movie_genres,
    movie_totals,
)

ALL_YEARS = "all"
# 2**15 registers: a standard error of about 0.6%, in 32 KB per sketch.
SKETCH_LOG2_REGISTERS = 15


def join_genre_lists(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join per-movie totals to the movies that have at least one genre."""
    genre_lists = max_values_by_key(movies, "movie_id", "genres")
    return totals.join(
        genre_lists.filter(listed_genres("genres").isNotNull()), "movie_id"
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per entry, including duplicate and empty entries."""
    return df.withColumn("genre", F.explode(listed_genres("genres"))).drop("genres")


def sum_totals_by_genre_entry(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Sum per-movie totals by genre. A movie that lists a genre twice is counted twice."""
    return merge_totals(explode_genres(join_genre_lists(totals, movies)), "genre")


def genre_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each rated genre's mean and count over individual ratings, not movie means."""
    return sum_totals_by_genre_entry(totals, movies).select(
        "genre", mean_rating(), "n_ratings"
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the mean rating and rating count for each genre that has ratings."""
    return genre_stats_from_totals(movie_totals(ratings), movies)


def sampled_genre_ratings(
    stored_ratings: DataFrame, movies: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each genre's mean from a deterministic sample of a Parquet ratings table."""
    totals = movie_totals(sample_parquet_rows(stored_ratings, fraction, seed))
    return aggregate_genre_totals(totals, movies).select(
        "genre", F.col("n_ratings").alias("n_sampled"), mean_rating()
    )


def estimate_genre_percentiles(
    ratings: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    min_ratings: int = MIN_RATINGS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of mean movie ratings within each genre.

    Each estimate is the mean of a movie whose relative rank is within ``rank_error`` of the target.
    """
    totals = filter_by_min_support(movie_totals(ratings), min_ratings).join(
        movie_genres(movies), "movie_id"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = totals.groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.percentile_approx(mean_rating(), quantiles, round(1 / rank_error)).alias(
            "means"
        ),
    )
    exploded = summary.select(
        "genre", "n_movies", F.posexplode("means").alias("place", "avg_rating")
    )
    percentile = F.get(F.lit(list(percentiles)), F.col("place")).alias("percentile")
    return exploded.select("genre", percentile, "n_movies", "avg_rating")


def rater_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users who rated each ``genre`` in each UTC ``year``.

    Sketches from separate batches can be unioned and passed to ``estimate_genre_reach``.
    """
    # Hash the ids first because sketches ignore empty strings.
    rating_events = filter_dated_ratings(ratings).select(
        "movie_id",
        F.year(utc_date("rated_at")).alias("year"),
        F.xxhash64("user_id").alias("user"),
    )
    return (
        lookup(rating_events, movie_genres(movies), ["movie_id"])
        .groupBy("genre", "year")
        .agg(F.hll_sketch_agg("user", SKETCH_LOG2_REGISTERS).alias("sketch"))
    )


def estimate_genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct rater count per year and across all years."""
    periods = F.array(F.col("year").cast("string"), F.lit(ALL_YEARS))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_raters"))
    )
