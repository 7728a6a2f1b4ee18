"""Shared views of ratings, movies and users for the rating analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.audience import AGE_BANDS, FEMALE, MALE, AgeBand, age_band
from stargauge.functions.genres import distinct_genres
from stargauge.functions.numbers import is_finite
from stargauge.operators.aggregates import (
    max_values_by_key,
    mean_rating,
    merge_totals,
    rating_totals,
)
from stargauge.operators.joins import lookup
from stargauge.operators.relational import (
    drop_blank_values,
    filter_by_label,
    require_not_null,
)
from stargauge.operators.sizing import repartition_for_aggregation
from stargauge.scratch import materialize

MIN_RATINGS = 5


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows whose rating is null, NaN or infinite."""
    return ratings.filter(is_finite(F.col("rating")))


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Keep finite ratings that have a timestamp."""
    return require_not_null(filter_finite_ratings(ratings), "rated_at")


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals by movie. Joining these instead of raw ratings avoids hot keys."""
    return rating_totals(filter_finite_ratings(ratings), "movie_id")


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals by user and movie."""
    keys = "user_id", "movie_id"
    return rating_totals(
        repartition_for_aggregation(filter_finite_ratings(ratings), *keys), *keys
    )


def average_user_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean rating (``vote``) for each user-movie pair."""
    return pair_totals(ratings).select(
        "user_id", "movie_id", mean_rating().alias("vote")
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a finite rating."""
    pairs = filter_finite_ratings(ratings).select("user_id", "movie_id")
    return repartition_for_aggregation(pairs, *pairs.columns).distinct()


def materialize_by_user(pairs: DataFrame) -> DataFrame:
    """Sort and materialize user-movie rows for jobs that repeatedly group by user.

    Co-locating each user's rows allows partial aggregation before a shuffle. The sort key
    includes the movie so that a very active user's rows are still split across tasks.
    """
    return materialize(pairs.orderBy("user_id", "movie_id"), "pairs-by-user")


def deduplicate_movie_titles(movies: DataFrame) -> DataFrame:
    """Return one row per movie, keeping the maximum title regardless of row order."""
    return max_values_by_key(movies, "movie_id", "title")


def get_titled_movies(movies: DataFrame) -> DataFrame:
    """Return deduplicated movies whose title is neither null nor empty."""
    return drop_blank_values(deduplicate_movie_titles(movies), "title")


def catalogue(movies: DataFrame) -> DataFrame:
    """Return one row per movie, with its ``title`` and an array of its distinct ``genres``."""
    deduplicated = max_values_by_key(movies, "movie_id", "title", "genres")
    return deduplicated.withColumn("genres", distinct_genres("genres"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and ``genre``."""
    deduplicated = max_values_by_key(movies, "movie_id", "genres")
    return deduplicated.select(
        "movie_id", F.explode(distinct_genres("genres")).alias("genre")
    )


def aggregate_genre_totals(
    totals: DataFrame, movies: DataFrame, *by: Column | str
) -> DataFrame:
    """Roll up per-movie totals by genre and ``by``, counting a movie in each of its genres."""
    return merge_totals(totals.join(movie_genres(movies), "movie_id"), "genre", *by)


def get_user_demographics(
    users: DataFrame, bands: Sequence[AgeBand] = AGE_BANDS
) -> DataFrame:
    """Return one row per user, with ``gender`` and ``age_band``."""
    deduplicated = max_values_by_key(users, "user_id", "gender", "age")
    return deduplicated.select(
        "user_id", "gender", age_band(F.col("age"), bands).alias("age_band")
    )


def audiences(users: DataFrame) -> DataFrame:
    """Return demographics for male and female users with a known age band."""
    return require_not_null(
        filter_by_label(get_user_demographics(users), "gender", MALE, FEMALE),
        "age_band",
    )


def join_user_attributes(ratings: DataFrame, user_attributes: DataFrame) -> DataFrame:
    """Join finite ratings to a table with one row per user, dropping unmatched ratings."""
    return lookup(filter_finite_ratings(ratings), user_attributes, ["user_id"])
