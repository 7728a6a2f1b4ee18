"""Ratings by user demographics: gender, age band and occupation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.audience import AGE_BANDS, FEMALE, MALE, AgeBand
from stargauge.operators.aggregates import (
    conditional_means,
    max_values_by_key,
    mean_rating,
    filter_by_min_support,
    overall,
    rating_totals,
    sum_by,
)
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.ranking import top_k_per_group
from stargauge.operators.relational import drop_blank_values
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    audiences,
    filter_finite_ratings,
    aggregate_genre_totals,
    movie_genres,
    deduplicate_movie_titles,
    get_user_demographics,
    get_titled_movies,
    join_user_attributes,
)
from stargauge.scratch import materialize

SUBTOTAL_LABEL = "all"
GENDER_MEAN_COLUMNS = {MALE: "male_avg", FEMALE: "female_avg"}


def _select_rating_columns(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id", "rating")


def pivot_audience_means(
    totals: DataFrame, bands: Sequence[AgeBand] = AGE_BANDS
) -> DataFrame:
    """Pivot totals to one row per movie, with a mean for each ``gender`` and each ``age_band``."""
    band_columns = {band.label: band.mean_column for band in bands}
    return totals.groupBy("movie_id").agg(
        *conditional_means("gender", GENDER_MEAN_COLUMNS),
        *conditional_means("age_band", band_columns)
    )


def compute_audience_means(
    ratings: DataFrame, users: DataFrame, bands: Sequence[AgeBand] = AGE_BANDS
) -> DataFrame:
    """Compute mean ratings by gender and by age band for each movie rated by a known user."""
    enriched = join_user_attributes(
        _select_rating_columns(ratings), get_user_demographics(users, bands)
    )
    totals = enriched.withColumns({"total": F.col("rating"), "n_ratings": F.lit(1)})
    return pivot_audience_means(totals, bands)


def join_to_titled_movies(metrics: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join titled movies to ``metrics``, keeping unrated movies and dropping unknown ids."""
    return get_titled_movies(movies).join(metrics, "movie_id", "left")


def movie_ratings_by_gender(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each titled movie's mean rating by gender, with nulls where there are no ratings."""
    means = compute_audience_means(ratings, users).select(
        "movie_id", *GENDER_MEAN_COLUMNS.values()
    )
    return join_to_titled_movies(means, movies)


def movie_ratings_by_age(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    bands: Sequence[AgeBand] = AGE_BANDS,
) -> DataFrame:
    """Return each titled movie's mean rating by age band, with nulls where there are no ratings."""
    means = compute_audience_means(ratings, users, bands).drop(
        *GENDER_MEAN_COLUMNS.values()
    )
    return join_to_titled_movies(means, movies)


def enrich_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ratings from known users, enriched with gender, age band and movie title."""
    skew = KeySkew(ratings, ["movie_id"])
    enriched = join_user_attributes(ratings, get_user_demographics(users))
    return lookup(
        enriched, deduplicate_movie_titles(movies), ["movie_id"], "left", skew
    ).select("user_id", "movie_id", "rating", "rated_at", "gender", "age_band", "title")


def aggregate_audience_totals(ratings: DataFrame, demographics: DataFrame) -> DataFrame:
    """Aggregate rating totals by movie, gender and age band."""
    enriched = join_user_attributes(_select_rating_columns(ratings), demographics)
    return rating_totals(enriched, "movie_id", "gender", "age_band")


def top_movies_per_audience(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    k: int = 5,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the ``k`` top-rated titled movies per gender and age band that meet ``min_ratings``."""
    candidates = (
        filter_by_min_support(
            aggregate_audience_totals(ratings, audiences(users)), min_ratings
        )
        .join(get_titled_movies(movies), "movie_id")
        .withColumn("avg_rating", mean_rating())
    )
    top_movies = top_k_per_group(
        candidates, ["gender", "age_band"], [F.desc("avg_rating"), "movie_id"], k
    )
    return top_movies.select(
        "gender", "age_band", "rank", "movie_id", "title", "avg_rating", "n_ratings"
    )


def genre_audience_totals(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each genre's mean, rating count and distinct raters by gender and age band.

    Subtotals are included. A user belongs to exactly one segment per genre, so subtotals can sum
    the segments' rater counts instead of repeating a distinct count for each grouping set.
    """
    genre_ratings = lookup(
        _select_rating_columns(filter_finite_ratings(ratings)),
        movie_genres(movies),
        ["movie_id"],
    )
    per_user = rating_totals(genre_ratings, "user_id", "genre").join(
        audiences(users), "user_id"
    )
    sums = [F.sum(name).alias(name) for name in ("total", "n_ratings", "n_raters")]
    group_keys = ["genre", "gender", "age_band"]
    segment_totals = (
        per_user.withColumn("n_raters", F.lit(1)).groupBy(*group_keys).agg(*sums)
    )
    grouping_sets = [group_keys, ["genre", "gender"], ["genre", "age_band"], ["genre"]]
    return (
        segment_totals.groupingSets(grouping_sets, *group_keys)
        .agg(*sums)
        .fillna(SUBTOTAL_LABEL, ["gender", "age_band"])
        .select(*group_keys, mean_rating(), "n_ratings", "n_raters")
    )


def gender_gap_movies(
    ratings: DataFrame, users: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute each movie's male minus female mean rating, with Welch's standard error.

    Only movies with at least ``min_ratings`` ratings from each gender are included.
    """

    def rating_for_gender(gender: str) -> Column:
        return F.when(F.col("gender") == gender, F.col("rating"))

    def variance_of_mean(rating: Column) -> Column:
        return F.try_divide(F.var_samp(rating), F.count(rating))

    male = rating_for_gender(MALE)
    female = rating_for_gender(FEMALE)
    return (
        join_user_attributes(
            _select_rating_columns(ratings),
            max_values_by_key(users, "user_id", "gender"),
        )
        .groupBy("movie_id")
        .agg(
            F.count(male).alias("n_male"),
            F.count(female).alias("n_female"),
            (F.avg(male) - F.avg(female)).alias("gap"),
            F.sqrt(variance_of_mean(male) + variance_of_mean(female)).alias(
                "std_error"
            ),
        )
        .filter(F.least("n_male", "n_female") >= min_ratings)
    )


def occupation_genre_ratings(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Compute the rating count, mean and lift for each occupation and genre.

    ``lift`` is the genre's share of the occupation's ratings divided by its overall share.
    """
    occupations = drop_blank_values(
        max_values_by_key(users, "user_id", "occupation"), "occupation"
    )
    per_movie = rating_totals(
        join_user_attributes(_select_rating_columns(ratings), occupations),
        "movie_id",
        "occupation",
    )
    totals = materialize(
        aggregate_genre_totals(per_movie, movies, "occupation"), "occupation-genres"
    )
    occupation_share = F.col("n_ratings") / F.col("n_occupation")
    overall_share = F.col("n_genre") / overall(totals, F.sum("n_ratings"))
    return (
        filter_by_min_support(totals, min_ratings)
        .join(
            sum_by(totals, "occupation", column="n_ratings", name="n_occupation"),
            "occupation",
        )
        .join(sum_by(totals, "genre", column="n_ratings", name="n_genre"), "genre")
        .withColumn("lift", occupation_share / overall_share)
        .select("occupation", "genre", "n_ratings", mean_rating(), "lift")
    )
