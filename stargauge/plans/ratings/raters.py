"""User behaviour: profiles, retention, latest votes, sessions and suspicious accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.times import month_number, utc_date
from stargauge.operators.aggregates import count_by, max_row_by_key, mean_rating
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.similar_sets import find_similar_sets
from stargauge.operators.sizing import with_reliable_size, repartition_for_aggregation
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    catalogue,
    filter_dated_ratings,
    filter_finite_ratings,
    movie_totals,
    pair_totals,
    rated_pairs,
    average_user_movie_ratings,
)
from stargauge.scratch import materialize

VOTE_KEYS = ("user_id", "movie_id")
# Sort order for a user's votes on a movie; the last takes precedence. Null timestamps sort first.
VOTE_ORDER = ("rated_at", "rating")
SESSION_GAP_MINUTES = 30
_MICROS_PER_MINUTE = 60_000_000


def user_rating_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's counts, mean rating, all-user mean for the same movies, and top genre."""
    movie_stats = materialize(
        movie_totals(ratings)
        .join(catalogue(movies), "movie_id", "left")
        .select("movie_id", mean_rating().alias("movie_avg"), "genres"),
        "movie-facts",
    )
    user_movies = lookup(
        pair_totals(ratings),
        movie_stats,
        ["movie_id"],
        skew=KeySkew(ratings, ["movie_id"]),
    )
    user_movies = repartition_for_aggregation(user_movies, "user_id")
    # A movie counts toward every genre; sum its metrics on the first only to avoid double counting.
    per_genre = user_movies.select(
        "*", F.posexplode_outer("genres").alias("place", "genre")
    )
    metrics = {
        "total": F.col("total"),
        "n_ratings": F.col("n_ratings"),
        "n_movies": F.lit(1),
        "crowd_total": F.col("n_ratings") * F.col("movie_avg"),
    }
    is_first_genre = F.zeroifnull("place") == 0
    genre_totals = per_genre.groupBy("user_id", "genre").agg(
        F.sum("n_ratings").alias("votes"),
        *(
            F.sum(F.when(is_first_genre, metric)).alias(name)
            for name, metric in metrics.items()
        ),
    )
    sort_key = F.when(F.col("genre").isNotNull(), F.struct(-F.col("votes"), "genre"))
    profiles = genre_totals.groupBy("user_id").agg(
        F.min(sort_key)["genre"].alias("top_genre"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    crowd_avg = (F.col("crowd_total") / F.col("n_ratings")).alias("crowd_avg")
    return profiles.select(
        "user_id", "n_ratings", "n_movies", mean_rating(), crowd_avg, "top_genre"
    )


def rater_agreement(
    ratings: DataFrame, min_movies: int = 10, min_other_raters: int = MIN_RATINGS
) -> DataFrame:
    """Compare each active user's votes with the leave-one-out mean for each movie.

    ``agreement`` is the Pearson correlation: near 0 for random votes and null for constant votes.
    ``mean_gap`` is the mean absolute difference. Only movies with at least ``min_other_raters``
    other raters are included, and a user must have rated at least ``min_movies`` of them.
    """
    votes = materialize(average_user_movie_ratings(ratings), "votes")
    vote = F.col("vote")
    vote_totals = (
        votes.groupBy("movie_id")
        .agg(F.sum(vote).alias("total"), (F.count("*") - 1).alias("n_others"))
        .filter(F.col("n_others") >= max(min_other_raters, 1))
    )
    others_mean = (F.col("total") - vote) / F.col("n_others")
    correlation = F.try_divide(
        F.covar_pop(vote, others_mean), F.stddev_pop(vote) * F.stddev_pop(others_mean)
    )
    return (
        lookup(votes, with_reliable_size(vote_totals), ["movie_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_movies"),
            correlation.alias("agreement"),
            F.avg(F.abs(vote - others_mean)).alias("mean_gap"),
        )
        .filter(F.col("n_movies") >= min_movies)
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention by ``cohort``, the UTC month of a user's first rating."""
    month = F.trunc(utc_date("rated_at"), "month").alias("month")
    user_months = filter_dated_ratings(ratings).select("user_id", month).distinct()
    cohorts = user_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("user_id"))
    )
    months_later = (month_number("month") - month_number("cohort")).alias(
        "months_later"
    )
    cohort_size = F.max("n_raters").over(Window.partitionBy("cohort"))
    counts = count_by(cohorts, "cohort", months_later, name="n_raters")
    return counts.withColumn("share", F.col("n_raters") / cohort_size)


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking ties by the highest rating."""
    latest = max_row_by_key(filter_finite_ratings(ratings), VOTE_KEYS, VOTE_ORDER)
    return latest.select(*VOTE_KEYS, "rating", "rated_at")


def find_votes_to_upsert(votes: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``votes`` that are new or supersede a ``current`` one, adding ``replaced_rating``.

    Both inputs must be unique by user and movie.
    """
    keys = list(VOTE_KEYS)
    vote = F.struct(*VOTE_ORDER)
    return (
        votes.join(current.select(*keys, vote.alias("old")), keys, "left")
        .filter(F.col("old").isNull() | (vote > F.col("old")))
        .select(*votes.columns, F.col("old.rating").alias("replaced_rating"))
    )


def aggregate_rating_spans(
    ratings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute totals, ``first_at`` and ``last_at`` per user and ``gap_minutes`` tumbling window.

    Ratings in one window always belong to the same session. Pre-aggregating them limits even the
    most active user to one row per window.
    """
    micros = F.unix_micros("rated_at")
    window_start = micros - F.pmod(micros, F.lit(gap_minutes * _MICROS_PER_MINUTE))
    return (
        filter_dated_ratings(ratings)
        .groupBy("user_id", window_start.alias("stretch"))
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            F.sum("rating").alias("total"),
            F.count("*").alias("n_ratings"),
        )
        .drop("stretch")
    )


def with_session_start(
    spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add each span's session ``start``. A gap longer than ``gap_minutes`` starts a new session.

    Spans may overlap, for example a stored session and a late-arriving rating.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.max("last_at").over(preceding_window)
    )
    is_new_session = F.isnull("pause") | (
        F.col("pause") > gap_minutes * _MICROS_PER_MINUTE
    )
    session_start = F.max(F.when(is_new_session, F.col("first_at"))).over(user_window)
    return (
        spans.withColumn("pause", gap_micros)
        .withColumn("start", session_start)
        .drop("pause")
    )


def copycat_raters(
    ratings: DataFrame, min_movies: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all active user pairs whose rated movies have Jaccard similarity >= ``min_jaccard``."""
    user_movies = rated_pairs(ratings).toDF("owner", "element")
    pairs = find_similar_sets(
        materialize(user_movies, "rated"), min_movies, min_jaccard
    )
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})
