"""Streaming queries run on a replay of the stored data. Each returns its final output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.sizing import partitions_sized_for
from stargauge.queries.review_reports import OUTPUT_CTES
from stargauge.queries.sql_views import (
    CSV_RECORD_CTES,
    DELIVERY_CTES,
    HISTORY_CTES,
    REVIEW_CTES,
    place,
    build_review_ctes,
)
from stargauge.scratch import scratch_path
from stargauge.sources.replay import replay_stream
from stargauge.sources.warehouse import read_table, read_tables
from stargauge.streaming import ratings, reviews
from stargauge.streaming.runner import StreamJob


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., None],
    source_table: str,
    *static_tables: str,
) -> DataFrame:
    """Run a streaming query over a full replay of ``source_table`` and return its output table."""
    job = StreamJob(spark, scratch_path(spark, "stream"))
    with partitions_sized_for(read_table(spark, data_dir, source_table)):
        start_query(
            job,
            replay_stream(spark, data_dir, source_table),
            *read_tables(spark, data_dir, *static_tables),
        )
        job.wait()
    return job.table().read()


def stream_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's average rating and rating count as rating files arrive."""
    return _replay_stream(
        spark, data_dir, ratings.keep_movie_stats, "rating_lines", "movies"
    )


STREAM_MOVIE_STATS_SQL = f"""WITH {HISTORY_CTES}, {DELIVERY_CTES}
SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM new_ratings LEFT JOIN catalogue USING (movie_id) GROUP BY 1, 2"""


def stream_genre_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each genre's daily average rating and count, updating past days for late data."""
    result_df = _replay_stream(
        spark, data_dir, ratings.keep_genre_daily_ratings, "ratings", "movies"
    )
    return result_df.select("genre", "rated_on", "n_ratings", "avg_rating")


STREAM_GENRE_DAILY_RATINGS_SQL = f"""WITH {HISTORY_CTES}
SELECT genre, rated_on, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM dated JOIN movie_genres USING (movie_id) GROUP BY 1, 2"""


def stream_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's average rating by gender and age band as ratings arrive."""
    result_df = _replay_stream(
        spark, data_dir, ratings.keep_audience_ratings, "ratings", "users"
    )
    return result_df.select("movie_id", "gender", "age_band", "n_ratings", "avg_rating")


STREAM_AUDIENCE_RATINGS_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, gender, age_band, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM votes JOIN audiences USING (user_id) GROUP BY 1, 2, 3"""


def stream_one_vote_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's average rating using only each user's latest rating of it."""
    result_df = _replay_stream(
        spark, data_dir, ratings.keep_one_vote_per_user, "ratings"
    )
    return result_df.select("movie_id", "n_raters", "avg_rating")


STREAM_ONE_VOTE_PER_USER_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, count(*) AS n_raters, avg(rating) AS avg_rating
FROM (FROM votes QUALIFY {place("rated_at DESC NULLS LAST, rating DESC", "user_id, movie_id")} = 1)
GROUP BY 1"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most rated movies per seven-day window, sliding by one day."""
    result_df = _replay_stream(spark, data_dir, ratings.keep_trending_movies, "ratings")
    return result_df.select(
        "window_start", "rank", "movie_id", "n_ratings", "avg_rating"
    )


STREAM_TRENDING_MOVIES_SQL = f"""WITH {HISTORY_CTES}
SELECT window_start, {place("count(*) DESC, movie_id", "window_start")} AS rank, movie_id,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT *, rated_on - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM dated)
GROUP BY window_start, movie_id QUALIFY rank <= 5"""


def stream_rating_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming ratings to identify users who rate in bulk."""
    result_df = _replay_stream(spark, data_dir, ratings.keep_rating_sittings, "ratings")
    return result_df.select("user_id", "first_at", "last_at", "n_ratings", "avg_rating")


STREAM_RATING_SITTINGS_SQL = f"""WITH {HISTORY_CTES},
gaps AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER in_order > 1800000000 AS pause
    FROM dated WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at))
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
      FROM gaps)
GROUP BY user_id, sitting"""


def stream_top_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review files as they arrive and update the top five words per category."""
    return _replay_stream(
        spark, data_dir, reviews.keep_top_words_by_category, "review_files", "stopwords"
    )


STREAM_TOP_WORDS_BY_CATEGORY_SQL = f"""
WITH {CSV_RECORD_CTES}, {build_review_ctes("csv_records")}, {OUTPUT_CTES} SELECT * FROM top_related_words"""


def stream_aspect_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cleaned row counts by aspect and sentiment, flagging each sentiment's top aspect."""
    return _replay_stream(
        spark, data_dir, reviews.keep_aspect_sentiment_counts, "reviews", "stopwords"
    )


STREAM_ASPECT_SENTIMENT_COUNTS_SQL = f"""WITH {REVIEW_CTES}
SELECT aspect, sentiment, count(*) AS total,
       {place("count(*) DESC, aspect", "sentiment")} = 1 AS is_top
FROM cleaned WHERE aspect IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1, 2"""
