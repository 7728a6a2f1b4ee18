"""Exact and approximate genre statistics over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.ratings import genres, timeline
from stargauge.queries.inputs import create_scratch_table
from stargauge.queries.sql_views import HISTORY_CTES, explode_genres_sql
from stargauge.sources.warehouse import read_tables


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count per genre."""
    return genres.genre_rating_stats(*read_tables(spark, data_dir, "ratings", "movies"))


GENRE_RATING_STATS_SQL = f"""WITH {HISTORY_CTES}
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM votes JOIN {explode_genres_sql("catalogue")} USING (movie_id) GROUP BY 1"""


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating count and mean per genre, with a three-month moving average."""
    return timeline.genre_monthly_trend(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


GENRE_MONTHLY_TREND_SQL = f"""WITH {HISTORY_CTES},
months AS (
    SELECT genre, date_trunc('month', rated_on)::DATE AS month_start,
           count(*) AS n, sum(rating) AS s
    FROM dated JOIN movie_genres USING (movie_id) GROUP BY ALL)
SELECT m.genre, m.month_start, m.n AS n_ratings, m.s / m.n AS avg_rating,
       sum(b.s) / sum(b.n) AS avg_3_months
FROM months m JOIN months b
  ON b.genre = m.genre AND date_diff('month', b.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.genre, m.month_start, m.n, m.s"""


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from stored sketches."""
    sketches = create_scratch_table(spark, "rater-sketches")
    sketches.append(
        genres.rater_sketches(*read_tables(spark, data_dir, "ratings", "movies"))
    )
    return genres.estimate_genre_reach(sketches.read())


def approx_genre_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of mean movie rating per genre."""
    return genres.estimate_genre_percentiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def sampled_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean rating per genre from a reproducible 10% random sample."""
    return genres.sampled_genre_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
