"""Queries over stored ratings by gender, age band and occupation."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.ratings import audiences
from stargauge.queries.inputs import create_scratch_table
from stargauge.queries.sql_views import HISTORY_CTES, place
from stargauge.sources.warehouse import read_tables

_TABLES = ("ratings", "users", "movies")

_PER_TITLED_MOVIE_SQL = """
FROM catalogue LEFT JOIN votes USING (movie_id) LEFT JOIN raters USING (user_id)
WHERE title <> '' GROUP BY 1, 2"""


def movie_ratings_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by gender for each movie with a title."""
    return audiences.movie_ratings_by_gender(*read_tables(spark, data_dir, *_TABLES))


MOVIE_RATINGS_BY_GENDER_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, title, avg(rating) FILTER (gender = 'M') AS male_avg,
       avg(rating) FILTER (gender = 'F') AS female_avg {_PER_TITLED_MOVIE_SQL}"""


def movie_ratings_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating in four age bands for each movie with a title."""
    return audiences.movie_ratings_by_age(*read_tables(spark, data_dir, *_TABLES))


AGE_BAND_MEAN_EXPRS = """avg(rating) FILTER (age <= 18) AS avg_0_18,
       avg(rating) FILTER (age BETWEEN 19 AND 35) AS avg_18_35,
       avg(rating) FILTER (age BETWEEN 36 AND 50) AS avg_35_50,
       avg(rating) FILTER (age > 50) AS avg_50_plus"""

MOVIE_RATINGS_BY_AGE_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, title, {AGE_BAND_MEAN_EXPRS} {_PER_TITLED_MOVIE_SQL}"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with user gender, age band and movie title, and store the result."""
    table = create_scratch_table(spark, "enriched-ratings")
    table.replace(audiences.enrich_ratings(*read_tables(spark, data_dir, *_TABLES)))
    return table.read()


ENRICH_RATINGS_SQL = f"""WITH {HISTORY_CTES}
SELECT user_id, movie_id, rating, rated_at, gender, age_band, title
FROM votes JOIN raters USING (user_id) LEFT JOIN catalogue USING (movie_id)"""


def top_movies_per_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated movies for each combination of gender and age band."""
    return audiences.top_movies_per_audience(*read_tables(spark, data_dir, *_TABLES))


TOP_MOVIES_PER_AUDIENCE_SQL = f"""WITH {HISTORY_CTES}
SELECT gender, age_band, {place("avg(rating) DESC, movie_id", "gender, age_band")} AS rank,
       movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM votes JOIN audiences USING (user_id) JOIN catalogue USING (movie_id)
WHERE title <> '' GROUP BY gender, age_band, movie_id, title
HAVING n_ratings >= 5 QUALIFY rank <= 5"""


def genre_audience_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rating, count and distinct raters per genre, cubed by gender and age band."""
    return audiences.genre_audience_totals(*read_tables(spark, data_dir, *_TABLES))


GENRE_AUDIENCE_TOTALS_SQL = f"""WITH {HISTORY_CTES}
SELECT genre, coalesce(a.gender, 'all') AS gender, coalesce(a.age_band, 'all') AS age_band,
       avg(rating) AS avg_rating, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
FROM votes JOIN audiences a USING (user_id) JOIN movie_genres USING (movie_id)
GROUP BY genre, CUBE (a.gender, a.age_band)"""


def gender_gap_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the male-female rating gap and its standard error for frequently rated movies."""
    return audiences.gender_gap_movies(
        *read_tables(spark, data_dir, "ratings", "users")
    )


GENDER_GAP_MOVIES_SQL = f"""WITH {HISTORY_CTES},
sides AS (
    SELECT movie_id, gender, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS spread
    FROM votes JOIN raters USING (user_id) GROUP BY 1, 2 HAVING n >= 5)
SELECT movie_id, m.n AS n_male, f.n AS n_female, m.mean - f.mean AS gap,
       sqrt(m.spread / m.n + f.spread / f.n) AS std_error
FROM sides m JOIN sides f USING (movie_id) WHERE m.gender = 'M' AND f.gender = 'F'"""


def occupation_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and lift in rating share for each occupation and genre."""
    return audiences.occupation_genre_ratings(*read_tables(spark, data_dir, *_TABLES))


OCCUPATION_GENRE_RATINGS_SQL = f"""WITH {HISTORY_CTES}
SELECT *, (n_ratings / sum(n_ratings) OVER (PARTITION BY occupation))
          / (sum(n_ratings) OVER (PARTITION BY genre) / sum(n_ratings) OVER ()) AS lift
FROM (SELECT occupation, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM votes JOIN raters USING (user_id) JOIN movie_genres USING (movie_id)
      WHERE occupation <> '' GROUP BY 1, 2)
QUALIFY n_ratings >= 5"""
