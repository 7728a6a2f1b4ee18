"""Movie statistics and rankings over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.ratings import adjusted, audits, movies, timeline
from stargauge.queries.sql_views import HISTORY_CTES, place, trim_sql
from stargauge.sources.warehouse import read_table, read_tables


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count for every catalogued or rated movie."""
    return movies.movie_rating_stats(*read_tables(spark, data_dir, "ratings", "movies"))


MOVIE_RATING_STATS_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, title, avg_rating, coalesce(n_ratings, 0) AS n_ratings
FROM catalogue FULL JOIN means USING (movie_id)"""


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the highest mean rating among those with at least five ratings."""
    return movies.get_top_rated_movie(movie_rating_stats(spark, data_dir))


TOP_RATED_MOVIE_SQL = f"""{MOVIE_RATING_STATS_SQL}
WHERE n_ratings >= 5 AND avg_rating > 0 ORDER BY avg_rating DESC, movie_id LIMIT 1"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated movies per genre among those with at least five ratings."""
    return movies.top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TOP_MOVIES_PER_GENRE_SQL = f"""WITH {HISTORY_CTES}
SELECT genre, {place("avg_rating DESC, movie_id", "genre")} AS rank,
       movie_id, title, avg_rating, n_ratings
FROM means JOIN catalogue USING (movie_id) JOIN movie_genres USING (movie_id)
WHERE n_ratings >= 5 QUALIFY rank <= 5"""


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by Bayesian average, shrinking those with few ratings toward the global mean."""
    return movies.weighted_movie_ranking(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


WEIGHTED_MOVIE_RANKING_SQL = f"""WITH {HISTORY_CTES}
SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS rank
FROM (SELECT movie_id, title, count(*) AS n_ratings,
             (sum(rating) + 5 * (SELECT avg(rating) FROM votes)) / (count(*) + 5) AS score
      FROM votes JOIN catalogue USING (movie_id) GROUP BY 1, 2)"""


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and standard deviation per movie to identify polarizing movies."""
    return movies.movie_rating_distribution(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_DISTRIBUTION_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, n AS n_ratings, sorted[ceil(n * 0.25)::INT] AS q1,
       sorted[ceil(n * 0.5)::INT] AS median, sorted[ceil(n * 0.75)::INT] AS q3, std_dev
FROM (SELECT movie_id, count(*) AS n, list(rating ORDER BY rating) AS sorted,
             stddev_samp(rating) AS std_dev
      FROM votes GROUP BY 1)"""


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative mean and count at the end of every day it was rated."""
    return timeline.movie_rating_history(read_table(spark, data_dir, "ratings"))


_DAILY_TOTALS_CTE = """
days AS (SELECT movie_id, rated_on, count(*) AS n, sum(rating) AS s FROM dated GROUP BY ALL)"""

MOVIE_RATING_HISTORY_SQL = f"""WITH {HISTORY_CTES}, {_DAILY_TOTALS_CTE}
SELECT movie_id, rated_on, n AS n_day, (sum(n) OVER so_far)::BIGINT AS n_ratings,
       sum(s) OVER so_far / sum(n) OVER so_far AS avg_rating
FROM days WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_on)"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a movie received more ratings than in the previous 28 days combined."""
    return timeline.rating_bursts(read_table(spark, data_dir, "ratings"))


RATING_BURSTS_SQL = f"""WITH {HISTORY_CTES}, {_DAILY_TOTALS_CTE}
SELECT d.movie_id, d.rated_on, d.n AS n_day, d.s / d.n AS avg_day,
       coalesce(sum(b.n), 0)::BIGINT AS n_before, sum(b.s) / sum(b.n) AS avg_before
FROM days d LEFT JOIN days b
  ON b.movie_id = d.movie_id AND b.rated_on BETWEEN d.rated_on - 28 AND d.rated_on - 1
WHERE d.n >= 5 GROUP BY d.movie_id, d.rated_on, d.n, d.s HAVING d.n > n_before"""


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's mean rating for user bias."""
    return adjusted.debiased_movie_ratings(read_table(spark, data_dir, "ratings"))


_BIAS_ITERATION_CTES = "".join(
    f""",
movie_{step} AS MATERIALIZED (
    SELECT movie_id, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN user_{step - 1} USING (user_id) GROUP BY 1),
user_{step} AS MATERIALIZED (
    SELECT user_id, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN movie_{step} USING (movie_id) GROUP BY 1)"""
    for step in range(1, 11)
)

DEBIASED_MOVIE_RATINGS_SQL = f"""WITH {HISTORY_CTES},
centred AS (SELECT *, rating - avg(rating) OVER () AS deviation FROM votes),
user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM votes){_BIAS_ITERATION_CTES}
SELECT movie_id, n_ratings, avg_rating, (SELECT avg(rating) FROM votes) + bias AS adjusted_rating
FROM means JOIN movie_10 USING (movie_id)"""


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie ratings, downweighting users who consistently deviate from the consensus."""
    return adjusted.reputation_weighted_ratings(read_table(spark, data_dir, "ratings"))


_REPUTATION_ITERATION_CTES = "".join(
    f""",
movie_{step} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_raters, sum(weight * score) / sum(weight) AS weighted_rating
    FROM scores JOIN user_{step - 1} USING (user_id) GROUP BY 1),
user_{step} AS MATERIALIZED (
    SELECT user_id, 1 / (0.25 + avg((score - weighted_rating) ** 2)) AS weight
    FROM scores JOIN movie_{step} USING (movie_id) GROUP BY 1)"""
    for step in range(1, 11)
)

REPUTATION_WEIGHTED_RATINGS_SQL = f"""WITH {HISTORY_CTES},
user_0 AS (SELECT DISTINCT user_id, 1::DOUBLE AS weight FROM scores){_REPUTATION_ITERATION_CTES}
SELECT * FROM movie_10"""


def well_supported_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings in the 5-core: at least five movies per user and users per movie."""
    return adjusted.well_supported_ratings(read_table(spark, data_dir, "ratings"))


WELL_SUPPORTED_RATINGS_SQL = f"""WITH RECURSIVE {HISTORY_CTES},
peeled(user_id, movie_id, settled) AS (
    SELECT user_id, movie_id, false FROM scores
    UNION ALL
    SELECT user_id, movie_id, min(support) OVER () >= 5
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                          count(*) OVER (PARTITION BY movie_id)) AS support
          FROM peeled WHERE NOT settled)
    QUALIFY support >= 5)
SELECT movie_id, count(DISTINCT user_id) AS n_raters, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM votes JOIN peeled USING (user_id, movie_id) WHERE settled GROUP BY 1"""


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that are incomplete, out of range, duplicated or orphaned."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return audits.rating_integrity_audit(*tables)


RATING_INTEGRITY_AUDIT_SQL = """
UNPIVOT (
    SELECT count(*) AS "all",
           count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
           count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0.5 AND 5) AS out_of_range,
           count(*) FILTER (rated_at IS NULL) AS no_time,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS unknown_user,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM ratings)
ON COLUMNS(*) INTO NAME check_name VALUE n_rows"""


def unlisted_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned movie and user IDs, each with any known ID it matches after normalization."""
    return audits.unlisted_id_audit(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


UNLISTED_ID_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, id, n_rows, min({kind}_id) AS listed_as
FROM (SELECT {kind}_id AS id, count(*) AS n_rows
      FROM ratings ANTI JOIN {kind}s USING ({kind}_id) GROUP BY 1)
LEFT JOIN {kind}s ON ltrim({trim_sql("id")}, '0') = ltrim({trim_sql(f"{kind}_id")}, '0')
GROUP BY ALL""" for kind in ("movie", "user"))
