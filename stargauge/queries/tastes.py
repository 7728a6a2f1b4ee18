"""Rating behaviour queries: user profiles, near-duplicate accounts and movie audience overlap."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.ratings import neighbours, raters
from stargauge.queries.sql_views import HISTORY_CTES, place
from stargauge.sources.warehouse import read_table, read_tables

_MOVIE_PAIR_CTES = """
sizes AS (SELECT movie_id, count(*) AS n, sqrt(sum(score * score)) AS norm FROM scores GROUP BY 1),
movie_pairs AS (
    SELECT p.*, a.n + b.n - n_common AS n_either, a.norm * b.norm AS norms
    FROM (SELECT x.movie_id, y.movie_id AS other_id, count(*) AS n_common,
                 sum(x.score * y.score) AS dot
          FROM scores x JOIN scores y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
          GROUP BY 1, 2 HAVING n_common >= 5) p
    JOIN sizes a ON a.movie_id = p.movie_id JOIN sizes b ON b.movie_id = p.other_id)"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, average rating vs. all users', and most rated genre."""
    return raters.user_rating_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


USER_RATING_PROFILES_SQL = f"""WITH {HISTORY_CTES},
favourites AS (
    SELECT user_id, genre AS top_genre FROM votes JOIN movie_genres USING (movie_id)
    GROUP BY 1, 2 QUALIFY {place("count(*) DESC, genre", "user_id")} = 1)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, avg(means.avg_rating) AS crowd_avg, top_genre
FROM votes JOIN means USING (movie_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_genre"""


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each active user's ratings with other users' averages to detect random voting."""
    return raters.rater_agreement(read_table(spark, data_dir, "ratings"))


RATER_AGREEMENT_SQL = f"""WITH {HISTORY_CTES}
SELECT user_id, count(*) AS n_movies, nullif(corr(score, others), 'NaN') AS agreement,
       avg(abs(score - others)) AS mean_gap
FROM (SELECT user_id, score, avg(score) OVER crowd AS others FROM scores
      WINDOW crowd AS (PARTITION BY movie_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
      QUALIFY count(*) OVER crowd >= 5)
GROUP BY 1 HAVING n_movies >= 10"""


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by the month of the first rating."""
    return raters.rater_retention(read_table(spark, data_dir, "ratings"))


RATER_RETENTION_SQL = f"""WITH {HISTORY_CTES},
newcomers AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS size
    FROM (SELECT user_id, date_trunc('month', min(rated_on))::DATE AS cohort FROM dated GROUP BY 1))
SELECT cohort, date_diff('month', cohort, date_trunc('month', rated_on))::INT AS months_later,
       count(DISTINCT user_id) AS n_raters, n_raters / min(size) AS share
FROM dated JOIN newcomers USING (user_id) GROUP BY 1, 2"""


def copycat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of accounts that rated nearly the same movies, a sign of vote stuffing."""
    return raters.copycat_raters(read_table(spark, data_dir, "ratings"))


COPYCAT_RATERS_SQL = f"""WITH {HISTORY_CTES},
active AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM scores QUALIFY n >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM active a JOIN active b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING overlap >= 0.5"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five nearest neighbours by cosine similarity of user ratings."""
    return neighbours.similar_movies(read_table(spark, data_dir, "ratings"))


SIMILAR_MOVIES_SQL = f"""WITH {HISTORY_CTES}, {_MOVIE_PAIR_CTES}
SELECT movie_id, {place("round(dot / norms, 9) DESC, other_id", "movie_id")} AS rank,
       other_id, n_common, dot / norms AS similarity
FROM movie_pairs WHERE norms > 0 QUALIFY rank <= 5"""


def movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three movies liked by the same users."""
    return neighbours.movies_liked_together(read_table(spark, data_dir, "ratings"))


MOVIES_LIKED_TOGETHER_SQL = f"""WITH {HISTORY_CTES},
fans AS (SELECT count(DISTINCT user_id) AS n FROM scores WHERE score >= 4),
likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) / (FROM fans) AS share
    FROM scores WHERE score >= 4),
twos AS (
    SELECT a.user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, a.share * b.share AS chance
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    QUALIFY count(*) OVER (PARTITION BY a.movie_id, b.movie_id) >= 5)
SELECT movie_a, movie_b, movie_c, count(*) AS n_users, count(*) / (FROM fans) / min(chance) AS lift
FROM (SELECT movie_a, movie_b, NULL AS movie_c, chance FROM twos
      UNION ALL
      SELECT movie_a, movie_b, movie_id, chance * share
      FROM twos JOIN likes ON twos.user_id = likes.user_id AND movie_b < movie_id)
GROUP BY 1, 2, 3 HAVING count(*) >= greatest(5, ceil((FROM fans) / 10000))"""


def movie_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies, such as series, into connected components based on audience overlap."""
    return neighbours.movie_audience_clusters(read_table(spark, data_dir, "ratings"))


MOVIE_AUDIENCE_CLUSTERS_SQL = f"""WITH RECURSIVE {HISTORY_CTES}, {_MOVIE_PAIR_CTES},
links AS MATERIALIZED (SELECT movie_id, other_id FROM movie_pairs WHERE 5 * n_common >= n_either),
reached(origin, movie_id) AS (
    SELECT movie_id, movie_id FROM sizes
    UNION SELECT origin, other_id FROM reached JOIN links USING (movie_id))
SELECT movie_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1"""
