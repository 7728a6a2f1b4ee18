"""Queries that audit and load the archived delivery, and merge it into the stored history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs import loading, merges
from stargauge.operators.sizing import repartition_if_small
from stargauge.queries.inputs import create_scratch_table
from stargauge.queries.sql_views import (
    CSV_RECORD_CTES,
    DELIVERY_CTES,
    build_delivery_ctes,
    build_review_ctes,
)
from stargauge.session import run_concurrently
from stargauge.sources import replay
from stargauge.sources.warehouse import read_table, read_tables


def _upsert_sql(target: str, source: str, key: str, *value_cols: str) -> str:
    def deduplicate(table: str) -> str:
        order = ", ".join(f"{name} DESC NULLS LAST" for name in value_cols)
        return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"

    merged = ", ".join(
        f"if(d.{key} IS NULL, s.{name}, d.{name}) AS {name}" for name in value_cols
    )
    is_unchanged = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM d.{name}" for name in value_cols
    )
    return f"""WITH {DELIVERY_CTES}
SELECT coalesce(d.{key}, s.{key}) AS {key}, {merged},
       CASE WHEN s.{key} IS NULL THEN 'inserted' WHEN d.{key} IS NULL THEN 'kept'
            WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action
FROM {deduplicate(target)} s FULL JOIN {deduplicate(source)} d ON s.{key} = d.{key}"""


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered rating files into a typed table, quarantining invalid lines."""
    table = create_scratch_table(spark, "ratings")
    quarantine = create_scratch_table(spark, "quarantine")
    loading.load_ratings(table, quarantine, replay.export_rating_lines(spark, data_dir))
    return table.read()


LOAD_RATINGS_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM new_ratings"


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered review files into a table, dropping headers and invalid records."""
    table = create_scratch_table(spark, "reviews")
    loading.load_review_files(table, replay.export_review_files(spark, data_dir))
    return table.read()


LOAD_REVIEW_FILES_SQL = (
    f"WITH {CSV_RECORD_CTES}, {build_review_ctes('csv_records')} SELECT * FROM valid"
)


def audit_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, incomplete, unparsable and valid lines in each delivered file."""
    tables = {"movies": "movie_lines", "ratings": "rating_lines", "users": "user_lines"}
    delivery = {
        source: repartition_if_small(read_table(spark, data_dir, name))
        for source, name in tables.items()
    }
    return loading.audit_delivery(delivery, create_scratch_table(spark, "quarantine"))


AUDIT_DELIVERY_LINES_SQL = f"""WITH {DELIVERY_CTES}
SELECT source, file_name, status, count(*) AS n_lines, count(DISTINCT line) AS n_distinct
FROM (SELECT 'movies' AS source, * FROM movie_fields
      UNION ALL SELECT 'ratings', * FROM rating_fields
      UNION ALL SELECT 'users', * FROM user_fields)
GROUP BY ALL"""


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered files against the stored tables before merging."""
    tables = {"movies": "movie_lines", "ratings": "rating_lines", "users": "user_lines"}
    read_tasks = (
        partial(replay.reread_lines, spark, data_dir, name) for name in tables.values()
    )
    delivery = dict(zip(tables, run_concurrently(spark, *read_tasks), strict=True))
    stored = {name: read_table(spark, data_dir, name) for name in tables}
    return loading.reconcile_delivery(
        delivery, stored, create_scratch_table(spark, "doubtful-votes")
    )


_SPLIT_LINES_TEMPLATE = (
    r"(SELECT file_name, unnest(regexp_split_to_array(line, '[\r\n]')) AS line FROM {})"
)

RECONCILE_DELIVERY_SQL = f"""WITH {build_delivery_ctes(_SPLIT_LINES_TEMPLATE)},
sent AS (
    SELECT file_name, f[1] AS user_id, f[2] AS movie_id,
           [coalesce(try_cast(regexp_extract(f[4], '^[0-9]{{1,10}}$') AS DOUBLE), '-inf'),
            try_cast(f[3] AS DOUBLE)] AS vote
    FROM rating_fields WHERE status = 'ok'),
latest AS (
    SELECT user_id, movie_id, max([coalesce(epoch(rated_at), '-inf'), rating]) AS kept
    FROM ratings WHERE isfinite(rating) GROUP BY ALL)
SELECT file_name,
       CASE WHEN kept IS NULL THEN 'new' WHEN vote = kept THEN 'resent'
            WHEN vote > kept THEN 'replacing' ELSE 'outdated' END AS status,
       count(*) AS n_votes, count(*) - count(u.user_id) AS n_unknown_user,
       count(*) - count(m.movie_id) AS n_unknown_movie
FROM sent LEFT JOIN latest USING (user_id, movie_id)
LEFT JOIN (SELECT user_id FROM users UNION SELECT user_id FROM new_users) u USING (user_id)
LEFT JOIN (SELECT movie_id FROM movies UNION SELECT movie_id FROM new_movies) m USING (movie_id)
GROUP BY 1, 2"""


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered movies into the catalogue and return the action taken for each."""
    table = create_scratch_table(spark, "movies")
    _, delivery_path = run_concurrently(
        spark,
        partial(merges.store_movies, table, read_table(spark, data_dir, "movies")),
        partial(replay.export_lines, spark, data_dir, "movie_lines"),
    )
    return merges.upsert_movies(table, delivery_path)


UPSERT_MOVIES_SQL = _upsert_sql("movies", "new_movies", "movie_id", "title", "genres")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered users into the users table and return the action taken for each."""
    table = create_scratch_table(spark, "users")
    _, delivery_path = run_concurrently(
        spark,
        partial(merges.store_users, table, read_table(spark, data_dir, "users")),
        partial(replay.export_lines, spark, data_dir, "user_lines"),
    )
    return merges.upsert_users(
        table, create_scratch_table(spark, "quarantine"), delivery_path
    )


UPSERT_USERS_SQL = _upsert_sql(
    "users", "new_users", "user_id", "gender", "age", "occupation", "zip"
)


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the history and return the latest rating per user and movie."""
    table = create_scratch_table(spark, "latest-ratings")
    _, delivery_path = run_concurrently(
        spark,
        partial(
            merges.store_latest_ratings, table, read_table(spark, data_dir, "ratings")
        ),
        partial(replay.export_rating_lines, spark, data_dir),
    )
    merges.merge_latest_ratings(table, delivery_path)
    return table.read()


MERGE_LATEST_RATINGS_SQL = f"""WITH {DELIVERY_CTES}
FROM (FROM ratings WHERE isfinite(rating) UNION ALL FROM new_ratings)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored per-movie totals from the delivered files, in two runs.

    The first run receives only the even-numbered files; the second receives all files.
    """
    table = create_scratch_table(spark, "movie-stats")
    _, delivery_path = run_concurrently(
        spark,
        partial(
            merges.store_movie_stats, table, read_table(spark, data_dir, "ratings")
        ),
        partial(replay.export_rating_lines, spark, data_dir),
    )
    for input_path in (f"{delivery_path}/part-*[02468].txt", delivery_path):
        merges.refresh_movie_stats(table, input_path)
    return table.read().select("movie_id", "avg_rating", "n_ratings", "n_added")


REFRESH_MOVIE_STATS_SQL = f"""WITH {DELIVERY_CTES}
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings, count(added) AS n_added
FROM (SELECT movie_id, rating, NULL AS added FROM ratings WHERE isfinite(rating)
      UNION ALL SELECT movie_id, rating, 1 FROM new_ratings)
GROUP BY 1"""


def merge_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered review files into the cleaned history and return the updated table."""
    table = create_scratch_table(spark, "cleaned")
    reviews, stopwords = read_tables(spark, data_dir, "reviews", "stopwords")
    _, delivery_path = run_concurrently(
        spark,
        partial(merges.store_cleaned_reviews, table, reviews, stopwords),
        partial(replay.export_review_files, spark, data_dir),
    )
    merges.merge_cleaned_reviews(table, delivery_path, stopwords)
    return table.read()


MERGE_CLEANED_REVIEWS_SQL = f"""
WITH {CSV_RECORD_CTES}, {build_review_ctes("(FROM reviews UNION ALL FROM csv_records)")}
SELECT * FROM cleaned"""
