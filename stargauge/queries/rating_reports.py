"""Queries that write the four rating reports from the archived delivery's text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs.rating_reports import REPORTS, RatingDelivery, write_rating_reports
from stargauge.queries.sql_views import (
    AGE_BAND_EXPR,
    DELIVERY_CTES,
    explode_genres_sql,
    shortest_decimal_sql,
    two_decimals_sql,
)
from stargauge.scratch import scratch_path
from stargauge.session import run_concurrently
from stargauge.sources.replay import export_lines, export_rating_lines
from stargauge.sources.sinks import read_outputs


def _export_delivery(
    spark: SparkSession, data_dir: str, with_users: bool
) -> RatingDelivery:
    export_tasks = [
        partial(export_lines, spark, data_dir, "movie_lines"),
        partial(export_rating_lines, spark, data_dir),
    ]
    if with_users:
        export_tasks.append(partial(export_lines, spark, data_dir, "user_lines"))
    return RatingDelivery(*run_concurrently(spark, *export_tasks))


def _write_single_report(
    spark: SparkSession, data_dir: str, name: str, with_users: bool
) -> DataFrame:
    delivery = _export_delivery(spark, data_dir, with_users)
    return write_rating_reports(
        spark, delivery, scratch_path(spark, "reports"), [name]
    )[name]


def _format_age_band_sql(display_label: str, band: str) -> str:
    mean_expr = shortest_decimal_sql(f"avg(rating) FILTER (age_band = '{band}')")
    return f"'{display_label}: ' || {mean_expr} || '  '"


_REPORT_CTES = f"""{DELIVERY_CTES},
listing AS (SELECT movie_id, max(title) AS title, max(genres) AS genres FROM new_movies GROUP BY 1),
stats AS (
    SELECT movie_id, coalesce(title, '') AS name, avg(rating) AS mean, count(rating) AS n
    FROM listing FULL JOIN new_ratings USING (movie_id) GROUP BY ALL),
described AS (
    SELECT movie_id, title, rating, gender, {AGE_BAND_EXPR} AS age_band
    FROM listing
    LEFT JOIN new_ratings USING (movie_id)
    LEFT JOIN (SELECT f[1] AS user_id, max(f[2]) AS gender FROM user_fields
               WHERE len(f) >= 4 GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT user_id, max(age) AS age FROM new_users GROUP BY 1) USING (user_id)
    WHERE title <> ''),
movie_report AS (
    SELECT 'movie' AS kind, movie_id, name || chr(9) || 'AverageRating: ' || {two_decimals_sql("mean")}
           || ' (TotalRatings: ' || n || ')' AS line
    FROM stats
    UNION ALL
    SELECT 'best', movie_id,
           name || chr(9) || 'là phim có đánh giá trung bình cao nhất: ' || {two_decimals_sql("mean")}
    FROM (SELECT * FROM stats WHERE n >= 5 AND mean > 0 ORDER BY mean DESC, movie_id LIMIT 1)
    WHERE name <> ''),
genre_report AS (
    SELECT genre, genre || chr(9) || 'Avg: ' || {two_decimals_sql("avg(rating)")}
           || ', Count: ' || count(*) AS line
    FROM {explode_genres_sql("listing")} JOIN new_ratings USING (movie_id) GROUP BY genre),
gender_report AS (
    SELECT movie_id, title || chr(9)
           || 'Male: ' || {two_decimals_sql("avg(rating) FILTER (gender = 'M')")}
           || ', Female: ' || {two_decimals_sql("avg(rating) FILTER (gender = 'F')")} AS line
    FROM described GROUP BY movie_id, title),
age_report AS (
    SELECT movie_id, title || chr(9) || {_format_age_band_sql("0-18", "0-18")} || {_format_age_band_sql("18-35", "18-35")}
           || {_format_age_band_sql("35-45", "35-50")} || {_format_age_band_sql("50+", "50+")} AS line
    FROM described GROUP BY movie_id, title)"""


def movie_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered movie's mean rating and rating count, plus the top-rated movie."""
    return _write_single_report(spark, data_dir, "movie", with_users=False)


MOVIE_RATING_REPORT_SQL = f"WITH {_REPORT_CTES} SELECT * FROM movie_report"


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean rating and rating count for each genre in the delivery."""
    return _write_single_report(spark, data_dir, "genre", with_users=False)


GENRE_RATING_REPORT_SQL = f"WITH {_REPORT_CTES} SELECT * FROM genre_report"


def gender_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered movie's mean rating by gender."""
    return _write_single_report(spark, data_dir, "gender", with_users=True)


GENDER_RATING_REPORT_SQL = f"WITH {_REPORT_CTES} SELECT * FROM gender_report"


def age_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered movie's mean rating in four age bands."""
    return _write_single_report(spark, data_dir, "age", with_users=True)


AGE_RATING_REPORT_SQL = f"WITH {_REPORT_CTES} SELECT * FROM age_report"


def run_rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four rating reports in one resumable run, and return the lines written."""
    output_dir = scratch_path(spark, "reports")
    write_rating_reports(
        spark, _export_delivery(spark, data_dir, with_users=True), output_dir
    )
    return read_outputs(spark, output_dir, *REPORTS)


RUN_RATING_REPORTS_SQL = f"WITH {_REPORT_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS report, line FROM {name}_report" for name in REPORTS
)
