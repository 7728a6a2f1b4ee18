"""Individual stages of the rating reports, each run over full tables.

These queries expose intermediate results, which helps trace a reported value back to its
source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.jobs.rating_reports import write_report
from stargauge.operators import aggregates, relational
from stargauge.operators.sizing import repartition_if_small
from stargauge.plans.ratings import audiences, genres, inputs, movies, reports
from stargauge.queries.audiences import (
    AGE_BAND_MEAN_EXPRS,
    MOVIE_RATINGS_BY_AGE_SQL,
    MOVIE_RATINGS_BY_GENDER_SQL,
    movie_ratings_by_age,
    movie_ratings_by_gender,
)
from stargauge.queries.genres import GENRE_RATING_STATS_SQL, genre_rating_stats
from stargauge.queries.movies import (
    MOVIE_RATING_STATS_SQL,
    TOP_RATED_MOVIE_SQL,
    movie_rating_stats,
)
from stargauge.queries.sql_views import (
    DELIVERY_CTES,
    HISTORY_CTES,
    explode_genres_sql,
    shortest_decimal_sql,
    two_decimals_sql,
)
from stargauge.scratch import scratch_path
from stargauge.sources import lines, replay
from stargauge.sources.warehouse import read_table, read_tables

_MOVIE_TOTALS_SUBQUERY = """
(SELECT movie_id, sum(rating) AS total, count(*) AS n_ratings FROM votes GROUP BY 1)"""


def _load_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.movie_totals(read_table(spark, data_dir, "ratings"))


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered movie files into typed rows."""
    lines_df = lines.read_lines(
        spark, replay.export_lines(spark, data_dir, "movie_lines")
    )
    return lines.records(lines.parse_movie_lines(lines_df))


SCAN_MOVIES_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM new_movies"


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered rating files into typed rows."""
    lines_df = lines.read_lines(spark, replay.export_rating_lines(spark, data_dir))
    return lines.records(lines.parse_rating_lines(lines_df))


SCAN_RATINGS_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM new_ratings"


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered user files into typed rows."""
    lines_df = lines.read_lines(
        spark, replay.export_lines(spark, data_dir, "user_lines")
    )
    return lines.records(lines.parse_user_lines(lines_df))


SCAN_USERS_SQL = f"WITH {DELIVERY_CTES} SELECT * FROM new_users"


def drop_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rating lines with at least three fields, with each field trimmed."""
    lines_df = repartition_if_small(read_table(spark, data_dir, "rating_lines"))
    return lines.drop_malformed_lines(lines_df, min_fields=3).select(
        "file_name", "n_fields", F.array_join("fields", ",").alias("line")
    )


DROP_MALFORMED_LINES_SQL = f"""WITH {DELIVERY_CTES}
SELECT file_name, len(f)::INT AS n_fields, array_to_string(f, ',') AS line
FROM rating_fields WHERE len(f) >= 3"""


def drop_blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored movies that have both a title and genres."""
    titled_df = relational.drop_blank_values(
        read_table(spark, data_dir, "movies"), "title"
    )
    return relational.drop_blank_values(titled_df, "genres")


DROP_BLANK_VALUES_SQL = "SELECT * FROM movies WHERE title <> '' AND genres <> ''"


def union_rating_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored ratings with those from all delivered files, keeping duplicates."""
    stored_df = inputs.filter_finite_ratings(read_table(spark, data_dir, "ratings"))
    return relational.union_all([stored_df, scan_ratings(spark, data_dir)])


UNION_RATING_SHARDS_SQL = f"""WITH {DELIVERY_CTES}
SELECT * FROM ratings WHERE isfinite(rating) UNION ALL SELECT * FROM new_ratings"""


def avg_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating sum, count and mean for each movie."""
    return _load_movie_totals(spark, data_dir).select("*", aggregates.mean_rating())


AVG_COUNT_BY_KEY_SQL = f"""WITH {HISTORY_CTES}
SELECT *, total / n_ratings AS avg_rating FROM {_MOVIE_TOTALS_SUBQUERY}"""


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum, count and mean for movies with at least five ratings."""
    return aggregates.filter_by_min_support(
        avg_count_by_key(spark, data_dir), inputs.MIN_RATINGS
    )


MIN_SUPPORT_SQL = f"{AVG_COUNT_BY_KEY_SQL} WHERE n_ratings >= 5"


def argmax_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating sum, count and mean of the top-rated movie, before joining titles."""
    return movies.get_top_rated_movie(avg_count_by_key(spark, data_dir))


ARGMAX_RATING_SQL = (
    f"{MIN_SUPPORT_SQL} AND total > 0 ORDER BY avg_rating DESC, movie_id LIMIT 1"
)


def join_movies_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join rating totals with movie titles, leaving nulls where there is no match."""
    return movies.join_titles(
        _load_movie_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )


JOIN_MOVIES_FULL_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, total, n_ratings, title
FROM {_MOVIE_TOTALS_SUBQUERY} FULL JOIN catalogue USING (movie_id)"""


def join_genres_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each movie's rating totals with its genre list."""
    movies_df = read_table(spark, data_dir, "movies")
    return genres.join_genre_lists(_load_movie_totals(spark, data_dir), movies_df)


JOIN_GENRES_INNER_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, total, n_ratings, genres FROM {_MOVIE_TOTALS_SUBQUERY} JOIN catalogue USING (movie_id)
WHERE rtrim(genres, '|') <> ''"""


def join_ratings_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings with users to add each user's gender and age band."""
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    return inputs.join_user_attributes(ratings, inputs.get_user_demographics(users))


JOIN_RATINGS_USERS_SQL = f"""WITH {HISTORY_CTES}
SELECT user_id, movie_id, rating, rated_at, gender, age_band
FROM votes JOIN raters USING (user_id)"""


def join_movies_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join movies that have a title with their rating totals from known users."""
    totals = aggregates.rating_totals(join_ratings_users(spark, data_dir), "movie_id")
    return audiences.join_to_titled_movies(
        totals, read_table(spark, data_dir, "movies")
    )


JOIN_MOVIES_LEFT_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, title, sum(rating) AS total, nullif(count(rating), 0) AS n_ratings
FROM catalogue LEFT JOIN (FROM votes SEMI JOIN users USING (user_id)) USING (movie_id)
WHERE title <> '' GROUP BY 1, 2"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored movie row into one row per entry in its genre list."""
    return genres.explode_genres(read_table(spark, data_dir, "movies"))


EXPLODE_GENRES_SQL = (
    f"SELECT movie_id, title, genre FROM {explode_genres_sql('movies')}"
)


def weighted_avg_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-movie totals into a rating sum, count and mean for each genre."""
    movies_df = read_table(spark, data_dir, "movies")
    totals = genres.sum_totals_by_genre_entry(
        _load_movie_totals(spark, data_dir), movies_df
    )
    return totals.select("*", aggregates.mean_rating())


WEIGHTED_AVG_BY_TAG_SQL = f"""WITH {HISTORY_CTES}
SELECT genre, sum(rating) AS total, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM votes JOIN {explode_genres_sql("catalogue")} USING (movie_id) GROUP BY 1"""


def bucket_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's gender and age band."""
    return inputs.get_user_demographics(read_table(spark, data_dir, "users"))


BUCKET_AGES_SQL = f"WITH {HISTORY_CTES} SELECT user_id, gender, age_band FROM raters"


def conditional_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average known users' ratings by movie and gender, including movies without a title."""
    means = audiences.compute_audience_means(
        *read_tables(spark, data_dir, "ratings", "users")
    )
    return means.select("movie_id", *audiences.GENDER_MEAN_COLUMNS.values())


CONDITIONAL_AVG_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, avg(rating) FILTER (gender = 'M') AS male_avg,
       avg(rating) FILTER (gender = 'F') AS female_avg
FROM votes JOIN raters USING (user_id) GROUP BY 1"""


def pivot_avg_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average known users' ratings by movie and age band, including movies without a title."""
    means = audiences.compute_audience_means(
        *read_tables(spark, data_dir, "ratings", "users")
    )
    return means.drop(*audiences.GENDER_MEAN_COLUMNS.values())


PIVOT_AVG_BY_BAND_SQL = f"""WITH {HISTORY_CTES}
SELECT movie_id, {AGE_BAND_MEAN_EXPRS} FROM votes JOIN raters USING (user_id) GROUP BY 1"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort movie statistics in report order: lexicographically by id, so 10 comes before 9."""
    return movie_rating_stats(spark, data_dir).orderBy("movie_id")


SORT_BY_KEY_SQL = f"{MOVIE_RATING_STATS_SQL} ORDER BY movie_id"


def sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie report for the stored ratings and return the output lines."""
    path = scratch_path(spark, "report")
    write_report(reports.movie_report(movie_rating_stats(spark, data_dir)), path)
    return lines.read_lines(spark, path).select("line")


SINK_REPORT_SQL = f"""
SELECT concat(title, chr(9), 'AverageRating: ', {two_decimals_sql("avg_rating")},
              ' (TotalRatings: ', n_ratings, ')') AS line
FROM ({MOVIE_RATING_STATS_SQL})
UNION ALL
SELECT concat(title, chr(9), 'là phim có đánh giá trung bình cao nhất: ',
              {two_decimals_sql("avg_rating")})
FROM ({TOP_RATED_MOVIE_SQL}) WHERE title <> ''"""


def format_rating_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie, genre and gender report lines for the stored ratings."""
    report_dfs = {
        "movie": reports.movie_report(movie_rating_stats(spark, data_dir)),
        "genre": reports.genre_report(genre_rating_stats(spark, data_dir)),
        "gender": reports.gender_report(movie_ratings_by_gender(spark, data_dir)),
    }
    lines_by_report = {name: df.select("line") for name, df in report_dfs.items()}
    return relational.union_labelled(lines_by_report, "report")


FORMAT_RATING_REPORTS_SQL = f"""
SELECT 'movie' AS report, line FROM ({SINK_REPORT_SQL})
UNION ALL
SELECT 'genre', concat(genre, chr(9), 'Avg: ', {two_decimals_sql("avg_rating")}, ', Count: ', n_ratings)
FROM ({GENRE_RATING_STATS_SQL})
UNION ALL
SELECT 'gender', concat(title, chr(9), 'Male: ', {two_decimals_sql("male_avg")},
                        ', Female: ', {two_decimals_sql("female_avg")})
FROM ({MOVIE_RATINGS_BY_GENDER_SQL})"""


def format_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age report lines for the stored ratings."""
    return reports.age_report(movie_ratings_by_age(spark, data_dir))


FORMAT_AGE_REPORT_SQL = f"""
SELECT movie_id, concat(title, chr(9), '0-18: ', {shortest_decimal_sql("avg_0_18")},
                        '  18-35: ', {shortest_decimal_sql("avg_18_35")},
                        '  35-45: ', {shortest_decimal_sql("avg_35_50")},
                        '  50+: ', {shortest_decimal_sql("avg_50_plus")}, '  ') AS line
FROM ({MOVIE_RATINGS_BY_AGE_SQL})"""
