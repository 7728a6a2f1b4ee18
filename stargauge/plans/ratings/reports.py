"""Format the four rating reports. Each line has a title or genre, a tab, and the metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.formats import (
    join_fields,
    format_shortest_decimal,
    format_two_decimals,
)
from stargauge.operators.relational import drop_blank_values, union_labelled
from stargauge.plans.ratings.inputs import MIN_RATINGS
from stargauge.plans.ratings.movies import get_top_rated_movie

# Downstream consumers depend on these exact formats. The best-movie line
# is Vietnamese for "is the film with the highest average rating". The third age band runs to
# 50 although it is printed as 35-45, and two spaces follow every band.
MOVIE_LINE_FORMAT = "AverageRating: %s (TotalRatings: %d)"
BEST_MOVIE_LINE_FORMAT = "là phim có đánh giá trung bình cao nhất: %s"
GENRE_LINE_FORMAT = "Avg: %s, Count: %d"
GENDER_LINE_FORMAT = "Male: %s, Female: %s"
AGE_LINE_FORMAT = "0-18: %s  18-35: %s  35-45: %s  50+: %s  "
AGE_MEAN_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")


def _format_report_line(
    label_col: str, template: str, *metrics: Column | str
) -> Column:
    return join_fields(
        "\t", F.col(label_col), F.format_string(template, *metrics)
    ).alias("line")


def movie_report(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Format a ``movie`` line per movie and a ``best`` line if the top-rated movie has a title."""
    mean = format_two_decimals(F.col("avg_rating"))
    top_movie = drop_blank_values(get_top_rated_movie(stats, min_ratings), "title")
    lines_by_kind = {
        "movie": stats.select(
            "movie_id",
            _format_report_line("title", MOVIE_LINE_FORMAT, mean, "n_ratings"),
        ),
        "best": top_movie.select(
            "movie_id", _format_report_line("title", BEST_MOVIE_LINE_FORMAT, mean)
        ),
    }
    return union_labelled(lines_by_kind, "kind")


def genre_report(stats: DataFrame) -> DataFrame:
    """Format one line per genre with its mean rating and rating count."""
    mean = format_two_decimals(F.col("avg_rating"))
    return stats.select(
        "genre", _format_report_line("genre", GENRE_LINE_FORMAT, mean, "n_ratings")
    )


def gender_report(means: DataFrame) -> DataFrame:
    """Format one line per movie with its male and female mean ratings (``NaN`` if missing)."""
    metrics = (format_two_decimals(F.col(name)) for name in ("male_avg", "female_avg"))
    return means.select(
        "movie_id", _format_report_line("title", GENDER_LINE_FORMAT, *metrics)
    )


def age_report(means: DataFrame) -> DataFrame:
    """Format one line per movie with its unrounded mean rating per age band (``NA`` if missing)."""
    metrics = (format_shortest_decimal(F.col(name)) for name in AGE_MEAN_COLUMNS)
    return means.select(
        "movie_id", _format_report_line("title", AGE_LINE_FORMAT, *metrics)
    )
