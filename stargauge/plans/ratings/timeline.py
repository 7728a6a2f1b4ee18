"""Rating time series, by UTC day or month of ``rated_at``.

Ratings are pre-aggregated per period, so a window partition has at most one row per day or month,
regardless of how many ratings its movie or genre has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.times import month_number, utc_date
from stargauge.operators.aggregates import mean_rating, rating_totals
from stargauge.operators.ranking import top_k_per_group
from stargauge.plans.ratings.inputs import (
    MIN_RATINGS,
    filter_dated_ratings,
    aggregate_genre_totals,
)


def aggregate_daily_movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals per movie and day (``rated_on``)."""
    return rating_totals(
        filter_dated_ratings(ratings),
        "movie_id",
        utc_date("rated_at").alias("rated_on"),
    )


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each genre's monthly rating count, mean and trailing three-month mean."""
    month_start = F.trunc(utc_date("rated_at"), "month").alias("month_start")
    per_movie = rating_totals(filter_dated_ratings(ratings), "movie_id", month_start)
    trailing_window = (
        Window.partitionBy("genre")
        .orderBy(month_number("month_start"))
        .rangeBetween(-2, 0)
    )
    moving_mean = F.sum("total").over(trailing_window) / F.sum("n_ratings").over(
        trailing_window
    )
    return aggregate_genre_totals(per_movie, movies, "month_start").select(
        "genre",
        "month_start",
        "n_ratings",
        mean_rating(),
        moving_mean.alias("avg_3_months"),
    )


def movie_rating_history(ratings: DataFrame) -> DataFrame:
    """Compute each movie's cumulative count and mean at the end of every day it was rated."""
    running_window = (
        Window.partitionBy("movie_id")
        .orderBy("rated_on")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_totals = aggregate_daily_movie_totals(ratings).withColumnRenamed(
        "n_ratings", "n_day"
    )
    running_totals = daily_totals.withColumns(
        {
            "total": F.sum("total").over(running_window),
            "n_ratings": F.sum("n_day").over(running_window),
        }
    )
    return running_totals.select(
        "movie_id", "rated_on", "n_day", "n_ratings", mean_rating()
    )


def rating_bursts(
    ratings: DataFrame, lookback_days: int = 28, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Find days when a movie got more ratings than in the previous ``lookback_days`` combined."""
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("rated_on"))
        .rangeBetween(-lookback_days, -1)
    )
    lookback_count = F.sum("n_ratings").over(lookback_window)
    daily_stats = aggregate_daily_movie_totals(ratings).select(
        "movie_id",
        "rated_on",
        F.col("n_ratings").alias("n_day"),
        mean_rating().alias("avg_day"),
        F.zeroifnull(lookback_count).alias("n_before"),
        (F.sum("total").over(lookback_window) / lookback_count).alias("avg_before"),
    )
    return daily_stats.filter(
        (F.col("n_day") >= min_ratings) & (F.col("n_day") > F.col("n_before"))
    )


def aggregate_sliding_windows(ratings: DataFrame, window_days: int) -> DataFrame:
    """Compute each movie's count and mean per window of ``window_days`` days, sliding daily.

    Windows that start in the same block of ``window_days`` days are aggregated in one row. Each
    rating contributes to at most two rows, and a streaming query keeps one state row per block.
    """
    day = F.unix_date(utc_date("rated_at"))
    blocks = F.sequence(
        F.floor((day - window_days + 1) / window_days), F.floor(day / window_days)
    )

    def aggregate_window(offset: int) -> Column:
        start = (F.col("block") * window_days + offset).cast("int")
        rating = F.when(
            (F.col("day") - start).between(0, window_days - 1), F.col("rating")
        )
        return F.struct(
            F.date_from_unix_date(start).alias("window_start"),
            F.count(rating).alias("n_ratings"),
            F.try_divide(F.sum(rating), F.count(rating)).alias("avg_rating"),
        )

    return (
        filter_dated_ratings(ratings)
        .select(
            "movie_id", "rating", day.alias("day"), F.explode(blocks).alias("block")
        )
        .groupBy("movie_id", "block")
        .agg(F.array(*map(aggregate_window, range(window_days))).alias("windows"))
        .select("movie_id", F.inline("windows"))
        .filter(F.col("n_ratings") > 0)
    )


def most_rated(window_figures: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` movies with the most ratings in each window."""
    return top_k_per_group(
        window_figures, ["window_start"], [F.desc("n_ratings"), "movie_id"], k
    )
