"""Grouped sums, means and counts. All use map-side partial aggregation before the shuffle.

A *totals* table has ``total`` and ``n_ratings`` columns per key. Unlike means, totals can be
rolled up to coarser groups and updated incrementally.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_totals(ratings: DataFrame, *by: Column | str) -> DataFrame:
    """Return the sum and count of ``rating`` per group."""
    return ratings.groupBy(*by).agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n_ratings")
    )


def merge_totals(totals: DataFrame, *by: Column | str) -> DataFrame:
    """Sum totals per group, preserving the weight of each rating."""
    return totals.groupBy(*by).agg(
        F.sum("total").alias("total"), F.sum("n_ratings").alias("n_ratings")
    )


def mean_rating() -> Column:
    """Return the mean rating of a totals row, aliased as ``avg_rating``."""
    return F.try_divide("total", "n_ratings").alias("avg_rating")


def filter_by_min_support(totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep groups with at least ``min_ratings`` ratings, so that their means are reliable."""
    return totals.filter(F.col("n_ratings") >= min_ratings)


def conditional_means(column: str, aliases: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions over totals for the mean at each value of ``column``.

    ``aliases`` maps values to output column names; other values are ignored. This pivots in one
    shuffle, whereas ``pivot`` needs two.
    """

    def conditional_sum(value: str, measure: str) -> Column:
        return F.sum(F.when(F.col(column) == value, F.col(measure)))

    return [
        F.try_divide(
            conditional_sum(value, "total"), conditional_sum(value, "n_ratings")
        ).alias(name)
        for value, name in aliases.items()
    ]


def count_by(df: DataFrame, *by: Column | str, name: str = "total") -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*by).agg(F.count("*").alias(name))


def sum_by(df: DataFrame, *by: str, column: str, name: str | None = None) -> DataFrame:
    """Sum ``column`` per group, keeping the column name unless ``name`` is given."""
    return df.groupBy(*by).agg(F.sum(column).alias(name or column))


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in any other DataFrame."""
    return df.agg(aggregate).scalar()


def max_values_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key with each column's non-null maximum, computed independently."""
    return df.groupBy(key).agg(*(F.max(name).alias(name) for name in columns))


def max_row_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` lexicographically with nulls lowest."""
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_row"))
    return max_rows.select(*keys, "_row.*")
