"""Train/test splits for ratings and reviews."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.plans.ratings.inputs import filter_finite_ratings

HELD_OUT_FROM = datetime(2023, 10, 1, tzinfo=UTC)
HELD_OUT_ID_ENDINGS = ("1", "2")


def split_by_time(
    ratings: DataFrame, held_out_from: datetime = HELD_OUT_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split finite ratings into train (undated or before the cutoff) and test (at or after it)."""
    ratings = filter_finite_ratings(ratings)
    is_test = F.col("rated_at") >= F.lit(held_out_from)
    return ratings.filter(F.isnull("rated_at") | ~is_test), ratings.filter(is_test)


def is_held_out_review() -> Column:
    """Match about 20% of ids. A review's rows share a text, so they stay in the same split."""
    return F.right("id", F.lit(1)).isin(*HELD_OUT_ID_ENDINGS)
