"""User segmentation by k-means clustering of genre preferences."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.learning.vectors import store_with_vectors
from stargauge.operators.aggregates import count_by, sum_by
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.ranking import running_sums
from stargauge.operators.sizing import repartition_for_aggregation
from stargauge.plans.ratings.inputs import catalogue, rated_pairs
from stargauge.scratch import materialize


@dataclass(frozen=True)
class Segmentation:
    """``members`` has each user's ``segment``; ``centres`` has segment sizes and genre shares."""

    members: DataFrame
    centres: DataFrame


def build_genre_profiles(
    ratings: DataFrame, movies: DataFrame, min_movies: int
) -> DataFrame:
    """Build each active user's ``profile``, mapping genre to its share of their rated movies."""
    genres = catalogue(movies).drop("title")
    rated = lookup(
        rated_pairs(ratings), genres, ["movie_id"], skew=KeySkew(ratings, ["movie_id"])
    )
    per_genre = (
        repartition_for_aggregation(rated, "user_id")
        .select("user_id", F.posexplode("genres").alias("place", "genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("n_movies"))
    )
    per_user = per_genre.groupBy("user_id").agg(
        F.sum("n_movies").alias("n_movies"),
        F.sum("n").alias("n_all"),
        F.map_from_entries(F.collect_list(F.struct("genre", "n"))).alias("counts"),
    )
    profile = F.transform_values("counts", lambda _, n: n / F.col("n_all")).alias(
        "profile"
    )
    return per_user.filter(F.col("n_movies") >= min_movies).select(
        "user_id", "n_movies", profile
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add a sparse feature vector to each materialized profile, one dimension per rated genre."""
    shares = profiles.select(
        "user_id", "n_movies", F.explode("profile").alias("genre", "value")
    )
    genre_index = running_sums(
        shares.select("genre").distinct(), ["genre"], index=F.lit(1)
    )
    genres = materialize(genre_index.withColumn("index", F.col("index") - 1), "genres")
    entries = F.sort_array(F.collect_list(F.struct("index", "value", "genre"))).alias(
        "entries"
    )
    indexed = repartition_for_aggregation(lookup(shares, genres, ["genre"]), "user_id")
    users = indexed.groupBy("user_id", "n_movies").agg(entries)
    users = users.withColumn(
        "profile", F.map_from_arrays("entries.genre", "entries.value")
    )
    return store_with_vectors(
        users, F.col("entries"), genres.count(), *profiles.columns
    )


def segment_raters(
    ratings: DataFrame,
    movies: DataFrame,
    n_segments: int = 8,
    min_movies: int = 5,
    seed: int = 0,
) -> Segmentation:
    """Run k-means on profiles of users who rated at least ``min_movies`` movies with a genre."""
    profiles = _with_features(
        materialize(build_genre_profiles(ratings, movies, min_movies), "profiles")
    )
    if profiles.isEmpty():
        members = profiles.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=n_segments, seed=seed, maxIter=50, tol=2e-3, predictionCol="segment"
        )
        # The block solver fails when there are fewer distinct profiles than segments.
        members = k_means.setSolver("row").fit(profiles).transform(profiles)

    shares = members.select("segment", F.explode("profile").alias("genre", "share"))
    centres = (
        sum_by(shares, "segment", "genre", column="share")
        .join(count_by(members, "segment", name="n_users"), "segment")
        .select(
            "segment",
            "n_users",
            "genre",
            (F.col("share") / F.col("n_users")).alias("share"),
        )
    )
    return Segmentation(members.select("user_id", "n_movies", "segment"), centres)
