"""Movie similarity and co-occurrence based on shared raters, including highly active users."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by
from stargauge.operators.cooccurrence import (
    cooccurrences,
    join_pair_details,
    symmetrize_pairs,
)
from stargauge.operators.graph import connected_components
from stargauge.operators.joins import lookup
from stargauge.operators.ranking import top_k_per_group
from stargauge.operators.sieves import top_k_cosine_filter, min_jaccard_filter
from stargauge.operators.sizing import with_reliable_size
from stargauge.plans.ratings.inputs import MIN_RATINGS, average_user_movie_ratings
from stargauge.scratch import materialize

# Round similarities to this many decimals so that summation order does not affect ties.
SIMILARITY_DECIMALS = 9
# A norm is shuffled with every partner in every tile. A few bits are enough for pruning.
_NORM_PRECISION_BITS = 5


def _build_weighted_baskets(ratings: DataFrame) -> DataFrame:
    """Map users to baskets and movies to items, weighted by the user's mean rating of the movie."""
    return average_user_movie_ratings(ratings).toDF("basket", "item", "weight")


def _quantize_norm(norm: Column) -> Column:
    """Round a positive, finite norm to its most significant bits; leave other values unchanged."""
    step = F.pow(2.0, F.floor(F.log2(norm)).cast("double") + 1 - _NORM_PRECISION_BITS)
    is_positive_finite = (norm > 0) & (norm < math.inf)
    return F.when(
        is_positive_finite, F.rint(F.try_divide(norm, step)) * step
    ).otherwise(norm)


def similar_movies(
    ratings: DataFrame, k: int = 5, min_common: int = MIN_RATINGS
) -> DataFrame:
    """Find each movie's top ``k`` cosine neighbours with at least ``min_common`` shared raters."""
    baskets = materialize(_build_weighted_baskets(ratings), "scores")
    norm = F.sqrt(F.sum(F.col("weight") ** 2))
    similarity = F.try_divide("dot", F.col("length_a") * F.col("length_b"))
    item_aggs = [norm.alias("length"), _quantize_norm(norm).alias("rough_length")]
    pair_filter = top_k_cosine_filter(
        k, "rough_length", 2 * 10**-SIMILARITY_DECIMALS, 2**-_NORM_PRECISION_BITS
    )
    pairs = (
        cooccurrences(baskets, min_common, item_aggs, pair_filter)
        .filter(F.least("length_a", "length_b") > 0)
        .select("item_a", "item_b", "n_common", similarity.alias("similarity"))
        .withColumn("rounded", F.round("similarity", SIMILARITY_DECIMALS))
    )
    neighbours = symmetrize_pairs(pairs).withColumnsRenamed(
        {"item_a": "movie_id", "item_b": "other_id"}
    )
    nearest = top_k_per_group(
        neighbours, ["movie_id"], [F.desc("rounded"), "other_id"], k
    )
    return nearest.select("movie_id", "rank", "other_id", "n_common", "similarity")


def movie_audience_clusters(
    ratings: DataFrame, min_common: int = MIN_RATINGS, min_jaccard: float = 0.2
) -> DataFrame:
    """Cluster movies into connected components by audience overlap.

    Two movies share an edge if at least ``min_common`` users rated both and the Jaccard
    similarity of their raters is at least ``min_jaccard``. A cluster's id is its smallest movie id.
    """
    baskets = materialize(_build_weighted_baskets(ratings), "scores")
    union_size = F.col("n_baskets_a") + F.col("n_baskets_b") - F.col("n_common")
    edges = (
        cooccurrences(baskets, min_common, sieve=min_jaccard_filter(min_jaccard))
        .filter(F.col("n_common") / union_size >= min_jaccard)
        .select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    )
    members = connected_components(edges).toDF("movie_id", "cluster_id")
    clusters = lookup(
        members, count_by(members, "cluster_id", name="cluster_size"), ["cluster_id"]
    )
    rated_movies = baskets.select(F.col("item").alias("movie_id")).distinct()
    return rated_movies.join(clusters, "movie_id", "left").select(
        "movie_id",
        F.coalesce("cluster_id", "movie_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def movies_liked_together(
    ratings: DataFrame,
    like_threshold: float = 4.0,
    min_users: int = MIN_RATINGS,
    support_divisor: int = 10_000,
) -> DataFrame:
    """Find frequent itemsets of two or three movies liked by the same users.

    An itemset needs at least ``min_users`` users and at least ``1 / support_divisor`` of all users
    with a like. ``lift`` is the ratio of its support to that expected under independence.
    """
    likes = materialize(
        _build_weighted_baskets(ratings).filter(F.col("weight") >= like_threshold),
        "likes",
    )
    n_users = likes.select("basket").distinct().count()
    min_support = max(min_users, math.ceil(n_users / support_divisor))

    def build_movie_struct(side: str) -> Column:
        share = F.col(f"n_baskets_{side}") / max(n_users, 1)
        return F.struct(F.col(f"item_{side}").alias("id"), share.alias("share"))

    pairs = cooccurrences(likes, min_support).select(
        F.monotonically_increasing_id().alias("item"),
        build_movie_struct("a").alias("rare"),
        build_movie_struct("b").alias("partner"),
        "n_common",
    )
    pairs = materialize(pairs, "liked-pairs")
    itemsets = pairs.select(
        F.array("rare", "partner").alias("movies"), "n_common"
    ).unionByName(_find_frequent_triples(likes, pairs, min_support))

    ids = F.sort_array(F.col("movies.id"))
    expected_support = F.aggregate(
        "movies", F.lit(1.0), lambda acc, movie: acc * movie["share"]
    )
    return itemsets.select(
        *(
            F.get(ids, index).alias(f"movie_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        F.col("n_common").alias("n_users"),
        (F.col("n_common") / max(n_users, 1) / expected_support).alias("lift"),
    )


def build_pair_candidates(
    likes: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build two candidate tables of ``(user_id, rare_id, partner_id)``.

    Together they cover every user who likes both movies of a pair in ``pairs``. Each like of a
    pair's rarer movie is joined to whichever has the smaller fan-out: the user's likes (first
    table) or the movie's partners (second table). This avoids a join explosion for highly active
    users and for movies with many partners.
    """
    partners = with_reliable_size(pairs.select("partner_id").distinct())
    partner_likes = lookup(
        likes.toDF("user_id", "partner_id"), partners, ["partner_id"], "left_semi"
    )
    partner_likes = materialize(partner_likes, "liked-partners")
    partner_counts = with_reliable_size(count_by(pairs, "rare_id", name="n_partners"))
    like_counts = with_reliable_size(count_by(partner_likes, "user_id", name="n_likes"))
    rare_likes = lookup(likes.toDF("user_id", "rare_id"), partner_counts, ["rare_id"])
    rare_likes = materialize(lookup(rare_likes, like_counts, ["user_id"]), "fans")
    has_fewer_likes = F.col("n_likes") <= F.col("n_partners")
    return (
        lookup(
            rare_likes.filter(has_fewer_likes).select("user_id", "rare_id"),
            partner_likes,
            ["user_id"],
        ),
        lookup(
            rare_likes.filter(~has_fewer_likes).select("user_id", "rare_id"),
            pairs,
            ["rare_id"],
        ),
    )


def _find_frequent_triples(
    likes: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Find frequent triples by combining frequent pairs that share their rarest movie.

    Counts co-occurrences with pairs as items and ``(user_id, rare_id)`` as baskets, keeping those
    with at least ``min_support`` users.
    """
    pair_ids = pairs.select("item", "rare.id", "partner.id").toDF(
        "item", "rare_id", "partner_id"
    )
    likes = likes.select("basket", "item").toDF("user_id", "partner_id")
    from_likes, from_pairs = build_pair_candidates(likes, pair_ids)
    pair_likes = lookup(from_likes, pair_ids, ["rare_id", "partner_id"]).unionByName(
        from_pairs.join(likes, ["user_id", "partner_id"], "left_semi")
    )
    baskets = pair_likes.select(
        F.struct("user_id", "rare_id").alias("basket"),
        "item",
        F.lit(1.0).alias("weight"),
    )
    pair_cooccurrences = cooccurrences(materialize(baskets, "pair-fans"), min_support)
    triples = join_pair_details(pair_cooccurrences, pairs.drop("n_common"), "item")
    return triples.select(
        F.array("rare_a", "partner_a", "partner_b").alias("movies"), "n_common"
    )
