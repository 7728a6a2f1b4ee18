"""Movie recommendations using item-based collaborative filtering."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.learning.storage import TableModel
from stargauge.operators.aggregates import count_by
from stargauge.operators.cooccurrence import cooccurrences, symmetrize_pairs
from stargauge.operators.joins import lookup
from stargauge.operators.ranking import running_sums, top_k_per_group
from stargauge.operators.relational import union_all, union_labelled
from stargauge.operators.sizing import with_reliable_size, repartition_for_aggregation
from stargauge.scratch import materialize
from stargauge.session import run_concurrently

# Popularity only ranks the movies for which a user's own history gives no signal.
_POPULARITY_WEIGHT = 1e-9
_RANKS_PER_ROW = 1_000
# Initial scan depth of the neighbour lists and its growth per pass. Neither affects the results.
_INITIAL_DEPTH = 8
_DEPTH_GROWTH_FACTOR = 4
# Bounds are widened by this factor because floating-point sums depend on summation order.
_ROUNDING_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Recommender(TableModel):
    """Item-based recommender (Deshpande and Karypis, 2004) with a popularity fallback."""

    neighbours: DataFrame
    weaker_neighbours: DataFrame
    chart: DataFrame

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        min_common: int = 3,
        min_share: float = 0.03,
        min_strength: float = 0.6,
        shrinkage: float = 10.0,
        popularity_discount: float = 0.3,
    ) -> Self:
        """Fit on a materialized table of distinct ``(user_id, movie_id)`` pairs.

        A neighbour's weight is the share of a movie's raters who also rated it, shrunk for movies
        with few raters and discounted so that popular movies do not dominate every list. All
        neighbours with at least ``min_common`` shared raters are kept. Strong neighbours reach
        ``min_share`` and at least ``min_strength`` times the top weight among those that do.
        """
        basket_items = history.select("user_id", "movie_id", F.lit(1.0)).toDF(
            "basket", "item", "weight"
        )
        rater_counts = count_by(history, "movie_id", name="n_raters")
        pairs, popularity_ranks = run_concurrently(
            history.sparkSession,
            partial(cooccurrences, basket_items, min_common),
            partial(
                running_sums,
                rater_counts,
                [F.desc("n_raters"), "movie_id"],
                place=F.lit(1),
            ),
        )
        share = F.col("n_common") / (F.col("n_baskets_a") + shrinkage)
        weighted = symmetrize_pairs(pairs).select(
            F.col("item_a").alias("movie_id"),
            F.col("item_b").alias("other_id"),
            (share / F.col("n_baskets_b") ** popularity_discount).alias("score"),
            (share >= min_share).alias("is_strong"),
        )
        is_strong = F.col("is_strong")
        score = F.col("score")
        max_scores = (
            weighted.filter(is_strong)
            .groupBy("movie_id")
            .agg(F.max(score).alias("best"))
        )
        classified = (
            lookup(weighted, with_reliable_size(max_scores), ["movie_id"], "left")
            .withColumn(
                "is_strong", is_strong & (score >= min_strength * F.col("best"))
            )
            .drop("best")
        )
        strong, weak = (
            classified.filter(predicate).drop("is_strong")
            for predicate in (is_strong, ~is_strong)
        )
        return cls(strong, weak, popularity_ranks.select("movie_id", "place"))

    def recommend(self, history: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` unrated movies for each user in ``history``.

        Strong neighbours rank first, then weak ones, and popular movies fill any remaining slots.
        """
        score = F.col("score")
        candidates = _get_neighbour_scores(history, self.neighbours).unionByName(
            self._chart_toppers(history, k)
        )
        initial_recs = materialize(_top_k_unseen(candidates, history, k), "recommended")
        is_fallback = score <= _POPULARITY_WEIGHT
        fallback_counts = with_reliable_size(
            count_by(initial_recs.filter(is_fallback), "user_id", name="n_wanted")
        )
        fallback_history = materialize(
            lookup(history, fallback_counts, ["user_id"]), "seen"
        )
        selected = (
            initial_recs.filter(~is_fallback)
            .join(fallback_counts, "user_id")
            .select(*fallback_history.columns)
        )
        weak_scores = _sum_top_scores(
            fallback_history, self.weaker_neighbours, selected
        )
        # Rescale, preserving order, to rank above all popularity scores and below all strong ones.
        weak_scores = weak_scores.withColumn(
            "score", _POPULARITY_WEIGHT * (1 + score / (1 + score))
        )
        combined = repartition_for_aggregation(
            union_all([initial_recs.drop("rank"), weak_scores]), "user_id"
        )
        return _rank_top_k(
            combined.groupBy("user_id", "movie_id").agg(F.max(score).alias("score")), k
        )

    def most_popular(self, history: DataFrame, k: int = 5) -> DataFrame:
        """Return the popularity baseline: the ``k`` most-rated movies each user has not rated."""
        return _top_k_unseen(self._chart_toppers(history, k), history, k)

    def _chart_toppers(self, history: DataFrame, k: int) -> DataFrame:
        """Return the n + k most popular movies for a user who rated n, so at least k are unseen."""
        depths = history.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
        chunk_starts = F.sequence(F.lit(1), F.col("depth"), F.lit(_RANKS_PER_ROW))
        ranks = F.sequence(
            "start", F.least("depth", F.col("start") + _RANKS_PER_ROW - 1)
        )
        user_ranks = depths.withColumn("start", F.explode(chunk_starts)).select(
            "user_id", F.explode(ranks).alias("place")
        )
        score = (_POPULARITY_WEIGHT / F.col("place")).alias("score")
        return lookup(user_ranks, self.chart, ["place"]).select(
            "user_id", "movie_id", score
        )


def _get_neighbour_scores(history: DataFrame, neighbours: DataFrame) -> DataFrame:
    related = lookup(history, neighbours, ["movie_id"])
    return related.select("user_id", F.col("other_id").alias("movie_id"), "score")


def _sum_top_scores(
    history: DataFrame, neighbours: DataFrame, selected: DataFrame
) -> DataFrame:
    """Sum scores for a small candidate set that contains each user's top ``n_wanted`` movies.

    Movies in ``history`` or ``selected`` are excluded. A popular movie neighbours almost every
    movie, so joining its full list to each rater would cause excessive fan-out. Instead, lists are
    scanned in score order, going deeper only for users whose result could still change (Fagin,
    Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003). The sums are exact.
    """
    rated_movies = with_reliable_size(history.select("movie_id").distinct())
    rank_window = Window.partitionBy("movie_id").orderBy(F.desc("score"), "other_id")
    neighbour_lists = repartition_for_aggregation(
        neighbours.join(rated_movies, "movie_id", "left_semi"), "movie_id"
    )
    neighbour_lists = materialize(
        neighbour_lists.withColumn("place", F.row_number().over(rank_window)), "lists"
    )

    candidate_dfs = []
    pending_history = history
    depth = _INITIAL_DEPTH
    while True:
        scan_result = materialize(
            _find_candidates(pending_history, neighbour_lists, selected, depth),
            "contenders",
        )
        candidate_dfs.append(scan_result.filter(F.isnotnull("movie_id")))
        pending_users = scan_result.filter(F.isnull("movie_id")).select("user_id")
        if pending_users.isEmpty():
            break
        pending_history = materialize(
            pending_history.join(pending_users, "user_id", "left_semi"), "seen"
        )
        selected = materialize(
            selected.join(pending_users, "user_id", "left_semi"), "placed"
        )
        depth *= _DEPTH_GROWTH_FACTOR

    candidates = union_all(candidate_dfs)
    incomplete = candidates.filter(~F.col("is_complete"))
    other_id = F.col("movie_id").alias("other_id")
    lookup_pairs = incomplete.select("user_id", other_id).join(history, "user_id")
    lookup_pairs = materialize(lookup_pairs.drop("n_wanted"), "asked")
    pair_scores = neighbour_lists.join(
        with_reliable_size(incomplete.select(other_id).distinct()),
        "other_id",
        "left_semi",
    )
    contributions = lookup(
        lookup_pairs, pair_scores.drop("place"), ["movie_id", "other_id"]
    )
    exact_scores = (
        repartition_for_aggregation(contributions, "user_id")
        .groupBy("user_id", F.col("other_id").alias("movie_id"))
        .agg(F.sum("score").alias("score"))
    )
    return union_all(
        [candidates.filter("is_complete").drop("is_complete"), exact_scores]
    )


def _find_candidates(
    history: DataFrame, neighbour_lists: DataFrame, selected: DataFrame, depth: int
) -> DataFrame:
    """Find candidates for each user's top movies from the first ``depth`` entries of each list.

    A user who needs a deeper scan gets a single row with a null ``movie_id`` instead.
    """
    score = F.col("score")
    is_scanned = F.col("place") <= depth
    is_sentinel = F.isnull("movie_id")
    # A list's first unscanned entry becomes a sentinel row (null movie) that bounds the remainder.
    top_neighbours = neighbour_lists.filter(F.col("place") <= depth + 1).select(
        "movie_id",
        F.when(is_scanned, F.col("other_id")).alias("other_id"),
        "score",
        F.max(F.when(~is_scanned, score))
        .over(Window.partitionBy("movie_id"))
        .alias("unread"),
    )
    contributions = lookup(
        history, with_reliable_size(top_neighbours), ["movie_id"]
    ).select(
        "user_id", "n_wanted", F.col("other_id").alias("movie_id"), "score", "unread"
    )
    excluded = union_all([history, selected]).filter(~is_sentinel)
    partial_scores = (
        repartition_for_aggregation(
            contributions.unionByName(excluded, allowMissingColumns=True), "user_id"
        )
        .groupBy("user_id", "n_wanted", "movie_id")
        .agg(
            F.sum(score).alias("score"),
            F.zeroifnull(F.sum("unread")).alias("unread"),
            F.count("unread").alias("n_unread"),
            F.bool_or(F.isnull(score)).alias("is_barred"),
        )
        .filter(~F.col("is_barred"))
    )
    rank_window = Window.partitionBy("user_id").orderBy(is_sentinel, F.desc(score))
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_cutoff_rank = ~is_sentinel & (F.col("rank") == F.col("n_wanted"))
    user_stats = {
        "to_beat": F.when(is_cutoff_rank, score),
        "all_unread": F.when(is_sentinel, F.col("unread")),
        "n_all_unread": F.when(is_sentinel, F.col("n_unread")),
    }
    ranked = partial_scores.withColumn(
        "rank", F.row_number().over(rank_window)
    ).withColumns(
        {
            name: F.zeroifnull(F.max(stat).over(user_window))
            for name, stat in user_stats.items()
        }
    )
    can_stop = F.col("all_unread") * _ROUNDING_FACTOR <= F.col("to_beat")
    upper_bound = (score + F.col("all_unread") - F.col("unread")) * _ROUNDING_FACTOR
    should_keep = F.when(
        can_stop, ~is_sentinel & (upper_bound >= F.col("to_beat"))
    ).otherwise(is_sentinel)
    is_complete = (F.col("n_unread") == F.col("n_all_unread")).alias("is_complete")
    return ranked.filter(should_keep).select(
        "user_id", "movie_id", "score", is_complete
    )


def _top_k_unseen(candidates: DataFrame, history: DataFrame, k: int) -> DataFrame:
    # Union in the rated movies with a null score to exclude them without an anti join.
    combined = union_all(
        [candidates, history.withColumn("score", F.lit(None).cast("double"))]
    )
    scores = (
        repartition_for_aggregation(combined, "user_id")
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_seen")
        )
        .filter(~F.col("is_seen"))
    )
    return _rank_top_k(scores, k)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(scores, ["user_id"], [F.desc("score"), "movie_id"], k)
    return ranked.select("user_id", "rank", "movie_id", "score")


def count_hits(
    recs_by_method: dict[str, DataFrame], test_pairs: DataFrame
) -> DataFrame:
    """Count the recommendations per ``method`` that appear in the distinct held-out pairs."""
    join_keys = ["user_id", "movie_id"]
    hits = test_pairs.select(*join_keys, F.lit(True).alias("is_hit"))
    flagged = union_labelled(recs_by_method, "method").join(hits, join_keys, "left")
    return flagged.groupBy("method").agg(F.count("is_hit").alias("n_hits"))
