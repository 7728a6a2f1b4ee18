"""Streaming jobs that incrementally maintain rating aggregates.

Ratings can arrive months late and none may be dropped, so there are no watermarks. Simple running
totals use Spark's state store. When a batch first needs a skew-aware join, or needs the rows it
replaces, the target table itself holds the state.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import (
    max_row_by_key,
    mean_rating,
    merge_totals,
    overall,
    rating_totals,
)
from stargauge.operators.joins import lookup
from stargauge.operators.merge import add_to_stored_totals
from stargauge.plans.ratings import inputs, raters, timeline
from stargauge.plans.ratings.audiences import aggregate_audience_totals
from stargauge.scratch import materialize
from stargauge.sources import lines
from stargauge.sources.versioned import DELETED, VersionedTable
from stargauge.streaming.runner import RESULT_TABLE, StreamJob, TableUpdate

# A larger rating costs its movie's total too much precision, so replacing it forces a recompute.
MAX_SUBTRACTED_RATING = 1e4


def keep_movie_stats(
    job: StreamJob, rating_lines: DataFrame, movies: DataFrame
) -> None:
    """Maintain each rated movie's mean and count; route invalid rating lines to ``quarantine``."""

    def join_titles(updated_totals: DataFrame, _: VersionedTable) -> DataFrame:
        enriched = lines.records(updated_totals).join(
            inputs.deduplicate_movie_titles(movies), "movie_id", "left"
        )
        return enriched.select("movie_id", "title", mean_rating(), "n_ratings")

    def get_rejected_lines(updated_totals: DataFrame, _: VersionedTable) -> DataFrame:
        return lines.get_rejected_line_counts(updated_totals)

    updates = [
        TableUpdate("quarantine", get_rejected_lines, ["file_name", "line"]),
        TableUpdate(RESULT_TABLE, join_titles, ["movie_id"]),
    ]
    job.start(
        lines.aggregate_ratings(lines.prepare_rating_lines(rating_lines), "movie_id"),
        updates,
    )


def keep_genre_daily_ratings(
    job: StreamJob, ratings: DataFrame, movies: DataFrame
) -> None:
    """Maintain each genre's totals and mean per UTC day; late ratings update past days."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return inputs.aggregate_genre_totals(
            timeline.aggregate_daily_movie_totals(batch_df), movies, "rated_on"
        )

    def merge_daily_totals(deltas: DataFrame, table: VersionedTable) -> DataFrame:
        combined = (
            deltas.unionByName(table.read().drop("avg_rating"))
            if table.exists()
            else deltas
        )
        return merge_totals(combined, "genre", "rated_on").select("*", mean_rating())

    job.start(ratings, [TableUpdate(RESULT_TABLE, merge_daily_totals)], aggregate_batch)


def keep_audience_ratings(job: StreamJob, ratings: DataFrame, users: DataFrame) -> None:
    """Maintain each movie's totals and mean by gender and age band."""
    demographics = materialize(inputs.audiences(users), "audiences")
    keys = ["movie_id", "gender", "age_band"]

    def merge_audience_totals(deltas: DataFrame, table: VersionedTable) -> DataFrame:
        existing = table.read_if_exists(deltas.select(*keys))
        return add_to_stored_totals(deltas, existing, keys).select("*", mean_rating())

    update = TableUpdate(RESULT_TABLE, merge_audience_totals, keys)
    job.start(
        ratings,
        [update],
        lambda batch_df: aggregate_audience_totals(batch_df, demographics),
    )


def keep_one_vote_per_user(job: StreamJob, ratings: DataFrame) -> None:
    """Maintain movie means over each user's latest vote, and upsert those votes into ``votes``."""

    def get_changed_votes(batch_df: DataFrame) -> DataFrame:
        votes = raters.get_latest_votes(batch_df)
        existing = job.table("votes").read_if_exists(
            votes.select(*raters.VOTE_KEYS), or_more=True
        )
        return raters.find_votes_to_upsert(
            votes, votes.limit(0) if existing is None else existing
        )

    def update_means(changes: DataFrame, table: VersionedTable) -> DataFrame:
        deltas = _compute_rating_deltas(changes)
        existing = table.read_if_exists(deltas.select("movie_id"), or_more=True)
        totals = _apply_rating_deltas(deltas, existing)
        if existing is not None:
            totals = _recompute_outlier_totals(totals, changes, job.table("votes"))
        return totals.withColumn("avg_rating", F.col("total") / F.col("n_raters"))

    # Commit the votes last, so a batch replayed after a restart detects the same changes.
    updates = [
        TableUpdate(RESULT_TABLE, update_means, ["movie_id"]),
        TableUpdate(
            "votes",
            lambda changes, _: changes.drop("replaced_rating"),
            raters.VOTE_KEYS,
        ),
    ]
    job.start(ratings, updates, get_changed_votes)


def _compute_rating_deltas(changes: DataFrame) -> DataFrame:
    """Compute the change in each movie's rater count and total from inserted and updated votes."""
    return changes.groupBy("movie_id").agg(
        F.count_if(F.isnull("replaced_rating")).alias("n_raters"),
        F.sum(F.col("rating") - F.zeroifnull("replaced_rating")).alias("total"),
    )


def _apply_rating_deltas(deltas: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return updated totals for the movies in ``deltas``; ``existing`` may include other movies."""
    previous = None if existing is None else existing.withColumn("n_changes", F.lit(0))
    totals = add_to_stored_totals(
        deltas.withColumn("n_changes", F.lit(1)), previous, ["movie_id"]
    )
    return totals.filter(F.col("n_changes") > 0).drop("n_changes")


def _recompute_outlier_totals(
    totals: DataFrame, changes: DataFrame, votes_table: VersionedTable
) -> DataFrame:
    """Recompute totals for movies with a replaced rating too large to subtract accurately."""
    outliers = changes.filter(F.abs("replaced_rating") > MAX_SUBTRACTED_RATING)
    if outliers.isEmpty():
        return totals
    movies = outliers.select("movie_id").distinct()
    all_votes = votes_table.read().unionByName(changes.drop("replaced_rating"))
    recomputed = (
        raters.get_latest_votes(lookup(all_votes, movies, ["movie_id"], "left_semi"))
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_raters"), F.sum("rating").alias("total"))
    )
    return totals.join(movies, "movie_id", "left_anti").unionByName(recomputed)


def keep_trending_movies(
    job: StreamJob, ratings: DataFrame, window_days: int = 7, k: int = 5
) -> None:
    """Maintain the top ``k`` movies by rating count for each window, sliding by one day."""

    def merge_top_movies(candidates: DataFrame, table: VersionedTable) -> DataFrame:
        if not table.exists():
            return candidates
        # Counts only increase, so an unchanged movie outside the top k cannot enter it.
        keys = ["window_start", "movie_id"]
        value_cols = ["n_ratings", "avg_rating"]
        combined = candidates.unionByName(table.read()).repartition("window_start")
        return timeline.most_rated(max_row_by_key(combined, keys, value_cols), k)

    windows = timeline.aggregate_sliding_windows(ratings, window_days)
    job.start(
        windows,
        [TableUpdate(RESULT_TABLE, merge_top_movies)],
        partial(timeline.most_rated, k=k),
    )


def keep_rating_sittings(
    job: StreamJob, ratings: DataFrame, gap_minutes: int = raters.SESSION_GAP_MINUTES
) -> None:
    """Maintain each user's sessions. A late rating may extend one or merge two, replacing them."""

    def merge_sessions(spans: DataFrame, table: VersionedTable) -> DataFrame:
        intervals = spans.withColumn("is_new", F.lit(True))
        if table.exists():
            cutoff = overall(
                spans, F.min("first_at") - F.lit(timedelta(minutes=gap_minutes))
            )
            existing = table.read(spans.select("user_id").distinct())
            candidates = existing.filter(F.col("last_at") >= cutoff).select(
                *spans.columns
            )
            intervals = candidates.withColumn("is_new", F.lit(False)).unionByName(
                intervals
            )
        return _compute_session_changes(intervals, gap_minutes)

    update = TableUpdate(RESULT_TABLE, merge_sessions, ["user_id", "first_at"])
    job.start(
        ratings,
        [update],
        lambda batch_df: raters.aggregate_rating_spans(batch_df, gap_minutes),
    )


def _compute_session_changes(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Return sessions with a new interval, plus tombstones for the stored ones they supersede."""
    start = F.col("start")
    first_at = F.col("first_at")
    # Also emit a stored interval under its own key, which is deleted if no session starts there.
    is_superseded = ~F.col("is_new") & (first_at != start)
    keys = F.when(is_superseded, F.array(start, first_at)).otherwise(F.array(start))
    return (
        raters.with_session_start(intervals, gap_minutes)
        .withColumn("first_at", F.explode(keys))
        .groupBy("user_id", "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("total").alias("total"),
            F.sum("n_ratings").alias("n_ratings"),
            F.bool_or("is_new").alias("has_changed"),
            F.bool_and(first_at != start).alias(DELETED),
        )
        .filter(F.col("has_changed") | F.col(DELETED))
        .select(
            "user_id",
            "first_at",
            "last_at",
            "total",
            "n_ratings",
            mean_rating(),
            DELETED,
        )
    )
