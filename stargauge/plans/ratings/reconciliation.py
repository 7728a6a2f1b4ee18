"""Reconcile an incoming batch of votes against the stored ratings before merging it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.sizing import with_reliable_size
from stargauge.plans.ratings.audits import find_orphan_ids
from stargauge.plans.ratings.raters import VOTE_KEYS, VOTE_ORDER, get_latest_votes

STATUS_NEW = "new"
STATUS_RESENT = "resent"
STATUS_REPLACING = "replacing"
STATUS_OUTDATED = "outdated"
_UNKNOWN_ID_COLUMNS = ("unknown_user", "unknown_movie")


def reconcile_votes(
    votes: DataFrame, ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add ``status``, ``unknown_user`` and ``unknown_movie`` to each incoming vote.

    Each vote is compared with the user's latest stored rating of the movie, never with other votes
    in the batch. ``votes`` should be materialized. Only ids are read from ``users`` and ``movies``.
    """
    keys = list(VOTE_KEYS)
    vote = F.struct(*VOTE_ORDER)
    stored = F.col("stored")
    # If the batch keys are small enough to broadcast, they filter the history before the shuffle.
    batch_keys = with_reliable_size(votes.select(*keys).distinct())
    current = get_latest_votes(ratings).join(batch_keys, keys, "left_semi")
    status = (
        F.when(stored.isNull(), STATUS_NEW)
        .when(vote == stored, STATUS_RESENT)
        .when(vote > stored, STATUS_REPLACING)
        .otherwise(STATUS_OUTDATED)
    )
    reconciled = lookup(
        votes, current.select(*keys, vote.alias("stored")), keys, "left"
    )
    reconciled = reconciled.select(*votes.columns, status.alias("status"))
    for key, dimension, flag in zip(
        keys, (users, movies), _UNKNOWN_ID_COLUMNS, strict=True
    ):
        orphan_ids = with_reliable_size(
            find_orphan_ids(votes, dimension, key).select(key, F.lit(True).alias(flag))
        )
        reconciled = lookup(
            reconciled, orphan_ids, [key], "left", KeySkew(votes, [key])
        )
    return reconciled.fillna(False, list(_UNKNOWN_ID_COLUMNS)).select(
        *votes.columns, "status", *_UNKNOWN_ID_COLUMNS
    )


def count_outcomes(reconciled: DataFrame) -> DataFrame:
    """Count all votes, and those with an unknown user or movie, per file and status."""
    unknown_counts = (
        F.count_if(name).alias(f"n_{name}") for name in _UNKNOWN_ID_COLUMNS
    )
    return reconciled.groupBy("file_name", "status").agg(
        F.count("*").alias("n_votes"), *unknown_counts
    )


def doubtful_votes(reconciled: DataFrame) -> DataFrame:
    """Return votes that are outdated or have an unknown id; ``reason`` lists all failed checks."""
    checks = {STATUS_OUTDATED: F.col("status") == STATUS_OUTDATED} | {
        name: F.col(name) for name in _UNKNOWN_ID_COLUMNS
    }
    reason = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return (
        reconciled.withColumn("reason", reason)
        .filter("reason != ''")
        .drop("status", *_UNKNOWN_ID_COLUMNS)
    )
