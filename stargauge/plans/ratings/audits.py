"""Data quality checks for input files and stored ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import is_finite
from stargauge.functions.strings import trim_blanks
from stargauge.operators.aggregates import count_by
from stargauge.operators.relational import union_all, union_labelled
from stargauge.operators.sizing import repartition_for_aggregation
from stargauge.scratch import materialize
from stargauge.sources.lines import LINE_COLUMNS

MIN_VALID_RATING = 0.5
MAX_VALID_RATING = 5.0


def union_line_statuses(parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Union the parsed lines of all sources as ``(source, file_name, line, status)``."""
    lines = {source: df.select(*LINE_COLUMNS) for source, df in parsed.items()}
    return union_labelled(lines, "source")


def count_line_statuses(statuses: DataFrame) -> DataFrame:
    """Count total and distinct lines per source, file and status."""
    return statuses.groupBy("source", "file_name", "status").agg(
        F.count("*").alias("n_lines"), F.count_distinct("line").alias("n_distinct")
    )


def find_orphan_ids(ratings: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value in ``ratings`` missing from ``dimension``, with its ``n_rows``."""
    counts = count_by(ratings, key, name="n_rows")
    return counts.join(dimension.select(key).distinct(), key, "left_anti")


def unlisted_id_audit(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Report orphan movie and user ids, whose ratings are dropped by joins, with likely matches.

    ``listed_as`` is the smallest known id that differs only in padding and leading zeros.
    """

    def audit(dimension: DataFrame, key: str) -> DataFrame:
        normalized_id = F.ltrim(trim_blanks(key), F.lit("0")).alias("bare_id")
        candidates = dimension.groupBy(normalized_id).agg(F.min(key).alias("listed_as"))
        orphans = find_orphan_ids(ratings, dimension, key).select(
            F.col(key).alias("id"), "n_rows", normalized_id
        )
        return orphans.join(candidates, "bare_id", "left").drop("bare_id")

    audits_by_kind = {
        "movie": audit(movies, "movie_id"),
        "user": audit(users, "user_id"),
    }
    return union_labelled(audits_by_kind, "kind")


def rating_integrity_audit(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the ratings that fail each check, and report the total row count as ``all``."""
    rating, copies = F.col("rating"), F.col("copies")
    has_rating = F.coalesce(is_finite(rating), F.lit(False))
    row_checks = {
        "all": F.lit(True),
        "no_rating": ~has_rating,
        "out_of_range": has_rating
        & ~rating.between(MIN_VALID_RATING, MAX_VALID_RATING),
        "no_time": F.col("rated_at").isNull(),
    }
    by_pair = repartition_for_aggregation(ratings, "user_id", "movie_id")
    row_counts = count_by(
        by_pair, "user_id", "movie_id", "rating", "rated_at", name="copies"
    )
    pairs = row_counts.groupBy("user_id", "movie_id").agg(
        *(
            F.sum(F.when(condition, copies)).alias(name)
            for name, condition in row_checks.items()
        ),
        F.sum(copies - 1).alias("repeated_row"),
        (F.sum(copies) - 1).alias("repeated_pair"),
    )
    # Compute all per-user and per-movie counts in a single pass over the ratings.
    sums = [F.sum(name).alias(name) for name in pairs.columns[2:]]
    ids = pairs.select(
        "*", F.posexplode(F.array("user_id", "movie_id")).alias("side", "id")
    )
    totals = materialize(ids.groupBy("side", "id").agg(*sums), "id-totals")

    def count_orphans(side: int, dimension: DataFrame, kind: str) -> DataFrame:
        known_ids = dimension.select(F.col(f"{kind}_id").alias("id")).distinct()
        orphans = totals.filter(F.col("side") == side).join(
            known_ids, "id", "left_anti"
        )
        return orphans.agg(F.sum("all").alias(f"unknown_{kind}"))

    row_summary = totals.filter(F.col("side") == 1).agg(*sums)
    summaries = (
        row_summary,
        count_orphans(0, users, "user"),
        count_orphans(1, movies, "movie"),
    )
    checks = union_all(
        summary.unpivot([], None, "check_name", "n_rows") for summary in summaries
    )
    return checks.fillna({"n_rows": 0})
