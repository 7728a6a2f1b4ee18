"""Build the four rating reports from one batch of movie, user and rating files.

The rating files are by far the largest input. They are aggregated in a single pass, and all
reports and the quarantine are derived from that aggregate, so raw ratings are never persisted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by, merge_totals
from stargauge.operators.sizing import with_reliable_size
from stargauge.plans.ratings import reports
from stargauge.plans.ratings.audiences import (
    join_to_titled_movies,
    pivot_audience_means,
)
from stargauge.plans.ratings.genres import genre_stats_from_totals
from stargauge.plans.ratings.inputs import MIN_RATINGS, get_user_demographics
from stargauge.plans.ratings.movies import movie_stats_from_totals
from stargauge.scratch import materialize_all
from stargauge.sources import lines
from stargauge.sources.files import Paths
from stargauge.sources.sinks import OutputFolder, input_signature

REPORTS = ("movie", "genre", "gender", "age")
RATING_QUARANTINE = "quarantine/ratings"
USER_QUARANTINE = "quarantine/users"
_AUDIENCE_LAYOUTS = {"gender": reports.gender_report, "age": reports.age_report}


class MalformedLinesError(ValueError):
    """Raised in strict mode when a line contains an unparseable number."""


@dataclass(frozen=True)
class RatingDelivery:
    """Input files for one batch. Only the gender and age reports require ``users``."""

    movies: Paths
    ratings: Paths
    users: Paths = ()
    cr_ends_lines: bool = False


def write_rating_reports(
    spark: SparkSession,
    delivery: RatingDelivery,
    output: str,
    names: Sequence[str] = REPORTS,
    strict: bool = False,
    min_ratings: int = MIN_RATINGS,
) -> dict[str, DataFrame]:
    """Write each requested report as text to ``<output>/<name>``, skipping completed ones.

    Lines with a malformed rating, or a malformed age if the age report is requested, go to
    ``<output>/quarantine``. With ``strict`` they fail the run before anything is written.
    Returns the DataFrames of the reports written by this run, keyed by name.
    """
    _validate_request(delivery, names)
    inputs = delivery.movies, delivery.ratings, delivery.users
    options = {"min_ratings": min_ratings, "cr_ends_lines": delivery.cr_ends_lines}
    folder = OutputFolder(spark, output, input_signature(spark, *inputs, **options))
    pending = [name for name in names if not folder.is_finished(name)]
    quarantines = (
        [RATING_QUARANTINE, USER_QUARANTINE] if "age" in names else [RATING_QUARANTINE]
    )
    if not pending and not strict and all(map(folder.is_finished, quarantines)):
        return {}

    read_lines = partial(lines.read_lines, spark, cr_ends_lines=delivery.cr_ends_lines)
    user_lines = None
    if _needs_users(names):
        user_lines = lines.parse_user_lines(read_lines(delivery.users))
    movie_lines = lines.parse_movie_lines(read_lines(delivery.movies))
    materialized = materialize_all(
        {
            "tally": _aggregate_ratings(read_lines(delivery.ratings), user_lines),
            "movies": lines.records(movie_lines),
        }
    )

    rejected = {
        RATING_QUARANTINE: lines.get_rejected_line_counts(materialized["tally"])
    }
    if USER_QUARANTINE in quarantines:
        bad_age_lines = lines.select_rejected_lines(user_lines)
        rejected[USER_QUARANTINE] = count_by(
            bad_age_lines, *lines.LINE_COLUMNS, name="n_lines"
        )
    if strict:
        for bad_lines in rejected.values():
            _raise_on_malformed_lines(bad_lines)

    totals = materialized["tally"].filter(F.col("status") == lines.OK)
    report_dfs = materialize_all(
        {
            name: _build_report(name, totals, materialized["movies"], min_ratings)
            for name in pending
        }
    )
    folder.produce_all(
        {
            **{name: bad_lines.write.parquet for name, bad_lines in rejected.items()},
            **{
                name: partial(write_report, report)
                for name, report in report_dfs.items()
            },
        }
    )
    return report_dfs


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as text, sorted by movie id or genre, with the top-rated movie last."""
    sort_keys = (name for name in report.columns if name != "line")
    sort_order = (F.desc(name) if name == "kind" else F.asc(name) for name in sort_keys)
    report.orderBy(*sort_order).select("line").write.text(path)


def _needs_users(names: Sequence[str]) -> bool:
    return any(name in _AUDIENCE_LAYOUTS for name in names)


def _validate_request(delivery: RatingDelivery, names: Sequence[str]) -> None:
    if unknown := set(names) - set(REPORTS):
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    if _needs_users(names) and not delivery.users:
        raise ValueError("the gender and age reports need a user file")


def _aggregate_ratings(raw_lines: DataFrame, user_lines: DataFrame | None) -> DataFrame:
    """Run ``aggregate_ratings`` by movie, and also by gender and age band if users are given."""
    ratings = lines.prepare_rating_lines(raw_lines)
    group_keys = ["movie_id"]
    if user_lines is not None:
        # A user with an unparseable age has no age band, but still has a gender.
        users = with_reliable_size(
            get_user_demographics(
                lines.records(user_lines, (lines.OK, lines.BAD_NUMBER))
            )
        )
        # Sampling for hot user keys would rescan the text files, so leave skew handling to Spark.
        ratings = ratings.join(users, "user_id", "left")
        group_keys += ["gender", "age_band"]
    return lines.aggregate_ratings(ratings, *group_keys)


def _raise_on_malformed_lines(bad_lines: DataFrame) -> None:
    if example := bad_lines.first():
        raise MalformedLinesError(
            f"unreadable number in {example.file_name}: {example.line!r}"
        )


def _build_report(
    name: str, totals: DataFrame, movies: DataFrame, min_ratings: int
) -> DataFrame:
    if name in _AUDIENCE_LAYOUTS:
        return _AUDIENCE_LAYOUTS[name](
            join_to_titled_movies(pivot_audience_means(totals), movies)
        )
    movie_totals = merge_totals(totals, "movie_id")
    if name == "genre":
        return reports.genre_report(genre_stats_from_totals(movie_totals, movies))
    return reports.movie_report(
        movie_stats_from_totals(movie_totals, movies), min_ratings
    )
