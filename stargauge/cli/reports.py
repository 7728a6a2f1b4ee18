"""CLI commands that generate text reports from input files."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stargauge.cli.options import add_command, add_files_option, add_line_ending_option
from stargauge.jobs import rating_reports, review_reports
from stargauge.plans.ratings.inputs import MIN_RATINGS
from stargauge.plans.reviews.words import DEFAULT_TOP_K
from stargauge.sources.versioned import VersionedTable


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "rating-reports", _rating_reports)
    add_files_option(parser, "--movies", "lines of id, title, genres")
    add_files_option(
        parser, "--ratings", "lines of user id, movie id, rating, epoch seconds"
    )
    add_files_option(
        parser, "--users", "lines of id, gender, age, occupation, zip", required=False
    )
    add_line_ending_option(parser)
    _add_output_option(parser)
    _add_only_option(parser, rating_reports.REPORTS)
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable rating or age"
    )
    parser.add_argument(
        "--min-ratings",
        type=int,
        default=MIN_RATINGS,
        help="ratings that the best movie needs",
    )

    parser = add_command(subparsers, "review-reports", _review_reports)
    _add_review_input_options(parser)
    _add_review_output_options(parser)

    parser = add_command(subparsers, "clean-reviews", _clean_reviews)
    _add_review_input_options(parser)
    _add_output_option(parser)

    parser = add_command(subparsers, "report-cleaned", _report_cleaned)
    source_group = parser.add_mutually_exclusive_group(required=True)
    add_files_option(
        source_group, "--cleaned", "the text that clean-reviews wrote", required=False
    )
    source_group.add_argument("--table", help="the table that merge and revise keep")
    _add_review_output_options(parser)


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder in which finished outputs are kept"
    )


def _add_only_option(parser: ArgumentParser, names: Sequence[str]) -> None:
    parser.add_argument(
        "--only",
        nargs="+",
        choices=names,
        default=names,
        metavar="NAME",
        help="of %(choices)s",
    )


def _add_review_input_options(parser: ArgumentParser) -> None:
    add_files_option(parser, "--reviews", "CSV of id;review;aspect;category;sentiment")
    add_files_option(parser, "--stopwords", "one lower-case word per line")
    parser.add_argument(
        "--first-column", action="store_true", help="a tab ends a stopword"
    )


def _add_review_output_options(parser: ArgumentParser) -> None:
    _add_output_option(parser)
    _add_only_option(parser, review_reports.OUTPUTS)
    parser.add_argument("--top", type=int, default=DEFAULT_TOP_K, help="words per list")


def _rating_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the mean ratings per movie, genre, gender and age band.

    Each report is written to its own folder, and lines with an unparseable number go to
    OUTPUT/quarantine. The gender and age reports require --users. Rerun the same command to
    resume an interrupted run.
    """
    delivery = rating_reports.RatingDelivery(
        args.movies, args.ratings, args.users or (), args.cr_ends_lines
    )
    rating_reports.write_rating_reports(
        spark, delivery, args.output, args.only, args.strict, args.min_ratings
    )


def _review_reports(spark: SparkSession, args: Namespace) -> None:
    """Clean review files and write their top words, label counts and top aspects.

    Equivalent to clean-reviews followed by report-cleaned. Rerun the same command to resume an
    interrupted run.
    """
    review_reports.run_review_reports(
        spark,
        args.reviews,
        args.stopwords,
        args.output,
        args.only,
        args.top,
        args.first_column,
    )


def _clean_reviews(spark: SparkSession, args: Namespace) -> None:
    """Clean review files into lower-case tokens without punctuation or stopwords.

    The table is written to OUTPUT/cleaned, with one row per review id and set of labels.
    """
    review_reports.clean_review_files(
        spark, args.reviews, args.stopwords, args.output, args.first_column
    )


def _report_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Write the top words, label counts and top aspects from an existing cleaned table."""
    output_args = args.output, args.only, args.top
    if args.table:
        review_reports.report_on_table(VersionedTable(spark, args.table), *output_args)
    else:
        review_reports.report_on_cleaned(spark, args.cleaned, *output_args)
