"""CLI commands for validating and loading incoming files and maintaining tables."""

from argparse import Action, ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.cli.options import (
    add_command,
    add_data_folder_option,
    add_files_option,
    add_line_ending_option,
    add_result_options,
    print_or_export,
)
from stargauge.jobs import loading, merges
from stargauge.plans.ratings.audiences import enrich_ratings
from stargauge.sources.ledger import Reader
from stargauge.sources.lines import read_lines
from stargauge.sources.versioned import VersionedTable
from stargauge.sources.warehouse import read_table, read_tables

_LINE_SOURCES = ("movies", "ratings", "users")

# Initial load function and historical source tables for each merge target.
_MERGE_STARTS = {
    "movies": (merges.store_movies, ["movies"]),
    "users": (merges.store_users, ["users"]),
    "latest-ratings": (merges.store_latest_ratings, ["ratings"]),
    "movie-stats": (merges.store_movie_stats, ["ratings"]),
    "cleaned-reviews": (merges.store_cleaned_reviews, ["reviews", "stopwords"]),
}


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "audit", _audit)
    for source in _LINE_SOURCES:
        add_files_option(
            parser, f"--{source}", f"the delivered {source}", required=False
        )
    add_line_ending_option(parser)
    parser.add_argument(
        "--quarantine", required=True, help="table for the unusable lines"
    )
    add_result_options(parser)

    parser = add_command(subparsers, "reconcile", _reconcile)
    for source in _LINE_SOURCES:
        add_files_option(
            parser,
            f"--{source}",
            f"the delivered {source}",
            required=source == "ratings",
        )
    add_data_folder_option(parser)
    parser.add_argument(
        "--doubtful", required=True, help="table for the votes to look into"
    )
    add_result_options(parser)
    parser.set_defaults(cr_ends_lines=True)

    parser = add_command(subparsers, "load", _load)
    parser.add_argument(
        "kind", choices=("ratings", "reviews"), help="what the files hold"
    )
    add_files_option(parser, "--files", "the delivery")
    add_line_ending_option(parser)
    _add_table_option(parser)

    parser = add_command(subparsers, "merge", _merge)
    parser.add_argument("kind", choices=_MERGE_STARTS, help="what the table holds")
    add_files_option(parser, "--files", "the delivery")
    add_line_ending_option(parser)
    _add_table_option(parser)
    add_data_folder_option(parser)

    parser = add_command(subparsers, "revise", _revise)
    add_files_option(parser, "--stopwords", "the corrected list; a tab ends an entry")
    _add_table_option(parser)

    parser = add_command(subparsers, "enrich", _enrich)
    _add_table_option(parser)
    add_data_folder_option(parser)

    parser = add_command(subparsers, "show", _show)
    _add_table_option(parser)
    add_result_options(parser)

    _add_table_option(add_command(subparsers, "compact", _compact))


def _add_table_option(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the table")


def _get_quarantine_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    return VersionedTable(spark, f"{args.table}/quarantine")


def _line_reader(args: Namespace) -> Reader:
    return partial(read_lines, cr_ends_lines=args.cr_ends_lines)


def _read_delivery(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    inputs = {source: getattr(args, source) for source in _LINE_SOURCES}
    read = _line_reader(args)
    return {source: read(spark, paths) for source, paths in inputs.items() if paths}


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Count the blank, short, unparseable and valid lines in each input file before loading."""
    if not (delivery := _read_delivery(spark, args)):
        raise ValueError("name the movie, rating or user files to audit")
    print_or_export(
        loading.audit_delivery(delivery, VersionedTable(spark, args.quarantine)), args
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Count the new, resent, replacement and outdated votes in each rating file before a merge.

    Votes that are outdated or reference an unknown user or movie are written to DOUBTFUL with
    their reasons. Lines may end in LF, CRLF or a lone CR. The stored tables are not modified.
    """
    stored = {source: read_table(spark, args.data, source) for source in _LINE_SOURCES}
    flagged = VersionedTable(spark, args.doubtful)
    print_or_export(
        loading.reconcile_delivery(_read_delivery(spark, args), stored, flagged), args
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append rating or review files to a typed table.

    A previously loaded file is skipped, or rejected if it has changed since. Invalid rating
    lines are written to TABLE/quarantine.
    """
    table = VersionedTable(spark, args.table)
    if args.kind == "ratings":
        quarantine = _get_quarantine_table(spark, args)
        n_files = loading.load_ratings(
            table, quarantine, args.files, _line_reader(args)
        )
    else:
        n_files = loading.load_review_files(table, args.files)
    print(f"new files loaded: {n_files}")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming files into a table, writing only the rows that change.

    The first run initialises the table from the historical data in the data folder. Merging the
    same files again is a no-op.
    """
    table = VersionedTable(spark, args.table)
    if not table.exists():
        init_table, source_tables = _MERGE_STARTS[args.kind]
        init_table(table, *read_tables(spark, args.data, *source_tables))
    read = _line_reader(args)
    match args.kind:
        case "movies":
            merges.upsert_movies(table, args.files, read).groupBy(
                "action"
            ).count().show()
        case "users":
            merged = merges.upsert_users(
                table, _get_quarantine_table(spark, args), args.files, read
            )
            merged.groupBy("action").count().show()
        case "latest-ratings":
            merges.merge_latest_ratings(table, args.files, read)
        case "movie-stats":
            print(
                f"new files merged: {merges.refresh_movie_stats(table, args.files, read)}"
            )
        case "cleaned-reviews":
            stopwords = read_table(spark, args.data, "stopwords")
            print(
                f"new files merged: {merges.merge_cleaned_reviews(table, args.files, stopwords)}"
            )


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Remove the words in a corrected stopword list from a table of cleaned reviews.

    Expects a table maintained by "merge cleaned-reviews". Applying the same list again is a no-op.
    """
    revised = merges.apply_stopword_revision(
        VersionedTable(spark, args.table), args.stopwords
    )
    revised.groupBy("action").count().show()


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with all stored ratings, enriched with demographics and movie titles."""
    enriched = enrich_ratings(
        *read_tables(spark, args.data, "ratings", "users", "movies")
    )
    VersionedTable(spark, args.table).replace(enriched)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a table maintained by a batch or streaming job."""
    print_or_export(VersionedTable(spark, args.table).read(), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table and list the folders that it no longer references.

    Deleting them is left to your own retention job. Concurrent writes to the table are not allowed.
    """
    table = VersionedTable(spark, args.table)
    table.compact()
    for folder in table.unused_folders():
        print(folder)
