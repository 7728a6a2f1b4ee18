"""Options and helpers shared by the CLI commands."""

import inspect
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Handler = Callable[[SparkSession, Namespace], None]


def add_command(subparsers: Action, name: str, handler: Handler) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``handler`` as its help text."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=handler)
    return parser


def add_files_option(
    parser: ArgumentParser, option: str, help_text: str, required: bool = True
) -> None:
    """Add an option that takes one or more files, folders or glob patterns."""
    parser.add_argument(
        option, nargs="+", required=required, metavar="PATH", help=help_text
    )


def add_line_ending_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cr-ends-lines",
        action="store_true",
        help="a lone CR ends a movie, user or rating line",
    )


def add_data_folder_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--data", required=required, help="folder of the stored Parquet tables"
    )


def add_result_options(parser: ArgumentParser) -> None:
    """Add the options that ``print_or_export`` reads."""
    parser.add_argument("--output", help="new folder for all rows as Parquet")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def print_or_export(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
