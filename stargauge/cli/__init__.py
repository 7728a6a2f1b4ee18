"""CLI entry point: ``python -m stargauge <command>``. A failed job exits with status 1."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException

from stargauge.cli import analyses, reports, streams, tables
from stargauge.queries.catalog import discover_queries
from stargauge.session import build_session


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def create_parser(
    prog: str, description: str
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Return a parser with the Spark session options, and its subparsers action."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument("--master", help="Spark master, such as local[8] or yarn")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; a cluster needs spark.checkpoint.dir",
    )
    return parser, parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )


def run_command(args: argparse.Namespace) -> int:
    """Build a Spark session from ``args``, run the parsed command, and return the exit status."""
    spark = build_session(args.master, dict(args.conf))
    try:
        args.run(spark, args)
    except (PySparkException, OSError, RuntimeError, ValueError) as error:
        print(f"stargauge {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser, subparsers = create_parser(
        "stargauge", "Analytics for movie ratings and labelled hotel reviews."
    )
    for module in (reports, tables, streams, analyses):
        module.add_commands(subparsers)
    subparsers.add_parser("list", help="List the ready-made queries.")
    args = parser.parse_args(argv)
    if args.command != "list":
        return run_command(args)
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {query.summary}")
    return 0
