"""Command-line interface for the corpus operators: ``python -m stargauge.llm <command>``."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from stargauge.cli import create_parser, run_command
from stargauge.cli.options import (
    add_command,
    add_data_folder_option,
    add_files_option,
    add_result_options,
    print_or_export,
)
from stargauge.llm import queries
from stargauge.llm.fixity import audit_replicas
from stargauge.llm.sharding import shard_by_hilbert_curve, write_shards
from stargauge.llm.tables import read_corpus_table, read_documents
from stargauge.llm.warc import write_warc
from stargauge.sources.filesystem import Location

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser, commands = create_parser(
        "stargauge.llm", "Prepares a text corpus for training."
    )
    command = add_command(commands, "query", _query)
    command.add_argument(
        "name", choices=_QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    add_data_folder_option(command)
    add_result_options(command)

    command = add_command(commands, "shard", _shard)
    add_data_folder_option(command)
    command.add_argument(
        "--by", nargs="+", required=True, metavar="COLUMN", help="the dimensions"
    )
    command.add_argument(
        "--shards", type=int, required=True, help="the number of shards"
    )
    command.add_argument("--output", required=True, help="new folder for the shards")

    command = add_command(commands, "archive", _archive)
    add_data_folder_option(command)
    add_files_option(command, "--replicas", "new folders that each get all files")
    command.add_argument(
        "--date", type=datetime.fromisoformat, required=True, help="of the crawl"
    )

    command = add_command(commands, "audit", _audit)
    add_files_option(
        command, "--replicas", "folders that should hold the same WARC files"
    )
    add_result_options(command)
    return run_command(parser.parse_args(argv))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined corpus queries over a data folder."""
    print_or_export(_QUERIES[args.name](spark, args.data), args)


def _shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents in Hilbert curve order to enable data skipping on any dimension."""
    docs = read_documents(spark, args.data)
    write_shards(shard_by_hilbert_curve(docs, args.by, args.shards), args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write the pages of a data folder as WARC files."""
    replicas = [Location(spark, path) for path in args.replicas]
    if nonempty_paths := [str(replica) for replica in replicas if replica.names()]:
        raise FileExistsError(f"not empty: {', '.join(nonempty_paths)}")
    replica_paths = [replica.qualified() for replica in replicas]
    index = write_warc(
        read_corpus_table(spark, args.data, "pages"), replica_paths, args.date
    )
    print(f"pages archived: {index.count()}")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List each replica's missing or corrupt records and the replica to repair them from."""
    print_or_export(audit_replicas(spark, args.replicas), args)
