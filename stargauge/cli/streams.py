"""CLI command that runs a streaming job to update a table as files arrive."""

from argparse import Action, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stargauge.cli.options import (
    add_command,
    add_data_folder_option,
    add_line_ending_option,
)
from stargauge.sources.lines import stream_lines
from stargauge.sources.reviews import stream_review_csv
from stargauge.sources.warehouse import read_tables, stream_table
from stargauge.streaming import ratings, reviews
from stargauge.streaming.runner import StreamJob


class _Stream(NamedTuple):
    keep: Callable[..., None]
    read: Callable[..., DataFrame]
    static_tables: Sequence[str] = ()


_stream_ratings = partial(stream_table, name="ratings")
_stream_reviews = partial(stream_table, name="reviews")

_STREAMS = {
    "movie-stats": _Stream(ratings.keep_movie_stats, stream_lines, ["movies"]),
    "genre-daily": _Stream(
        ratings.keep_genre_daily_ratings, _stream_ratings, ["movies"]
    ),
    "audiences": _Stream(ratings.keep_audience_ratings, _stream_ratings, ["users"]),
    "one-vote": _Stream(ratings.keep_one_vote_per_user, _stream_ratings),
    "trending": _Stream(ratings.keep_trending_movies, _stream_ratings),
    "sittings": _Stream(ratings.keep_rating_sittings, _stream_ratings),
    "top-words": _Stream(
        reviews.keep_top_words_by_category, stream_review_csv, ["stopwords"]
    ),
    "aspect-counts": _Stream(
        reviews.keep_aspect_sentiment_counts, _stream_reviews, ["stopwords"]
    ),
}


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "stream", _stream)
    parser.add_argument("kind", choices=_STREAMS, help="the figures to keep")
    parser.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    add_data_folder_option(parser, required=False)
    add_line_ending_option(parser)
    parser.add_argument(
        "--files-per-batch", type=int, default=1000, help="at most; default 1000"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the table OUTPUT/current as files arrive in a folder.

    movie-stats reads rating text files and top-words reads review CSV files. The others read
    Parquet files of ratings or reviews. Late rows are never dropped, and a restarted stream
    resumes from its checkpoint.
    """
    spec = _STREAMS[args.kind]
    if spec.static_tables and not args.data:
        raise ValueError(
            f"the {args.kind} stream needs --data for its {spec.static_tables[0]}"
        )
    options = {"cr_ends_lines": args.cr_ends_lines} if spec.read is stream_lines else {}
    stream_df = spec.read(
        spark, args.input, files_per_batch=args.files_per_batch, **options
    )
    job = StreamJob(spark, args.output, args.interval)
    spec.keep(job, stream_df, *read_tables(spark, args.data, *spec.static_tables))
    job.wait()
