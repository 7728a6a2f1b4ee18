"""Jobs that incrementally merge incoming files into stored tables.

Each ``store_`` function initialises a table from historical data. Each merge then atomically writes
only the changed rows, and is idempotent: merging the same files again is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.jobs.review_reports import stage_records
from stargauge.operators.aggregates import max_row_by_key, mean_rating
from stargauge.operators.merge import (
    INSERTED,
    UPDATED,
    add_to_stored_totals,
    merge_by_key,
)
from stargauge.operators.relational import filter_by_label, require_not_null
from stargauge.plans.ratings.inputs import movie_totals
from stargauge.plans.ratings.raters import (
    VOTE_KEYS,
    get_latest_votes,
    find_votes_to_upsert,
)
from stargauge.plans.reviews import cleaning
from stargauge.scratch import materialize
from stargauge.sources import lines
from stargauge.sources.files import Paths
from stargauge.sources.ledger import Reader, new_files
from stargauge.sources.reviews import REVIEW_COLUMNS, read_review_csv, read_stopwords
from stargauge.sources.versioned import VersionedTable


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    return max_row_by_key(df, [key], [name for name in df.columns if name != key])


def _upsert_dimension(
    table: VersionedTable, delivered: DataFrame, key: str
) -> DataFrame:
    merged = merge_by_key(table.read(), _deduplicate_by_key(delivered, key), [key])
    merged = materialize(merged, "merged")
    table.upsert(
        filter_by_label(merged, "action", INSERTED, UPDATED).drop("action"), [key]
    )
    return merged


def store_movies(table: VersionedTable, movies: DataFrame) -> None:
    """Store the movie catalogue, deduplicated by id, keeping the row that sorts highest."""
    table.replace(_deduplicate_by_key(movies, "movie_id"), keys=["movie_id"])


def upsert_movies(
    table: VersionedTable, delivered: Paths, read: Reader = lines.read_lines
) -> DataFrame:
    """Merge movie files into the catalogue; return every movie with the ``action`` taken."""
    parsed = lines.parse_movie_lines(read(table.spark, delivered))
    return _upsert_dimension(table, lines.records(parsed), "movie_id")


def store_users(table: VersionedTable, users: DataFrame) -> None:
    """Store the users, deduplicated by id, keeping the row that sorts highest."""
    table.replace(_deduplicate_by_key(users, "user_id"), keys=["user_id"])


def upsert_users(
    table: VersionedTable,
    quarantine: VersionedTable,
    delivered: Paths,
    read: Reader = lines.read_lines,
) -> DataFrame:
    """Merge user files into the user table; return every user with the ``action`` taken.

    Lines with an unparseable age are upserted into ``quarantine``, keyed by file name and text.
    """
    parsed = lines.parse_user_lines(read(table.spark, delivered))
    quarantine.upsert(
        lines.select_rejected_lines(parsed).distinct(), ["file_name", "line"]
    )
    return _upsert_dimension(table, lines.records(parsed), "user_id")


def store_latest_ratings(table: VersionedTable, ratings: DataFrame) -> None:
    """Store the latest rating per user and movie."""
    table.replace(get_latest_votes(ratings), keys=VOTE_KEYS)


def merge_latest_ratings(
    table: VersionedTable, delivered: Paths, read: Reader = lines.read_lines
) -> None:
    """Merge rating files into the latest ratings. A late vote never overwrites a newer one."""
    ratings = lines.records(lines.parse_rating_lines(read(table.spark, delivered)))
    votes = materialize(get_latest_votes(ratings), "delivered-votes")
    upserts = find_votes_to_upsert(votes, table.read(votes.select(*VOTE_KEYS)))
    table.upsert(upserts.drop("replaced_rating"), VOTE_KEYS)


def store_movie_stats(table: VersionedTable, ratings: DataFrame) -> None:
    """Store each movie's totals and mean. ``n_added`` counts votes merged after this load."""
    initial_n_added = F.lit(0).cast("long").alias("n_added")
    stats = movie_totals(ratings).select("*", initial_n_added, mean_rating())
    table.replace(stats, keys=["movie_id"])


def refresh_movie_stats(
    table: VersionedTable, offered: Paths, read: Reader = lines.read_lines
) -> int:
    """Add the votes in new rating files to the stored totals; return the number of files."""
    files = new_files(table, offered)
    if files:
        deltas = movie_totals(lines.records(lines.parse_rating_lines(files.read(read))))
        deltas = materialize(
            deltas.withColumn("n_added", F.col("n_ratings")), "delivered-totals"
        )
        updated = add_to_stored_totals(
            deltas, table.read(deltas.select("movie_id")), ["movie_id"]
        )
        table.upsert(
            updated.select("*", mean_rating()), ["movie_id"], files=files.files
        )
    return len(files)


def store_cleaned_reviews(
    table: VersionedTable, reviews: DataFrame, stopwords: DataFrame
) -> None:
    """Clean and store the historical reviews."""
    table.replace(
        cleaning.clean_reviews(reviews, stopwords), keys=cleaning.CLEANED_KEYS
    )


def merge_cleaned_reviews(
    table: VersionedTable, offered: Paths, stopwords: DataFrame
) -> int:
    """Clean new CSV files and merge them into the cleaned table; return the number of files.

    A stored row is re-tokenised only if an incoming record matches its id and labels.
    """
    files = new_files(table, offered)
    if files:
        records = stage_records(files.read(read_review_csv))
        incoming_keys = records.select(*cleaning.CLEANED_KEYS).distinct()
        matched_reviews = materialize(table.read(incoming_keys), "revisited-reviews")
        tokenized = cleaning.tokenize_reviews(records, stopwords).unionByName(
            cleaning.tokenize_cleaned(matched_reviews)
        )
        table.upsert(
            cleaning.build_cleaned_table(tokenized),
            cleaning.CLEANED_KEYS,
            files=files.files,
        )
    return len(files)


def apply_stopword_revision(table: VersionedTable, corrected: Paths) -> DataFrame:
    """Atomically remove the words in a corrected stopword file from the cleaned table.

    Stopwords come from the first tab-separated column. The raw reviews are not read, so previously
    removed words are never restored. A new stopword tends to affect a large share of the rows, so
    the whole table is rewritten, unless no row changes. Returns all rows that were in the table
    before the rewrite, in the output format of ``apply_new_stopwords``.
    """
    stopwords = read_stopwords(table.spark, corrected, first_column=True)
    revised = materialize(
        cleaning.apply_new_stopwords(table.read(), stopwords), "revised"
    )
    if not revised.filter(F.col("n_removed") > 0).isEmpty():
        non_empty_reviews = require_not_null(revised, "review").select(*REVIEW_COLUMNS)
        table.replace(non_empty_reviews, keys=cleaning.CLEANED_KEYS)
    return revised
