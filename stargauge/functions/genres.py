"""Parsers for ``|``-separated genre lists, with and without deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.strings import empty_to_null, trim_blanks


def _split_genres(genres: Column | str) -> Column:
    return F.transform(F.split(genres, r"\|"), trim_blanks)


def listed_genres(genres: Column | str) -> Column:
    """Return all entries, including duplicate and empty ones, or null if there are none.

    Trailing separators are ignored. The genre report parses lists this way.
    """
    return _split_genres(empty_to_null(F.rtrim(genres, F.lit("|"))))


def distinct_genres(genres: Column | str) -> Column:
    """Return a movie's distinct, non-empty genres."""
    return F.array_remove(F.array_distinct(_split_genres(genres)), "")
