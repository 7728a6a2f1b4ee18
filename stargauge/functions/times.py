"""UTC date and time helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numbers import parse_number

SECONDS_PER_DAY = 86_400
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 digits as a Unix timestamp. Anything else, such as milliseconds, is null."""
    return F.timestamp_seconds(parse_number(text, EPOCH_SECONDS_PATTERN, "long"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, including timestamps before 1970."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return F.year(date) * 12 + F.month(date)
