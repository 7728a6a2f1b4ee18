"""Value formatting for text reports.

Means are computed as doubles and cast to 32-bit floats only for display, because the
established report layout shows 32-bit values: an exact 3.725 prints as ``3.72``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_two_decimals(mean: Column) -> Column:
    """Format a mean to two decimal places, rounding half up. Null becomes ``NaN``."""
    return F.format_string("%.2f", F.coalesce(mean, F.lit(math.nan)).cast("float"))


def format_shortest_decimal(mean: Column) -> Column:
    """Format a mean as its shortest round-trip decimal, e.g. ``3.3333333``. Null becomes ``NA``."""
    return F.coalesce(mean.cast("float").cast("string"), F.lit("NA"))


def join_fields(separator: str, *fields: Column) -> Column:
    """Concatenate fields with ``separator``, without quoting. Nulls become empty fields."""
    string_fields = (F.coalesce(field.cast("string"), F.lit("")) for field in fields)
    return F.concat_ws(separator, *string_fields)
