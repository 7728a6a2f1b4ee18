"""Strict number parsing. Invalid input becomes null, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept strings such as "4d", "0x1p2" and "NaN".
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"


def is_finite(number: Column) -> Column:
    """Return false for NaN and both infinities, using a range check to allow predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def parse_number(text: Column, pattern: str, number_type: str) -> Column:
    """Cast text that matches ``pattern``, ignoring surrounding spaces and control characters."""
    padded_pattern = rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z"
    return F.when(text.rlike(padded_pattern), text.try_cast(number_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double, overflowing to infinity if it is too large.

    The sign, decimal point and exponent are optional.
    """
    return parse_number(text, DECIMAL_PATTERN, "double")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return parse_number(text, INTEGER_PATTERN, "int")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since the product can overflow 64 bits on a large corpus."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
