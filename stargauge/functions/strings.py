"""String helpers shared by the line and review parsers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches from the first to the last character above U+0020. Spark's trim only removes spaces.
_TRIMMED_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


def trim_blanks(text: Column | str) -> Column:
    """Remove spaces and control characters from both ends."""
    return F.regexp_extract(text, _TRIMMED_PATTERN, 0)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings, which represent missing values in delimited files, to null."""
    return F.nullif(text, F.lit(""))


def in_list_sql(name: str, values: Iterable[str]) -> str:
    """Build a SQL predicate that tests if the column or lambda variable ``name`` is in ``values``.

    ``Column.isin`` calls into the JVM several times per value, which is slow for long lists.
    Spark optimises the list into a single hash set lookup.
    """
    literals = ", ".join(map(_sql_string_literal, sorted(set(values))))
    return f"{name} IN ({literals})" if literals else "false"


def _sql_string_literal(value: str) -> str:
    """Build a SQL string literal, hex-encoded if escaping would depend on the session config."""
    if any(char in value for char in "'\\$"):
        return f"string(X'{value.encode().hex()}')"
    return f"'{value}'"
