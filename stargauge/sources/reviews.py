"""File I/O for raw review CSVs, the stopword list and the cleaned reviews table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.strings import empty_to_null
from stargauge.operators.relational import compute_once, drop_blank_values
from stargauge.operators.sizing import estimate_size_bytes
from stargauge.sources.files import Paths, create_file_stream_reader, read_text
from stargauge.sources.sinks import write_delimited
from stargauge.sources.split_csv import (
    split_files_into_records,
    merge_lines_into_records,
)
from stargauge.sources.warehouse import SCHEMAS

REVIEW_COLUMNS = ("id", "review", "aspect", "category", "sentiment")
FIELD_SEPARATOR = ";"

# Files up to this size are loaded into memory by a single task.
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024

_RECORD_OPTIONS = {
    "sep": FIELD_SEPARATOR,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Percent-encodings for characters that would break an unquoted row in the cleaned table.
_ESCAPES = {";": "%3B", "\n": "%0A", "\r": "%0D"}
_AMBIGUOUS_PERCENT_PATTERN = "%(?=3B|0A|0D|25)"


def _parse_records(records_df: DataFrame) -> DataFrame:
    row = F.from_csv("record", SCHEMAS["reviews"], _RECORD_OPTIONS)
    parsed_df = compute_once(drop_blank_values(records_df, "record"), row=row)
    return parsed_df.select("file_name", "row.*").dropna(
        how="all", subset=list(REVIEW_COLUMNS)
    )


def read_review_csv(
    spark: SparkSession,
    paths: Paths,
    split_above: int = MAX_WHOLE_FILE_BYTES,
    only: Column | None = None,
) -> DataFrame:
    """Read every record of ``;``-separated files, headers included, with its ``file_name``.

    Records end with LF, CRLF or a lone CR. A quoted field may contain separators, doubled quotes
    and line breaks, which are normalized to LF. Empty and missing fields are null and extra fields
    are ignored. Files larger than ``split_above`` bytes are split across tasks, which requires a
    shuffle but produces the same records.
    """
    files_df = read_text(spark, paths, only, wholetext=True)
    if estimate_size_bytes(files_df) <= split_above:
        return _parse_records(split_files_into_records(files_df, FIELD_SEPARATOR))
    is_large = F.col("_metadata.file_size") > split_above
    small_files_df = split_files_into_records(
        files_df.filter(~is_large), FIELD_SEPARATOR
    )
    large_files_df = merge_lines_into_records(
        read_text(spark, paths, only).filter(is_large), FIELD_SEPARATOR
    )
    return _parse_records(small_files_df.unionByName(large_files_df))


def stream_review_csv(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the review files that arrive in ``folder``, reading each file in a single task."""
    files_df = create_file_stream_reader(spark, files_per_batch).text(
        folder, wholetext=True
    )
    return _parse_records(split_files_into_records(files_df, FIELD_SEPARATOR))


def read_stopwords(
    spark: SparkSession, paths: Paths, first_column: bool = False
) -> DataFrame:
    """Read one ``stopword`` per non-empty line, without trimming or lowercasing.

    If ``first_column`` is set, only the text before the first tab is used.
    """
    stopword = F.substring_index("value", "\t", 1) if first_column else F.col("value")
    return drop_blank_values(
        read_text(spark, paths).select(stopword.alias("stopword")), "stopword"
    )


def _escape(name: str) -> Column:
    field = F.regexp_replace(name, _AMBIGUOUS_PERCENT_PATTERN, "%25")
    for char, encoded in _ESCAPES.items():
        field = F.replace(field, F.lit(char), F.lit(encoded))
    return field.alias(name)


def _unescape(field: Column) -> Column:
    for char, encoded in (*_ESCAPES.items(), ("%", "%25")):
        field = F.replace(field, F.lit(encoded), F.lit(char))
    return field


def write_cleaned(cleaned_df: DataFrame, path: str) -> None:
    """Write cleaned reviews as unquoted ``;``-separated rows with no header; nulls become empty.

    Tokens never contain separators or line breaks. In ids and labels, these characters are
    percent-encoded so that every row round-trips unchanged.
    """
    fields = (
        F.col(name) if name == "review" else _escape(name) for name in REVIEW_COLUMNS
    )
    write_delimited(cleaned_df.select(*fields), path, FIELD_SEPARATOR)


def read_cleaned(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read cleaned reviews written by ``write_cleaned``."""
    lines_df = read_text(spark, paths)
    fields = {
        name: F.get("fields", position) for position, name in enumerate(REVIEW_COLUMNS)
    }
    return compute_once(lines_df, fields=F.split("value", FIELD_SEPARATOR)).select(
        *(
            empty_to_null(field if name == "review" else _unescape(field)).alias(name)
            for name, field in fields.items()
        )
    )
