"""Readers and parsers for comma-separated movie, user and rating files.

The files have no header and quotes are treated as literal text. Each line is trimmed, stripped
of trailing commas and split on commas; then each field is trimmed. Extra fields are ignored.
The parsers return every line with a ``status``, so that callers can account for rejected lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numbers import is_finite, parse_decimal, parse_integer
from stargauge.functions.strings import trim_blanks
from stargauge.functions.times import parse_epoch_seconds
from stargauge.operators.relational import compute_once
from stargauge.sources.files import Paths, create_file_stream_reader, read_text

OK = "ok"
BLANK = "blank"
SHORT = "short"
BAD_NUMBER = "bad_number"

LINE_COLUMNS = ("file_name", "line", "status")


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_path", "value").toDF("file_name", "line")


def _line_separator(cr_ends_lines: bool) -> str | None:
    """Return the ``lineSep`` option. When it is unset, Spark splits on LF, CRLF and a lone CR."""
    return None if cr_ends_lines else "\n"


def read_lines(
    spark: SparkSession,
    paths: Paths,
    cr_ends_lines: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Read files, directories or glob patterns into one DataFrame of ``(file_name, line)``.

    A line ends with LF or CRLF, and also with a lone CR if ``cr_ends_lines`` is set.
    """
    return _with_file_name(
        read_text(spark, paths, only, lineSep=_line_separator(cr_ends_lines))
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int, cr_ends_lines: bool = False
) -> DataFrame:
    """Read the files that arrive in ``folder`` as a stream of ``(file_name, line)``."""
    reader = create_file_stream_reader(spark, files_per_batch)
    return _with_file_name(reader.text(folder, lineSep=_line_separator(cr_ends_lines)))


def _split_lines(lines: DataFrame, **numeric_cols: Column) -> DataFrame:
    """Add untrimmed ``fields``, their count ``n_fields``, and ``numeric_cols`` parsed from them."""
    fields = F.split(F.rtrim(trim_blanks("line"), F.lit(",")), ",")
    return compute_once(
        lines.withColumn("fields", fields), n_fields=F.size("fields"), **numeric_cols
    )


def _raw_field(position: int) -> Column:
    return F.get("fields", position)


def _trimmed_field(position: int) -> Column:
    return trim_blanks(_raw_field(position))


def _with_status(
    fields_df: DataFrame, min_fields: int, has_valid_numbers: Column
) -> DataFrame:
    incomplete_status = F.when(trim_blanks("line") == "", BLANK).otherwise(SHORT)
    status = (
        F.when(F.col("n_fields") < min_fields, incomplete_status)
        .when(has_valid_numbers, OK)
        .otherwise(BAD_NUMBER)
    )
    return fields_df.withColumn("status", status)


def drop_malformed_lines(lines: DataFrame, min_fields: int) -> DataFrame:
    """Keep the lines that have at least ``min_fields`` fields, and add the trimmed ``fields``."""
    non_blank_df = lines.filter(trim_blanks("line") != "")
    valid_df = _split_lines(non_blank_df).filter(F.col("n_fields") >= min_fields)
    return valid_df.withColumn("fields", F.transform("fields", trim_blanks))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id, title, genres`` lines. Two fields are required; missing genres are null."""
    return _with_status(_split_lines(lines), 2, F.lit(True)).select(
        *LINE_COLUMNS,
        _trimmed_field(0).alias("movie_id"),
        _trimmed_field(1).alias("title"),
        _trimmed_field(2).alias("genres"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id, movie_id, rating, epoch seconds`` lines.

    Three fields are required. The rating must be a finite decimal; an invalid timestamp is null.
    """
    fields_df = _split_lines(lines, rating=parse_decimal(_raw_field(2)))
    is_valid_rating = is_finite(F.col("rating"))
    return _with_status(fields_df, 3, is_valid_rating).select(
        *LINE_COLUMNS,
        _trimmed_field(0).alias("user_id"),
        _trimmed_field(1).alias("movie_id"),
        F.when(is_valid_rating, F.col("rating")).alias("rating"),
        parse_epoch_seconds(_raw_field(3)).alias("rated_at"),
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id, gender, age, occupation, zip`` lines.

    Four fields are required. The age must be an integer or empty; an empty age is null.
    """
    fields_df = _split_lines(lines, age=parse_integer(_raw_field(2)))
    return _with_status(
        fields_df, 4, F.isnotnull("age") | (_trimmed_field(2) == "")
    ).select(
        *LINE_COLUMNS,
        _trimmed_field(0).alias("user_id"),
        _trimmed_field(1).alias("gender"),
        "age",
        _trimmed_field(3).alias("occupation"),
        _trimmed_field(4).alias("zip"),
    )


def records(parsed_df: DataFrame, statuses: Sequence[str] = (OK,)) -> DataFrame:
    """Return the typed fields of the lines whose status is in ``statuses``."""
    return parsed_df.filter(F.col("status").isin(*statuses)).drop(*LINE_COLUMNS)


def select_rejected_lines(
    parsed_df: DataFrame, statuses: Sequence[str] = (BAD_NUMBER,)
) -> DataFrame:
    """Return the lines to quarantine as ``(file_name, line, status)``."""
    return parsed_df.filter(F.col("status").isin(*statuses)).select(*LINE_COLUMNS)


def prepare_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse rating lines with enough fields. Only invalid ratings keep their file name and text."""
    is_invalid = F.col("status") == BAD_NUMBER
    source_cols = {
        name: F.when(is_invalid, F.col(name)).otherwise("")
        for name in ("file_name", "line")
    }
    return (
        parse_rating_lines(lines)
        .filter(is_invalid | (F.col("status") == OK))
        .withColumns(source_cols)
    )


def aggregate_ratings(prepared_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum and count ratings per group.

    Invalid lines form their own groups, so they are found in the same pass.
    """
    agg_exprs = F.sum("rating").alias("total"), F.count("*").alias("n_ratings")
    return prepared_df.groupBy(*group_cols, *LINE_COLUMNS).agg(*agg_exprs)


def get_rejected_line_counts(aggregated_df: DataFrame) -> DataFrame:
    """Return each file's distinct lines with an invalid rating and their counts (``n_lines``)."""
    rejected_df = aggregated_df.filter(F.col("status") == BAD_NUMBER)
    return rejected_df.select(*LINE_COLUMNS, F.col("n_ratings").alias("n_lines"))
