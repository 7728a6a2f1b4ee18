"""Replay stored data through file-based batch and streaming jobs.

A data directory archives each raw input as a table of its lines or files. These functions export
those tables back to files in the shared scratch directory and return the output path.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.operators.sizing import with_reliable_size, repartition_if_small
from stargauge.scratch import scratch_path
from stargauge.sources.files import count_files
from stargauge.sources.lines import read_lines, stream_lines
from stargauge.sources.reviews import stream_review_csv
from stargauge.sources.warehouse import read_table, stream_table

REPLAY_BATCHES = 3
_MIN_FILES = 4 * REPLAY_BATCHES


def _export_to_files(
    df: DataFrame, label: str, file_format: str, rows_per_file: int = 0
) -> str:
    path = scratch_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).format(file_format).save(path)
    return path


def _rows_per_file(df: DataFrame) -> int:
    return math.ceil(df.count() / _MIN_FILES)


def export_lines(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write ``movie_lines`` or ``user_lines`` as text files."""
    return _export_to_files(
        read_table(spark, data_dir, table).select("line"), table, "text"
    )


def export_rating_lines(spark: SparkSession, data_dir: str) -> str:
    """Write ``rating_lines`` as several text files, in their stored order."""
    lines_df = read_table(spark, data_dir, "rating_lines").select("line")
    return _export_to_files(lines_df, "rating_lines", "text", _rows_per_file(lines_df))


def reread_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Round-trip a table of lines through text files, preserving the original ``file_name``.

    Any CR or LF is read back as a line ending. The output is partitioned by a hash of the file
    name, because the name itself may not be a valid path.
    """
    archived_df = read_table(spark, data_dir, table).withColumn(
        "folder", F.sha2("file_name", 256)
    )
    path = scratch_path(spark, table)
    archived_df.select("folder", "line").write.partitionBy("folder").text(path)
    partition_col = F.regexp_extract("file_name", r"/folder=(\w+)/[^/]+$", 1).alias(
        "folder"
    )
    lines_df = read_lines(spark, path, cr_ends_lines=True).select(partition_col, "line")
    file_names_df = with_reliable_size(
        archived_df.select("folder", "file_name").distinct()
    )
    return lookup(lines_df, file_names_df, ["folder"]).select("file_name", "line")


def export_review_files(spark: SparkSession, data_dir: str) -> str:
    """Write each row of ``review_files`` as a separate CSV file."""
    files_df = repartition_if_small(
        read_table(spark, data_dir, "review_files"), rows_per_run=1
    )
    return _export_to_files(
        files_df.select("csv_text"), "review_files", "text", rows_per_file=1
    )


def export_stopwords(spark: SparkSession, data_dir: str) -> str:
    """Write ``stopwords`` one per line, skipping entries with line breaks, which match no token."""
    stopwords_df = read_table(spark, data_dir, "stopwords").filter(
        ~F.col("stopword").rlike("[\r\n]")
    )
    return _export_to_files(stopwords_df, "stopwords", "text")


def replay_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return a stream that replays an entire stored table in ``REPLAY_BATCHES`` micro-batches.

    ``rating_lines`` is replayed as text, ``review_files`` as CSV, and other tables as Parquet.
    """
    match table:
        case "rating_lines":
            source_dir = export_rating_lines(spark, data_dir)
            read_stream = stream_lines
        case "review_files":
            source_dir = export_review_files(spark, data_dir)
            read_stream = stream_review_csv
        case _:
            df = read_table(spark, data_dir, table)
            source_dir = _export_to_files(df, table, "parquet", _rows_per_file(df))
            read_stream = partial(stream_table, name=table)
    n_files = count_files(spark, source_dir)
    return read_stream(
        spark, source_dir, files_per_batch=max(1, math.ceil(n_files / REPLAY_BATCHES))
    )
