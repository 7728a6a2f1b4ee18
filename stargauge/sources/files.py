"""Shared helpers for file readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# One or more files, directories or glob patterns.
Paths = str | Sequence[str]


def get_distinct_paths(paths: Paths) -> list[str]:
    """Deduplicate paths, preserving order. Spark would otherwise read a repeated path twice."""
    return [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))


def count_files(spark: SparkSession, paths: Paths) -> int:
    """Count the non-empty files a reader would find at ``paths`` without opening them."""
    return spark.read.load(get_distinct_paths(paths), "binaryFile").count()


def read_text(
    spark: SparkSession,
    paths: Paths,
    file_filter: Column | None = None,
    **options: object
) -> DataFrame:
    """Read text files. Files whose ``_metadata`` does not match ``file_filter`` are not opened."""
    text_df = spark.read.text(get_distinct_paths(paths), **options)
    return text_df if file_filter is None else text_df.filter(file_filter)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that accepts new files regardless of modification time.

    By default Spark silently skips a file that is a week older than the newest it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
