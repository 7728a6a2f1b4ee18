"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.sizing import repartition_if_small
from stargauge.sources.files import create_file_stream_reader

# IDs are strings and are never cast to numbers: "007" is not "7", and "10" sorts before "9".
SCHEMAS = {
    "movies": "movie_id string, title string, genres string",
    "users": "user_id string, gender string, age int, occupation string, zip string",
    "ratings": "user_id string, movie_id string, rating double, rated_at timestamp",
    "reviews": "id string, review string, aspect string, category string, sentiment string",
    "stopwords": "stopword string",
    "movie_lines": "file_name string, line string",
    "user_lines": "file_name string, line string",
    "rating_lines": "file_name string, line string",
    "review_files": "file_name string, csv_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    # Tokenising a review costs far more than shuffling it.
    return repartition_if_small(df) if name == "reviews" else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the named table's schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )
