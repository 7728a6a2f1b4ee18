"""Input and scratch table helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.reviews.cleaning import tokenize_reviews
from stargauge.scratch import scratch_path
from stargauge.sources.versioned import VersionedTable
from stargauge.sources.warehouse import read_tables


def load_tokenized_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load and tokenize the stored reviews, removing the stored stopwords."""
    return tokenize_reviews(*read_tables(spark, input_dir, "reviews", "stopwords"))


def create_scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    """Create a temporary table that exists until the application exits."""
    return VersionedTable(spark, scratch_path(spark, label))
