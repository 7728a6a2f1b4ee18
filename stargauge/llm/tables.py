"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators.sizing import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
_MIN_BYTES_PER_TASK = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it is too small for one file split per core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_partitions = estimate_size_bytes(docs) // _MIN_BYTES_PER_TASK
    if 1 < n_partitions <= spark.sparkContext.defaultParallelism:
        return docs.repartition(n_partitions)
    return docs
