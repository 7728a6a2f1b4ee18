"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and processes the
full output of the previous stage. All but the last preserve the input columns, including any extra
columns regardless of name. Every stage reads the full text, accepts nulls in any column, and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.decontamination import drop_contaminated, split_items
from stargauge.llm.near_duplicates import drop_near_duplicates
from stargauge.llm.packing import pack_documents
from stargauge.llm.quality_rules import drop_low_quality
from stargauge.llm.substrings import remove_repeated_spans
from stargauge.llm.tables import read_corpus_table, read_documents
from stargauge.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a low-quality source.

    Null and empty texts fail. A value exactly at a threshold passes, and duplicate rows are kept
    or dropped together.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates.

    Fully identical rows are deduplicated too. Null ids sort last. A null or empty text never
    counts as a duplicate of another document.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of 20 or more words, and drop documents left with no words.

    ``n_chars`` is recomputed where the text has changed. All other rows are unchanged, including
    null and empty texts. Null ids sort last, and duplicate rows have the same spans removed.
    """
    deduped = remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return (
        deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .withColumn("row", F.col("row").withField("n_chars", n_chars))
        .select("row.*")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the data folder's ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return its chunks with their positions in 1,024-token sequences.

    A null or empty text yields a single end token, and duplicate rows are each packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materialising each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
