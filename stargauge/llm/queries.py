"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.decontamination import find_leaks, split_items
from stargauge.llm.labelled import is_held_out
from stargauge.llm.licenses import scan_licenses
from stargauge.llm.near_duplicates import near_duplicate_groups
from stargauge.llm.packing import pack_documents
from stargauge.llm.quality_rules import evaluate_documents
from stargauge.llm.rule_ensemble import score_quality, train_rule_ensemble
from stargauge.llm.sharding import shard_by_hilbert_curve
from stargauge.llm.substrings import remove_repeated_spans
from stargauge.llm.tables import read_corpus_table, read_documents
from stargauge.llm.toxicity import score_toxicity, train_toxicity_model


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, smoothed host failure rate and ``kept`` flag."""
    return evaluate_documents(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "rules_failed",
            "host",
            "host_failure_rate",
            "host_blocked",
        ),
    )


def minmax_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 1,024-token training sequences."""
    return pack_documents(read_documents(spark, data_dir)).select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches, labels and best template containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.zeroifnull(F.array_max("blocks.containment")).alias("score"),
        F.size("blocks").alias("n_blocks"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight equal-length shards, ordered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    docs = read_documents(spark, data_dir)
    return shard_by_hilbert_curve(
        docs, ["lang", "source", "n_chars"], n_shards=8
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(name).alias("label"))


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def rule_ensemble_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble trained with a third of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(n_folds=3, fold=1)
    model = train_rule_ensemble(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    return _predictions(score_quality(docs, model), held_out, threshold=0.5)


def string_kernel_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a model trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(n_folds=4, fold=2)
    model = train_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predictions(score_toxicity(docs, model), held_out, threshold=0.3)


def bm25_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items and report metrics for the top-scoring match."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    scored_leaks = F.transform(
        "leaks", lambda leak: F.struct(leak["score"], leak.alias("leak"))
    )
    return (
        find_leaks(read_documents(spark, data_dir), items)
        .withColumn("closest", F.array_max(scored_leaks)["leak"])
        .select(
            "doc_id",
            "contaminated",
            F.size("leaks").alias("n_leaked_items"),
            F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
                "leaked_items"
            ),
            *(
                F.zeroifnull(f"closest.{name}").alias(name)
                for name in ("score", "question_overlap", "answer_overlap")
            ),
        )
    )


def suffix_automaton_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return each document's removed word count and final text hash."""
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )
