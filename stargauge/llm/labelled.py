"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.ranking import running_sums
from stargauge.scratch import materialize


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` untruncated texts by id hash, at most half of that per ``label``.

    If ``max_bytes`` is set, sampling for a label stops once its text reaches half of that budget.
    ``n_labelled`` is the total number of documents with the row's label. Null ids, labels other
    than 0 and 1, and ids with conflicting labels are ignored. Labels are deduplicated, and if an
    id has multiple texts, the lexicographically largest is used.
    """
    valid_labels_df = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest"),
        "labels",
    )
    label_counts = dict(valid_labels_df.groupBy("label").count().collect())
    negatives_df, positives_df = (
        valid_labels_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows // 2)
        .withColumn("n_labelled", F.lit(label_counts.get(label, 0)).cast("long"))
        for label in (0, 1)
    )
    sample_df = negatives_df.union(positives_df)
    if max_bytes is not None:
        sizes_df = (
            docs.select("doc_id", F.zeroifnull(F.octet_length("text")).alias("size"))
            .join(F.broadcast(sample_df), "doc_id")
            .groupBy(sample_df.columns)
            .agg(F.max("size").alias("size"))
        )
        cumulative_df = running_sums(
            sizes_df, [F.xxhash64("doc_id"), "doc_id"], ["label"], end=F.col("size")
        )
        sample_df = cumulative_df.filter(
            F.col("end") - F.col("size") < max_bytes // 2
        ).select(sample_df.columns)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label", "n_labelled")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
