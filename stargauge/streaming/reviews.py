"""Streaming jobs that incrementally maintain review counts using Spark's state store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by, max_row_by_key
from stargauge.operators.relational import require_not_null
from stargauge.plans.reviews.cleaning import CLEANED_KEYS, explode_review_words
from stargauge.plans.reviews.labels import count_by_aspect_sentiment
from stargauge.plans.reviews.words import DEFAULT_TOP_K, top_k_by_frequency
from stargauge.sources.versioned import VersionedTable
from stargauge.streaming.runner import RESULT_TABLE, StreamJob, TableUpdate


def keep_top_words_by_category(
    job: StreamJob, reviews: DataFrame, stopwords: DataFrame, k: int = DEFAULT_TOP_K
) -> None:
    """Maintain each category's ``k`` most frequent words."""

    def get_top_words(frequencies: DataFrame) -> DataFrame:
        return top_k_by_frequency(frequencies, "category", k=k)

    def merge_top_words(candidates: DataFrame, table: VersionedTable) -> DataFrame:
        if not table.exists():
            return candidates
        # Counts only increase, so an unchanged word outside the top k cannot enter it.
        combined = table.read().unionByName(candidates).repartition("category")
        return get_top_words(max_row_by_key(combined, ["category", "word"], ["freq"]))

    words = require_not_null(explode_review_words(reviews, stopwords), "category")
    frequencies = count_by(words, "category", "word", name="freq")
    job.start(frequencies, [TableUpdate(RESULT_TABLE, merge_top_words)], get_top_words)


def keep_aspect_sentiment_counts(
    job: StreamJob, reviews: DataFrame, stopwords: DataFrame
) -> None:
    """Maintain cleaned row counts by aspect and sentiment, flagging each sentiment's top aspect.

    Cleaned rows are deduplicated across batches, however far apart their records arrive.
    """

    def count_new_reviews(review_state: DataFrame) -> DataFrame:
        is_new = F.col("first_batch") == F.col("last_batch")
        return count_by(review_state.filter(is_new), "aspect", "sentiment")

    def merge_counts(deltas: DataFrame, table: VersionedTable) -> DataFrame:
        combined = (
            deltas.unionByName(table.read().drop("is_top"))
            if table.exists()
            else deltas
        )
        rank_window = Window.partitionBy("sentiment").orderBy(F.desc("total"), "aspect")
        is_top = F.row_number().over(rank_window) == 1
        return count_by_aspect_sentiment(combined).withColumn("is_top", is_top)

    # current_timestamp is fixed for a batch, even when the batch is replayed. Unlike
    # dropDuplicates, an aggregation combines duplicates of a hot key before the shuffle.
    review_state = (
        require_not_null(
            explode_review_words(reviews, stopwords), "aspect", "sentiment"
        )
        .withColumn("batch", F.current_timestamp())
        .groupBy(*CLEANED_KEYS)
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
    )
    job.start(
        review_state, [TableUpdate(RESULT_TABLE, merge_counts)], count_new_reviews
    )
