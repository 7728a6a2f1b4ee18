"""Queries for review cleaning and the word and label reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs import review_reports as jobs
from stargauge.operators.relational import union_all, union_labelled
from stargauge.plans.reviews import cleaning, labels, words
from stargauge.plans.reviews.cleaning import NEGATIVE, POSITIVE
from stargauge.plans.reviews.reports import input_from_tokenized
from stargauge.queries.inputs import load_tokenized_reviews
from stargauge.queries.sql_views import (
    CSV_RECORD_CTES,
    REVIEW_CTES,
    place,
    build_review_ctes,
)
from stargauge.scratch import scratch_path
from stargauge.session import run_concurrently
from stargauge.sources.replay import export_review_files, export_stopwords
from stargauge.sources.reviews import read_cleaned, write_cleaned
from stargauge.sources.sinks import OutputFolder, read_outputs
from stargauge.sources.warehouse import read_tables


def _write(
    spark: SparkSession, data_dir: str, *output_names: str
) -> dict[str, DataFrame]:
    folder = OutputFolder(spark, scratch_path(spark, "reports"), signature=data_dir)
    report_input = input_from_tokenized(load_tokenized_reviews(spark, data_dir))
    return jobs.write_review_outputs(report_input, folder, output_names)


def _load_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_counts(load_tokenized_reviews(spark, data_dir))


def _topic_counts_sql(label: str) -> str:
    return f"""(SELECT {label}, count(*) AS total FROM cleaned
    WHERE category IS NOT NULL AND aspect IS NOT NULL GROUP BY 1)"""


def _top_aspect_sql(sentiment: str) -> str:
    return f"""(SELECT aspect, sentiment, count(*) AS total FROM cleaned
    WHERE aspect IS NOT NULL AND sentiment = '{sentiment}'
    GROUP BY ALL ORDER BY total DESC, aspect LIMIT 1)"""


def _category_words_sql(condition: str) -> str:
    return f"""(SELECT category, word, count(*) AS freq FROM tokens
    WHERE category IS NOT NULL AND {condition}
    GROUP BY 1, 2 QUALIFY {place("freq DESC, word", "category")} <= 5)"""


OUTPUT_CTES = f"""
top_words AS (
    SELECT word, count(*) AS freq FROM tokens WHERE category IS NOT NULL AND aspect IS NOT NULL
    GROUP BY 1 ORDER BY freq DESC, word LIMIT 5),
category AS {_topic_counts_sql("category")},
aspect AS {_topic_counts_sql("aspect")},
most_negative_aspect AS {_top_aspect_sql("negative")},
most_positive_aspect AS {_top_aspect_sql("positive")},
top_positive_words AS {_category_words_sql("sentiment = 'positive'")},
top_negative_words AS {_category_words_sql("sentiment = 'negative'")},
top_related_words AS {_category_words_sql("true")}"""

_WITH_OUTPUT_CTES = f"WITH {REVIEW_CTES}, {OUTPUT_CTES}"


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reviews into sorted tokens, write them as text, and read the rows back."""
    path = scratch_path(spark, "cleaned")
    reviews, stopwords = read_tables(spark, data_dir, "reviews", "stopwords")
    write_cleaned(cleaning.clean_reviews(reviews, stopwords), path)
    return read_cleaned(spark, path)


CLEAN_REVIEWS_SQL = f"WITH {REVIEW_CTES} SELECT * FROM cleaned"


def review_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five most frequent words and the cleaned row counts per category and per aspect."""
    outputs = _write(spark, data_dir, "top_words", "category", "aspect")
    counts_by_report = {name: df.toDF("item", "total") for name, df in outputs.items()}
    return union_labelled(counts_by_report, "report")


REVIEW_OVERVIEW_REPORT_SQL = f"""{_WITH_OUTPUT_CTES}
SELECT 'top_words' AS report, word AS item, freq AS total FROM top_words
UNION ALL SELECT 'category', * FROM category
UNION ALL SELECT 'aspect', * FROM aspect"""


def extreme_aspects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the aspect with the most negative rows and the one with the most positive rows."""
    outputs = _write(spark, data_dir, "most_negative_aspect", "most_positive_aspect")
    return union_all(outputs.values())


EXTREME_ASPECTS_REPORT_SQL = f"""{_WITH_OUTPUT_CTES}
SELECT * FROM most_negative_aspect UNION ALL SELECT * FROM most_positive_aspect"""


def sentiment_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each category's five most frequent words in positive rows and in negative rows."""
    outputs = _write(spark, data_dir, "top_positive_words", "top_negative_words")
    words_by_sentiment = {
        POSITIVE: outputs["top_positive_words"],
        NEGATIVE: outputs["top_negative_words"],
    }
    return union_labelled(words_by_sentiment, "sentiment")


SENTIMENT_WORDS_REPORT_SQL = f"""{_WITH_OUTPUT_CTES}
SELECT 'positive' AS sentiment, * FROM top_positive_words
UNION ALL SELECT 'negative', * FROM top_negative_words"""


def related_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each category's five most frequent words."""
    return _write(spark, data_dir, "top_related_words")["top_related_words"]


RELATED_WORDS_REPORT_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM top_related_words"


def run_review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered CSV files, write all eight outputs, and return their lines."""
    reviews_path, stopwords_path = run_concurrently(
        spark,
        partial(export_review_files, spark, data_dir),
        partial(export_stopwords, spark, data_dir),
    )
    output_dir = scratch_path(spark, "reports")
    jobs.run_review_reports(spark, reviews_path, stopwords_path, output_dir)
    return read_outputs(spark, output_dir, *jobs.OUTPUTS)


OUTPUT_LINES_QUERY = " UNION ALL ".join(
    f"SELECT '{name}' AS report, concat_ws(',', *COLUMNS(*)) AS line FROM {name}"
    for name in jobs.OUTPUTS
)

RUN_REVIEW_REPORTS_SQL = f"""
WITH {CSV_RECORD_CTES}, {build_review_ctes("csv_records")}, {OUTPUT_CTES} {OUTPUT_LINES_QUERY}"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in reviews that have a category and an aspect."""
    return words.top_words(load_tokenized_reviews(spark, data_dir))


TOP_WORDS_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM top_words"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per category."""
    return labels.count_by_topic(_load_label_counts(spark, data_dir), "category")


CATEGORY_COUNTS_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM category"


def aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per aspect."""
    return labels.count_by_topic(_load_label_counts(spark, data_dir), "aspect")


ASPECT_COUNTS_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM aspect"


def most_negative_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspect with the most negative cleaned rows."""
    return labels.leading_aspect(_load_label_counts(spark, data_dir), NEGATIVE)


MOST_NEGATIVE_ASPECT_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM most_negative_aspect"


def most_positive_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspect with the most positive cleaned rows."""
    return labels.leading_aspect(_load_label_counts(spark, data_dir), POSITIVE)


MOST_POSITIVE_ASPECT_SQL = f"{_WITH_OUTPUT_CTES} SELECT * FROM most_positive_aspect"


def top_positive_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five most frequent words in positive rows."""
    return words.top_words_by_category(
        load_tokenized_reviews(spark, data_dir), POSITIVE
    )


TOP_POSITIVE_WORDS_BY_CATEGORY_SQL = (
    f"{_WITH_OUTPUT_CTES} SELECT * FROM top_positive_words"
)


def top_negative_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five most frequent words in negative rows."""
    return words.top_words_by_category(
        load_tokenized_reviews(spark, data_dir), NEGATIVE
    )


TOP_NEGATIVE_WORDS_BY_CATEGORY_SQL = (
    f"{_WITH_OUTPUT_CTES} SELECT * FROM top_negative_words"
)


def top_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five most frequent words."""
    return words.top_words_by_category(load_tokenized_reviews(spark, data_dir))


TOP_WORDS_BY_CATEGORY_SQL = RELATED_WORDS_REPORT_SQL
