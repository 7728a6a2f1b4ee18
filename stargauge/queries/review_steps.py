"""Individual stages of review cleaning and reporting, each run over full tables.

These queries expose intermediate results, which helps trace a reported value back to its
source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.text import replace_punctuation
from stargauge.jobs.review_reports import OUTPUTS, write_review_outputs
from stargauge.operators import relational, tokens
from stargauge.operators.aggregates import count_by
from stargauge.plans.reviews import cleaning, labels, words
from stargauge.plans.reviews.reports import input_from_tokenized
from stargauge.queries.inputs import load_tokenized_reviews
from stargauge.queries.review_reports import OUTPUT_LINES_QUERY, OUTPUT_CTES
from stargauge.queries.sql_views import (
    CSV_RECORD_CTES,
    REVIEW_CTES,
    SCRUBBED_REVIEW_EXPR,
    place,
)
from stargauge.scratch import scratch_path
from stargauge.sources import replay, reviews
from stargauge.sources.lines import read_lines
from stargauge.sources.sinks import OutputFolder, read_outputs
from stargauge.sources.warehouse import read_table


def _write_cleaned_table(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "cleaned")
    reviews.write_cleaned(regroup_tokens(spark, data_dir), path)
    return path


def _escaped_sql(name: str) -> str:
    percent_escaped = rf"regexp_replace({name}, '%(3B|0A|0D|25)', '%25\1', 'g')"
    return f"replace(replace(replace({percent_escaped}, ';', '%3B'), chr(10), '%0A'), chr(13), '%0D')"


def scan_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the delivered CSV files, including header rows."""
    reviews_dir = replay.export_review_files(spark, data_dir)
    return reviews.read_review_csv(spark, reviews_dir).drop("file_name")


SCAN_REVIEWS_CSV_SQL = f"WITH {CSV_RECORD_CTES} SELECT * FROM csv_records"


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stopword file verbatim and flag the entries that occur in any review."""
    stopwords_df = reviews.read_stopwords(
        spark, replay.export_stopwords(spark, data_dir)
    )
    vocabulary_df = (
        tokenize_text(spark, data_dir)
        .select(F.col("word").alias("stopword"))
        .distinct()
    )
    flagged_df = stopwords_df.join(
        vocabulary_df.withColumn("is_used", F.lit(True)), "stopword", "left"
    )
    return flagged_df.fillna({"is_used": False})


SCAN_STOPWORDS_SQL = rf"""WITH {REVIEW_CTES}
SELECT stopword, stopword IN (SELECT word FROM pieces) AS is_used
FROM stopwords WHERE regexp_full_match(stopword, '[^\r\n]+')"""


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews, excluding header rows and rows missing an id or text."""
    return cleaning.filter_valid_reviews(read_table(spark, data_dir, "reviews"))


DROP_HEADER_ROWS_SQL = f"WITH {REVIEW_CTES} SELECT * FROM valid"


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reviews with a non-null category and aspect."""
    return relational.require_not_null(
        drop_header_rows(spark, data_dir), "category", "aspect"
    )


REQUIRE_NOT_NULL_SQL = (
    f"{DROP_HEADER_ROWS_SQL} WHERE category IS NOT NULL AND aspect IS NOT NULL"
)


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reviews whose sentiment is exactly ``negative``."""
    valid_df = drop_header_rows(spark, data_dir)
    return relational.filter_by_label(valid_df, "sentiment", cleaning.NEGATIVE)


FILTER_BY_LABEL_SQL = f"{DROP_HEADER_ROWS_SQL} WHERE sentiment = 'negative'"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id (as ``review_id``), aspect and sentiment of the valid reviews."""
    column_mapping = {"id": "review_id", "aspect": "aspect", "sentiment": "sentiment"}
    return relational.project_columns(drop_header_rows(spark, data_dir), column_mapping)


PROJECT_COLUMNS_SQL = (
    f"WITH {REVIEW_CTES} SELECT id AS review_id, aspect, sentiment FROM valid"
)


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace punctuation and line breaks in the valid reviews with spaces."""
    return drop_header_rows(spark, data_dir).withColumn(
        "review", replace_punctuation("review")
    )


SCRUB_TEXT_SQL = (
    f"WITH {REVIEW_CTES} SELECT * REPLACE ({SCRUBBED_REVIEW_EXPR} AS review) FROM valid"
)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the scrubbed review text, preserving diacritics."""
    return scrub_text(spark, data_dir).withColumn("review", F.lower("review"))


LOWERCASE_TEXT_SQL = f"WITH {REVIEW_CTES} SELECT * REPLACE (lower({SCRUBBED_REVIEW_EXPR}) AS review) FROM valid"


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid reviews into one row per token, including stopwords."""
    raw_tokens_df = cleaning.split_review_text(read_table(spark, data_dir, "reviews"))
    return tokens.explode_words(raw_tokens_df, "pieces", *cleaning.CLEANED_KEYS)


TOKENIZE_TEXT_SQL = (
    f"WITH {REVIEW_CTES} SELECT id, aspect, category, sentiment, word FROM pieces"
)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token after stopword removal, keeping duplicates."""
    tokenized_df = load_tokenized_reviews(spark, data_dir)
    return tokens.explode_words(tokenized_df, "tokens", *cleaning.CLEANED_KEYS)


REMOVE_STOPWORDS_SQL = (
    f"WITH {REVIEW_CTES} SELECT id, aspect, category, sentiment, word FROM tokens"
)


def regroup_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tokens by review id and labels into a sorted, comma-separated string."""
    return cleaning.build_cleaned_table(load_tokenized_reviews(spark, data_dir))


REGROUP_TOKENS_SQL = f"WITH {REVIEW_CTES} SELECT * FROM cleaned"


def sink_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as text and return the output lines."""
    return read_lines(spark, _write_cleaned_table(spark, data_dir)).select("line")


SINK_CLEANED_SQL = f"""WITH {REVIEW_CTES}
SELECT concat({_escaped_sql("id")}, ';', review, ';', {_escaped_sql("aspect")}, ';',
              {_escaped_sql("category")}, ';', {_escaped_sql("sentiment")}) AS line
FROM cleaned"""


def scan_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and read it back as the tokens used by the reports."""
    tokenized_df = cleaning.tokenize_cleaned(
        reviews.read_cleaned(spark, _write_cleaned_table(spark, data_dir))
    )
    review_col = F.array_join("tokens", tokens.TOKEN_SEPARATOR).alias("review")
    return tokenized_df.select(
        *cleaning.CLEANED_KEYS, review_col, F.size("tokens").alias("n_tokens")
    )


SCAN_CLEANED_SQL = f"""WITH {REVIEW_CTES}
SELECT id, aspect, category, sentiment, string_agg(word, ',' ORDER BY word) AS review,
       count(*)::INT AS n_tokens
FROM tokens GROUP BY 1, 2, 3, 4"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per raw sentiment value, including null."""
    return count_by(
        cleaning.get_cleaned_keys(load_tokenized_reviews(spark, data_dir)), "sentiment"
    )


COUNT_BY_KEY_SQL = (
    f"WITH {REVIEW_CTES} SELECT sentiment, count(*) AS total FROM cleaned GROUP BY 1"
)


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per aspect and sentiment."""
    return labels.count_by_aspect_sentiment(
        labels.label_counts(load_tokenized_reviews(spark, data_dir))
    )


COUNT_BY_KEYS_SQL = f"""WITH {REVIEW_CTES}
SELECT aspect, sentiment, count(*) AS total FROM cleaned
WHERE aspect IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1, 2"""


def top_1_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aspect with the most cleaned rows for each sentiment."""
    return labels.get_top_aspects(
        labels.label_counts(load_tokenized_reviews(spark, data_dir))
    )


TOP_1_PER_LABEL_SQL = (
    f"{COUNT_BY_KEYS_SQL} QUALIFY {place('total DESC, aspect', 'sentiment')} = 1"
)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token per category, including the null category."""
    return tokens.term_frequency(load_tokenized_reviews(spark, data_dir), "category")


TERM_FREQUENCY_SQL = f"""WITH {REVIEW_CTES}
SELECT category, word, count(*) AS freq FROM tokens GROUP BY 1, 2"""


def top_k_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tokens across all valid reviews, regardless of labels."""
    return words.top_k_by_frequency(
        tokens.term_frequency(load_tokenized_reviews(spark, data_dir))
    )


TOP_K_GLOBAL_SQL = f"""WITH {REVIEW_CTES}
SELECT word, count(*) AS freq FROM tokens GROUP BY 1 ORDER BY freq DESC, word LIMIT 5"""


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tokens per aspect, including the null aspect."""
    frequencies = tokens.term_frequency(
        load_tokenized_reviews(spark, data_dir), "aspect"
    )
    return words.top_k_by_frequency(frequencies, "aspect")


TOP_K_PER_GROUP_SQL = f"""WITH {REVIEW_CTES}
SELECT aspect, word, count(*) AS freq FROM tokens
GROUP BY 1, 2 QUALIFY {place("freq DESC, word", "aspect")} <= 5"""


def sink_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight outputs for the stored reviews and return their lines."""
    output_dir = scratch_path(spark, "reports")
    report_input = input_from_tokenized(load_tokenized_reviews(spark, data_dir))
    write_review_outputs(report_input, OutputFolder(spark, output_dir, data_dir))
    return read_outputs(spark, output_dir, *OUTPUTS)


SINK_RESULTS_SQL = f"WITH {REVIEW_CTES}, {OUTPUT_CTES} {OUTPUT_LINES_QUERY}"
