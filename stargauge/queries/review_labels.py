"""Label statistics and data quality queries for the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.reviews import audits, labels
from stargauge.queries.inputs import load_tokenized_reviews
from stargauge.queries.sql_views import REVIEW_CTES, trim_sql
from stargauge.sources.warehouse import read_table, read_tables


def label_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative rows by category and aspect, with subtotals."""
    return labels.label_sentiment_totals(
        labels.label_counts(load_tokenized_reviews(spark, data_dir))
    )


LABEL_SENTIMENT_TOTALS_SQL = f"""WITH {REVIEW_CTES}
SELECT category, aspect, count(*) AS n_rows,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative, n_negative / n_rows AS negative_share
FROM cleaned WHERE category IS NOT NULL AND aspect IS NOT NULL
GROUP BY CUBE (category, aspect) HAVING n_rows > 0"""


def review_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews labelled both positive and negative for the same category and aspect.

    These reviews count towards both sentiments.
    """
    return labels.review_label_conflicts(read_table(spark, data_dir, "reviews"))


REVIEW_LABEL_CONFLICTS_SQL = f"""WITH {REVIEW_CTES}
SELECT id, category, aspect, count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative, count(DISTINCT review) AS n_texts
FROM valid WHERE category IS NOT NULL AND aspect IS NOT NULL
             AND sentiment IN ('positive', 'negative')
GROUP BY 1, 2, 3 HAVING n_positive > 0 AND n_negative > 0"""


def complaints_that_come_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence metrics for categories labelled negative in the same review."""
    return labels.complaints_that_come_together(read_table(spark, data_dir, "reviews"))


COMPLAINTS_THAT_COME_TOGETHER_SQL = f"""WITH {REVIEW_CTES},
complaints AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n
    FROM (SELECT DISTINCT id, category FROM valid
          WHERE category IS NOT NULL AND sentiment = 'negative'))
SELECT a.category, b.category AS other_category, count(*) AS n_reviews,
       count(*) / a.n AS confidence,
       (count(*) / a.n) / (b.n / (SELECT count(DISTINCT id) FROM complaints)) AS lift
FROM complaints a JOIN complaints b ON a.id = b.id AND a.category <> b.category
GROUP BY a.category, b.category, a.n, b.n"""


def review_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and tokens remaining after each cleaning step, per category."""
    return audits.review_cleaning_funnel(
        *read_tables(spark, data_dir, "reviews", "stopwords")
    )


REVIEW_CLEANING_FUNNEL_SQL = f"""WITH {REVIEW_CTES}
SELECT category, count(*) FILTER (stage = 'raw') AS n_raw,
       count(*) FILTER (stage = 'valid') AS n_valid, count(*) FILTER (stage = 'piece') AS n_pieces,
       count(*) FILTER (stage = 'token') AS n_tokens,
       count(*) FILTER (stage = 'emptied') AS n_emptied,
       count(*) FILTER (stage = 'cleaned') AS n_cleaned
FROM (SELECT nullif(category, '') AS category, 'raw' AS stage FROM reviews
      UNION ALL SELECT category, 'valid' FROM valid
      UNION ALL SELECT category, 'piece' FROM pieces
      UNION ALL SELECT category, 'token' FROM tokens
      UNION ALL SELECT category, 'emptied' FROM split ANTI JOIN tokens USING (row_no)
      UNION ALL SELECT category, 'cleaned' FROM cleaned)
GROUP BY 1"""


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label variants that reports count separately only because of case or padding."""
    return audits.label_spelling_audit(read_table(spark, data_dir, "reviews"))


LABEL_SPELLING_AUDIT_SQL = f"""WITH {REVIEW_CTES}
SELECT label, value, count(*) AS n_rows,
       first(value) OVER (PARTITION BY label, lower({trim_sql("value")})
                          ORDER BY count(*) DESC, value) AS usual_value
FROM (UNPIVOT valid ON aspect, category, sentiment INTO NAME label VALUE value)
GROUP BY 1, 2 QUALIFY value <> usual_value"""
