"""Vocabulary analysis queries for the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans.reviews import audits, phrases, words
from stargauge.queries.inputs import load_tokenized_reviews
from stargauge.queries.sql_views import REVIEW_CTES, place
from stargauge.sources.warehouse import read_tables

_TABLES = ("reviews", "stopwords")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens at each rank."""
    return words.word_frequencies(load_tokenized_reviews(spark, data_dir))


WORD_FREQUENCIES_SQL = f"""WITH {REVIEW_CTES}
SELECT *, row_number() OVER ranking AS rank,
       sum(freq) OVER ranking / sum(freq) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS freq, count(DISTINCT id) AS n_reviews FROM tokens GROUP BY 1)
WINDOW ranking AS (ORDER BY freq DESC, word)"""


def distinctive_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five words by contribution to KL divergence from the corpus."""
    return words.distinctive_words_by_category(load_tokenized_reviews(spark, data_dir))


DISTINCTIVE_WORDS_BY_CATEGORY_SQL = f"""WITH {REVIEW_CTES},
shares AS (
    SELECT *, freq / sum(freq) OVER (PARTITION BY category) AS p,
           sum(freq) OVER (PARTITION BY word) / sum(freq) OVER () AS q
    FROM (SELECT category, word, count(*) AS freq FROM tokens
          WHERE category IS NOT NULL GROUP BY ALL))
SELECT category, {place("p * ln(p / q) DESC, word", "category")} AS rank, word, freq,
       p * ln(p / q) AS score
FROM shares WHERE freq >= 5 AND p > q QUALIFY rank <= 5"""


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each common word by the smoothed log ratio of its positive and negative frequencies."""
    return words.word_polarity(load_tokenized_reviews(spark, data_dir))


WORD_POLARITY_SQL = f"""WITH {REVIEW_CTES}
SELECT *, ln((n_positive + 1) / (sum(n_positive) OVER () + count(*) OVER ()))
          - ln((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ())) AS polarity
FROM (SELECT word, count(*) FILTER (sentiment = 'positive') AS n_positive,
             count(*) FILTER (sentiment = 'negative') AS n_negative
      FROM tokens WHERE sentiment IN ('positive', 'negative') GROUP BY 1)
QUALIFY n_positive + n_negative >= 5"""


def typical_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five negative reviews that match the most top complaint words."""
    return words.typical_complaints(load_tokenized_reviews(spark, data_dir))


TYPICAL_COMPLAINTS_SQL = f"""WITH {REVIEW_CTES},
complaints AS (SELECT * FROM tokens WHERE category IS NOT NULL AND sentiment = 'negative'),
top AS (
    SELECT category, word, word AS matched FROM complaints
    GROUP BY 1, 2 QUALIFY {place("count(*) DESC, word", "category")} <= 5)
SELECT category, {place("n_matched DESC, n_tokens, id", "category")} AS rank,
       id, n_matched, n_tokens
FROM (SELECT category, id, count(DISTINCT matched)::INT AS n_matched, count(*) AS n_tokens
      FROM complaints LEFT JOIN top USING (category, word) GROUP BY 1, 2)
WHERE n_matched > 0 QUALIFY rank <= 5"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's frequent words and their counts without counting every word."""
    return words.estimate_frequent_words(load_tokenized_reviews(spark, data_dir))


def top_phrases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five most frequent bigrams in positive rows and in negative rows."""
    return phrases.top_phrases_by_category(*read_tables(spark, data_dir, *_TABLES))


TOP_PHRASES_BY_CATEGORY_SQL = f"""WITH {REVIEW_CTES}
SELECT category, sentiment, {place("freq DESC, phrase", "category, sentiment")} AS rank,
       phrase, freq
FROM (SELECT category, sentiment, word || ' ' || next_word AS phrase, count(*) AS freq
      FROM successors
      WHERE touching AND category IS NOT NULL AND sentiment IN ('positive', 'negative')
      GROUP BY ALL)
QUALIFY rank <= 5"""


def compound_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate compound words: syllable bigrams with positive pointwise mutual information."""
    return phrases.compound_words(*read_tables(spark, data_dir, *_TABLES))


COMPOUND_WORDS_SQL = f"""WITH {REVIEW_CTES}
SELECT word || ' ' || next_word AS phrase, freq, ln(seen / expected) AS association
FROM (SELECT *, freq * sum(freq) OVER () AS seen,
             sum(freq) OVER (PARTITION BY word)
             * sum(freq) OVER (PARTITION BY next_word) AS expected
      FROM (SELECT word, next_word, count(*) AS freq FROM successors WHERE touching GROUP BY ALL))
WHERE freq >= 5 AND seen > expected"""


def category_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TextRank scores over each category's word adjacency graph."""
    return phrases.category_keyword_scores(*read_tables(spark, data_dir, *_TABLES))


_TEXTRANK_ITERATION_CTES = "".join(
    f""",
step_{step} AS MATERIALIZED (
    SELECT category, other AS word, count(*) AS n_neighbours,
           0.15 + 0.85 * sum(s.score / s.n_neighbours) AS score
    FROM arcs JOIN step_{step - 1} s USING (category, word) GROUP BY 1, 2)"""
    for step in range(1, 11)
)

CATEGORY_KEYWORD_SCORES_SQL = f"""WITH {REVIEW_CTES},
arcs AS MATERIALIZED (
    SELECT DISTINCT category, unnest([word, next_word]) AS word, unnest([next_word, word]) AS other
    FROM successors WHERE category IS NOT NULL AND word <> next_word),
step_0 AS (
    SELECT category, word, count(*) AS n_neighbours, 1::DOUBLE AS score FROM arcs GROUP BY 1, 2)
{_TEXTRANK_ITERATION_CTES}
SELECT * FROM step_10"""


def stopword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stopword's list entries and removed tokens to find duplicate or unused entries."""
    return audits.stopword_list_audit(*read_tables(spark, data_dir, *_TABLES))


STOPWORD_LIST_AUDIT_SQL = f"""WITH {REVIEW_CTES}
SELECT stopword, n_listed, count(word) AS n_removed, count(DISTINCT id) AS n_reviews
FROM (SELECT stopword, count(*) AS n_listed FROM stopwords WHERE stopword IS NOT NULL GROUP BY 1)
LEFT JOIN pieces ON word = stopword GROUP BY 1, 2"""


def suggest_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate stopwords: the common words that are least informative about the labels."""
    return audits.suggest_stopwords(load_tokenized_reviews(spark, data_dir))


SUGGEST_STOPWORDS_SQL = f"""WITH {REVIEW_CTES},
cells AS (
    SELECT word, count(*) AS n, n / sum(n) OVER (PARTITION BY word) AS own,
           sum(n) OVER (PARTITION BY category, sentiment) / sum(n) OVER () AS general
    FROM tokens WHERE category IS NOT NULL AND sentiment IN ('positive', 'negative')
    GROUP BY word, category, sentiment)
SELECT word, sum(n)::BIGINT AS freq, sum(own * ln(own / general)) AS divergence
FROM cells GROUP BY 1 HAVING 1000 * freq >= (SELECT sum(n) FROM cells)
ORDER BY round(divergence, 9), word LIMIT 20"""
