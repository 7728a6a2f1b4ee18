"""Stopword removal, token counting and regrouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.strings import in_list_sql
from stargauge.functions.text import split_words
from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import lookup
from stargauge.operators.relational import drop_blank_values
from stargauge.scratch import materialize

TOKEN_SEPARATOR = ","
MAX_INLINE_STOPWORDS = 20_000
MAX_COLLECTED_ROWS = 2_000
_MAX_INLINE_KEYS = 20_000
# Expected number of sampled rows for a group at the row limit; determines the sampling rate.
_SAMPLED_ROWS_AT_LIMIT = 20


def remove_stopwords(
    df: DataFrame,
    column: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_STOPWORDS,
) -> DataFrame:
    """Remove exact stopword matches from the array ``column``, preserving duplicate tokens.

    Up to ``max_inline`` distinct stopwords are inlined in the plan as a hash set, which avoids a
    shuffle. Longer lists use a join. For streams, use ``explode_without_stopwords``.
    """
    if is_stopword := _inline_stopword_predicate(stopwords, max_inline):
        return df.withColumn(
            column, F.expr(f"filter(`{column}`, piece -> NOT {is_stopword})")
        )
    return _mask_stopwords_by_join(df, column, stopwords).withColumn(
        column, F.array_compact(column)
    )


def mask_stopwords(
    df: DataFrame,
    column: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_STOPWORDS,
) -> DataFrame:
    """Like ``remove_stopwords``, but leave nulls so surrounding words do not become adjacent."""
    if is_stopword := _inline_stopword_predicate(stopwords, max_inline):
        masked = f"transform(`{column}`, piece -> if({is_stopword}, NULL, piece))"
        return df.withColumn(column, F.expr(masked))
    return _mask_stopwords_by_join(df, column, stopwords)


def explode_without_stopwords(
    df: DataFrame,
    column: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_STOPWORDS,
) -> DataFrame:
    """Explode the array ``column`` into one row per non-stopword ``word``, keeping other columns.

    Unlike arrays, single words can be joined in a stream, so the stopword list can be any length.
    """
    words = explode_words(df, column, *(name for name in df.columns if name != column))
    if is_stopword := _inline_stopword_predicate(stopwords, max_inline, "word"):
        return words.filter(f"NOT {is_stopword}")
    distinct_stopwords = materialize(
        stopwords.select(F.col("stopword").alias("word")).distinct(), "stopwords"
    )
    return words.join(distinct_stopwords, "word", "left_anti").select(words.columns)


def _inline_stopword_predicate(
    stopwords: DataFrame, max_inline: int, name: str = "piece"
) -> str | None:
    """Return SQL that tests if ``name`` is a stopword, or ``None`` if the list is too long."""
    non_blank = drop_blank_values(stopwords.select("stopword"), "stopword")
    # Most lists fit without deduplication, so try that first to avoid a shuffle.
    for candidates in (non_blank, non_blank.distinct()):
        if len(rows := candidates.take(max_inline + 1)) <= max_inline:
            return in_list_sql(name, (row.stopword for row in rows))
    return None


def _mask_stopwords_by_join(
    df: DataFrame, column: str, stopwords: DataFrame
) -> DataFrame:
    """Find the stopwords in each distinct text, join them back and replace them with nulls."""
    distinct_stopwords = stopwords.select("stopword").distinct()
    keyed = df.withColumn("_text", F.sha2(F.to_json(column), 256))
    tokens = explode_words(keyed, column, "_text", name="stopword").distinct()
    matches = (
        lookup(tokens, distinct_stopwords, ["stopword"], "left_semi")
        .groupBy("_text")
        .agg(F.collect_list("stopword").alias("_found"))
    )
    masked = F.transform(
        column,
        lambda token: F.when(F.array_contains("_found", token), None).otherwise(token),
    )
    return (
        lookup(keyed, matches, ["_text"], "left")
        .withColumn(column, masked)
        .select(*df.columns)
    )


def explode_words(
    df: DataFrame, words: Column | str, *keep_cols: Column | str, name: str = "word"
) -> DataFrame:
    """Return one row per non-null element of the array ``words``, along with ``keep_cols``.

    A plain ``explode`` would make the optimizer add a filter that tokenizes each text twice more.
    """
    return df.select(*keep_cols, F.explode_outer(words).alias(name)).filter(
        F.col(name).isNotNull()
    )


def term_frequency(tokenized: DataFrame, *by: str) -> DataFrame:
    """Count occurrences (``freq``) of each ``word`` in ``tokens`` per group, including duplicates."""
    return count_by(explode_words(tokenized, "tokens", *by), *by, "word", name="freq")


def regroup_tokens(
    tokenized: DataFrame,
    keys: Sequence[str],
    name: str,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Concatenate each key's sorted ``tokens``, including duplicates, into the column ``name``.

    Null keys are grouped together, and keys without tokens are omitted. Small groups are
    collected and sorted directly. Skewed keys, with more than about ``max_collected_rows`` rows,
    are first reduced by a distributed word count so that only their vocabulary is collected in
    a single task. Both paths produce the same text.
    """
    keyed = tokenized.select(F.struct(*keys).alias("key"), "tokens")
    skewed_keys = _find_skewed_keys(keyed, max_collected_rows)
    hashes = [str(row.hash) for row in skewed_keys.take(_MAX_INLINE_KEYS + 1)]
    if not hashes:
        return _collect_and_sort_tokens(keyed).select(
            "key.*", F.col("text").alias(name)
        )
    keyed = keyed.withColumn("hash", F.xxhash64("key"))
    if len(hashes) <= _MAX_INLINE_KEYS:
        # Unlike a join, a filter is pushed down and runs before tokenization.
        is_skewed = F.expr(f"hash IN ({', '.join(hashes)})")
    else:
        keyed = lookup(
            keyed, materialize(skewed_keys, "crowded-keys"), ["hash"], "left"
        )
        is_skewed = F.isnotnull("total")
    texts = _collect_and_sort_tokens(keyed.filter(~is_skewed)).unionByName(
        _count_and_expand_tokens(keyed.filter(is_skewed))
    )
    return texts.select("key.*", F.col("text").alias(name))


def _find_skewed_keys(keyed: DataFrame, max_collected_rows: int) -> DataFrame:
    """Find the ``hash`` of each skewed key by sampling. Missed keys are collected directly."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_collected_rows)
    hashes = keyed.select(F.xxhash64("key").alias("hash")).sample(fraction, seed=0)
    return count_by(hashes, "hash").filter(
        F.col("total") > max_collected_rows * fraction
    )


def _collect_and_sort_tokens(keyed: DataFrame) -> DataFrame:
    # Concatenated text takes less than half the shuffle space of an array of short strings.
    collected = keyed.groupBy("key").agg(
        F.collect_list(F.array_join("tokens", TOKEN_SEPARATOR)).alias("texts")
    )
    tokens = split_words(F.array_join("texts", TOKEN_SEPARATOR), TOKEN_SEPARATOR)
    return collected.filter(F.array_max("texts") != "").select(
        "key", F.array_join(F.sort_array(tokens), TOKEN_SEPARATOR).alias("text")
    )


def _count_and_expand_tokens(keyed: DataFrame) -> DataFrame:
    def repeat_word(entry: Column) -> Column:
        repeats = F.repeat(
            F.concat(F.lit(TOKEN_SEPARATOR), entry.word), entry.freq.cast("int") - 1
        )
        return F.concat(entry.word, repeats)

    vocabulary = F.sort_array(F.collect_list(F.struct("word", "freq")))
    return (
        term_frequency(keyed, "key")
        .groupBy("key")
        .agg(
            F.array_join(F.transform(vocabulary, repeat_word), TOKEN_SEPARATOR).alias(
                "text"
            )
        )
    )
