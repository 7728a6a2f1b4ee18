"""Row-level tokenisation, bigram extraction and normalisation of review text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.strings import trim_blanks

# Characters treated as word delimiters, like a space. Digits, "&", "%", apostrophes, tabs and
# no-break spaces are not delimiters and stay inside words.
PUNCTUATION_PATTERN = r'[",.!?:;()\[\]+\-*/\n\r]'

# Maps accented Latin letters, including Vietnamese, to their base letters. The stroke of
# "đ" is not a Unicode combining mark, but people who type without accents omit it too.
_BASE_LETTERS = {"đ": "d"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def replace_punctuation(text: Column | str) -> Column:
    """Replace punctuation and line breaks with spaces, and trim the result."""
    return trim_blanks(F.regexp_replace(text, PUNCTUATION_PATTERN, " "))


def split_words(text: Column | str, separator: str = " ") -> Column:
    """Split text into non-empty tokens, preserving order and duplicates."""
    return F.array_remove(F.split(text, separator), "")


def tokenize_text(text: Column | str) -> Column:
    """Split raw text into lower-case tokens, preserving accents and Unicode forms."""
    return split_words(F.lower(replace_punctuation(text)))


def bigrams(words: Column) -> Column:
    """Return adjacent word pairs as an array of ``(first, second)`` structs."""
    n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, n_pairs).alias("first"),
        F.slice(words, 2, n_pairs).alias("second"),
    )


def strip_accents(word: Column | str) -> Column:
    """Strip accents from a lower-case word in either composed or decomposed form."""
    translated = F.translate(
        word, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Normalise text to ``NFC`` or ``NFD`` with a pandas UDF, as Spark has no built-in for it."""

    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return F.pandas_udf(normalize, "string")(text)


def fold_diacritics(text: Column | str) -> Column:
    """Decompose lower-case text in any script, strip U+0300 to U+036F, and map đ to d."""
    stripped = F.regexp_replace(normalize_unicode(text, "NFD"), r"[\u0300-\u036f]", "")
    return F.replace(stripped, F.lit("đ"), F.lit("d"))
