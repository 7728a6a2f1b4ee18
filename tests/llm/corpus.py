"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.tables import SCHEMAS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break spaces\x1care\x85letters \x00 here",
    "ÉCOLE école İ 字字 😀 <b> 100% a|b",
    "x" * 70_000,
    "again and " * 400,
]
# Names that collide with the operators' intermediate and output columns, plus one with a dot.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_document",
        "_salt",
        "size",
        "count",
        "first",
        "node",
        "spans",
        "start",
        "row",
    ),
    *(
        "host",
        "kept",
        "n_words",
        "leaks",
        "score",
        "shard",
        "label",
        "pool",
        "odd.name",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) rows."""
    full_rows = [
        (doc_id, text, "en", *(source or ["site"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return create_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )
