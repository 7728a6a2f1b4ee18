import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stargauge.llm.blocks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    iter_blocks,
    limit_batch_size,
)
from stargauge.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, fold_case, split_words

TEXTS = st.lists(st.none() | st.text("aAé字\x00 \t\n ", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    texts += EDGE_CASE_TEXTS[:6]
    words = Words(pa.array(["skipped", *texts])[1:], fold_case=True)
    expected = [split_words(fold_case(text)) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.slices(words.starts, words.ends).to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)]
    assert len(set(Words(pa.array(variants)).hashes().tolist())) == 41


def test_iter_blocks_preserves_rows_and_order():
    texts = ["abcd", None, "", "x" * 50, "ef", "gh", "ijklmnop"]
    blocks = [
        block["text"].to_pylist()
        for block in iter_blocks(pa.record_batch({"text": texts}), 8)
    ]
    assert len(blocks) > 2
    assert [text for block in blocks for text in block] == texts


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    session = spark.newSession()
    limit_batch_size(session)
    texts_df = session.range(200, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    assert (
        texts_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
        < 1.1 * BATCH_BYTES
    )
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
