import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stargauge.llm import tokenizing
from stargauge.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from stargauge.llm.queries import sum_of_squares_packing
from stargauge.llm.tables import read_documents
from stargauge.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'sa1.,<é字😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(chunks_df):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(chunks_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sum(lengths) for lengths in sequences.values()]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("limit", [0, 500, 10**6])
def test_token_ids_are_independent_of_cache_size(tokenizer, monkeypatch, limit):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", limit)
    encoder = Encoder(read_vocabulary())
    for text in ["", *(random_text(seed, 100, vocabulary=400) for seed in range(12))]:
        expected = reference_token_ids(tokenizer, text)
        assert next(encoder.encode(pa.array([text]))).tolist() == expected
        assert len(encoder._ids) <= limit + len(expected)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Two  Words", None, "école <|endoftext|>"]
    expected = [
        reference_token_ids(Tokenizer.from_str(vocabulary), text) for text in texts
    ]
    assert [
        ids.tolist() for ids in Encoder(vocabulary).encode(pa.array(texts))
    ] == expected


def test_chunk_placement_minimizes_sum_of_squares():
    def placement_cost(gaps, bin_index, length):
        gap_counts = Counter(
            gap - length * (n == bin_index) for n, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    packer = SumOfSquaresPacker(20)
    gaps = []
    rng = random.Random(1)
    for length in (rng.randint(1, 20) for _ in range(500)):
        candidate_costs = [
            placement_cost(gaps, n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        bin_index, offset = packer.place(length)
        if candidate_costs:
            assert placement_cost(gaps, bin_index, length) == min(candidate_costs)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[bin_index] <= 20 - length
        gaps[bin_index] -= length


def test_query_packs_all_tokens_with_high_utilization(spark, sample_dir, tokenizer):
    texts = collect_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    chunks_df = sum_of_squares_packing(spark, sample_dir)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(tokenizer, texts, 1024)
    ]
    assert_rows_equal(chunks_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) <= 1024
    assert sum(lengths) > 0.99 * 1024 * len(lengths)


def test_packs_edge_case_rows_across_multiple_pools(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(random_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks_df = pack_documents(docs, capacity=64, pool_bytes=30_000)
    assert_rows_equal(
        chunks_df.drop("sequence_id", "offset"), reference_chunks(tokenizer, rows, 64)
    )
    assert max(sequence_lengths(chunks_df)) == 64


def test_assemble_sequences_preserves_chunk_order(spark, tokenizer):
    rows = [(1, "a"), (2, "b c d"), (3, "e f")]
    sequences = assemble_sequences(pack_documents(documents(spark, rows)))
    ((_, ids, doc_ids, offsets),) = collect_rows(sequences)
    chunks = [
        [*reference_token_ids(tokenizer, dict(rows)[doc_id]), 2] for doc_id in (2, 3, 1)
    ]
    assert (doc_ids, offsets) == ([2, 3, 1], [0, *accumulate(map(len, chunks[:-1]))])
    assert np.frombuffer(ids, "<u4").tolist() == sum(chunks, [])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack_documents(documents(spark, []))) == []
