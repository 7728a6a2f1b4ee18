import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.llm.queries import hilbert_shards
from stargauge.llm.sharding import (
    file_ranges,
    hilbert_index,
    quantise,
    shard_by_hilbert_curve,
    write_shards,
)
from stargauge.llm.tables import read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_contiguous_shards(sharded_df, n_shards):
    assignments = sorted(
        collect_rows(sharded_df.select("shard", "slot", "curve_index"))
    )
    sizes = [Counter(row[0] for row in assignments)[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in assignments] == [
        (s, n) for s in range(n_shards) for n in range(sizes[s])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_quantise_buckets_values_by_rank(spark):
    values = [None, 1.0, 2.0, 3.0, 3.0, 3.0, 3.0, 1e9, float("inf")]
    df = create_df(spark, [(value,) for value in values], "value double")
    quantised_df = df.select("value", quantise(df, F.col("value"), bits=2))
    assert_rows_equal(
        quantised_df, zip(values, [0, 0, 0, 2, 2, 2, 2, 3, 3], strict=True)
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    texts = collect_rows(
        read_documents(spark, sample_dir).select("doc_id", F.encode("text", "utf-8"))
    )
    sharded_df = hilbert_shards(spark, sample_dir)
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [(n, len(text) + 1, zlib.crc32(text), "rows", None) for n, text in texts],
    )
    assert_balanced_contiguous_shards(sharded_df, 8)


@pytest.mark.parametrize("n_rows", [0, 3, 61])
def test_assigns_a_slot_to_every_edge_case_row(spark, n_rows):
    rows = [
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "same", "hot")] * 53,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[:n_rows]))
    with settings(spark, NO_PARTITION_COALESCING):
        sharded_df = shard_by_hilbert_curve(docs_df, ["source", F.length("text")], 8)
    assert_rows_equal(sharded_df.select("doc_id", "text", "source"), rows[:n_rows])
    assert_balanced_contiguous_shards(sharded_df, 8)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, f"text {n}", rng.expovariate(1), rng.randrange(1000)) for n in range(4096)
    ]
    df = create_df(spark, rows, "doc_id long, text string, x double, y int")
    write_shards(shard_by_hilbert_curve(df, ["x", "y"], 8), str(tmp_path / "out"), 64)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(output_df.select(df.columns), rows)
    file_stats_df = file_ranges(output_df, ["x", "y"])
    assert file_stats_df.count() == 64
    assert file_stats_df.filter("1 BETWEEN x.min AND x.max").count() <= 16
    assert file_stats_df.filter("300 BETWEEN y.min AND y.max").count() <= 16
