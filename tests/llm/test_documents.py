import pytest
from pyspark.sql import functions as F

from stargauge.llm import documents as document_tools
from stargauge.llm.documents import join_findings, materialize_with_size_check
from stargauge.operators.sizing import estimate_size_bytes
from tests.llm.corpus import documents
from tests.support import NO_BROADCAST, assert_rows_equal, create_df, settings


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 2000)", "array_repeat(named_struct('start', 1, 'end', 2), 60)"],
)
def test_large_findings_are_not_broadcast_despite_small_disk_size(
    spark, monkeypatch, value
):
    monkeypatch.setattr(document_tools, "BROADCAST_BYTES", 100_000)
    findings = spark.range(1000, numPartitions=1).select(
        "id", F.expr(value).alias("value")
    )
    materialized_df, can_broadcast = materialize_with_size_check(findings, "findings")
    assert estimate_size_bytes(materialized_df) < 100_000 and not can_broadcast
    assert materialize_with_size_check(findings.filter("id < 40"), "findings")[1]
    assert materialize_with_size_check(findings.filter(F.lit(False)), "findings")[1]


@pytest.mark.parametrize("limit", [0, 1000])
def test_joins_findings_with_broadcast_or_shuffle_join(spark, monkeypatch, limit):
    monkeypatch.setattr(document_tools, "BROADCAST_BYTES", limit)
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (None, None)])
    with settings(spark, NO_BROADCAST):
        joined_df = join_findings(
            docs, F.col("doc_id"), create_df(spark, [(1, "x")], "key long, lang string")
        )
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().sparkPlan().toString()
        ) == bool(limit)
        assert_rows_equal(
            joined_df[["doc_id", "lang"]], [(1, "x"), (1, "x"), (2, None), (None, None)]
        )
