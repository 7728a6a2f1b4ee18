"""Test each catalog query against its DuckDB reference SQL."""

import re

import pytest

from stargauge.queries.catalog import discover_queries
from tests.support import NO_BROADCAST, assert_matches_sql, settings, write_tables

QUERIES = discover_queries()


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name].run(spark, data_dir), data_dir, QUERIES[name].sql)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, messy_dir, name):
    assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_ratings",
        "genre_audience_totals",
        "user_rating_profiles",
        "compound_words",
        "gender_rating_report",
        "merge_latest_ratings",
        "reconcile_delivery",
        "copycat_raters",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, sample_dir, name):
    with settings(spark, {**NO_BROADCAST, "spark.sql.ansi.enabled": "false"}):
        assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "run_rating_reports",
        "run_review_reports",
        "load_ratings",
        "reconcile_delivery",
        "rating_integrity_audit",
        "label_sentiment_totals",
        "word_frequencies",
        "movies_liked_together",
        "stream_movie_stats",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_tables(tmp_path, {}))


def test_path_unsafe_file_names_are_preserved(spark, tmp_path):
    file_names = ["", "_hidden", "a/../b c%20*", "é" * 300]
    lines = [(name, "a, 7, 4\rb, 7, 3\r\nc, 7, 2\n") for name in file_names]
    tables = {"rating_lines": lines, "user_lines": [("", "x\ra, F, 30, 1")]}
    assert_query_matches_sql(
        spark, "reconcile_delivery", write_tables(tmp_path, tables)
    )
