"""Test the physical plan properties that determine how queries perform at scale."""

import re
from itertools import groupby

import pytest

from stargauge.queries.catalog import discover_queries
from tests.support import NO_BROADCAST, settings, write_tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Provide a function that returns a query's physical plan with auto-broadcast disabled."""

    def explain(name):
        with settings(
            spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}
        ):
            QUERIES[name].run(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_genre_stats_prune_columns_and_aggregate_before_join(plan_of):
    plan = plan_of("genre_rating_stats")
    assert "ReadSchema: struct<movie_id:string,rating:double>" in plan
    assert "LessThan(rating,Infinity)" in plan
    assert plan.index("Join") < plan.index("partial_sum(rating")


def test_gender_means_prune_age_column(plan_of):
    assert "ReadSchema: struct<user_id:string,gender:string>" in plan_of(
        "movie_ratings_by_gender"
    )


def test_skewed_movie_key_is_salted_when_broadcast_is_disabled(plan_of):
    assert re.search(
        r"Join \[movie_id#\d+, _salt#\d+\]", plan_of("genre_audience_totals")
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_words",
        "top_words_by_category",
        "category_counts",
        "regroup_tokens",
        "top_phrases_by_category",
        "review_cleaning_funnel",
        "approx_frequent_words",
    ],
)
def test_text_is_tokenized_once_without_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_replace(") == 1
    assert not re.search("Join|Python", plan)


def test_skewed_review_id_is_isolated_before_tokenization(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, {"reviews": [("0", "la la", None, None, None)] * 10_000}
    )
    QUERIES["regroup_tokens"].run(spark, data_dir).explain()
    steps = re.findall(r"regexp_replace|xxhash64|Join", capsys.readouterr().out)
    assert [step for step, _ in groupby(steps)] == ["regexp_replace", "xxhash64"] * 2


@pytest.mark.parametrize("name", ["scan_ratings", "scrub_text"])
def test_plans_contain_no_control_characters(plan_of, name):
    assert plan_of(name).replace("\n", "").isprintable()


def test_each_line_is_split_once(plan_of):
    assert plan_of("scan_ratings").count("split(") == 1


@pytest.mark.parametrize("name", ["top_words_by_category", "top_movies_per_genre"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["word_frequencies", "weighted_movie_ranking"])
def test_global_ranking_avoids_single_partition_and_cross_join(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"Exchange hashpartitioning\(_group#\d+, _slice#\d+", plan)
    assert not re.search("NestedLoop|Cartesian", plan)
