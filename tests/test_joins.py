import pytest
from pyspark.sql import functions as F

from stargauge.operators.joins import (
    KeySkew,
    IterativeLookupJoin,
    filter_by_keys,
    keep_matching,
    lookup,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
)

N_FACTS = 30_000


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: half the rows are identical, and some keys are null or unmatched."""
    row_id = F.col("id")
    is_duplicate = row_id % 2 == 0
    return spark.range(N_FACTS, numPartitions=40).select(
        F.when(is_duplicate, 0).when(row_id % 101 > 0, row_id % 997).alias("key"),
        F.when(is_duplicate, 0).otherwise(row_id).alias("value"),
    )


@pytest.fixture
def dimension(spark):
    return spark.range(-5, 900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, facts, dimension, how):
    expected = collect_rows(facts.join(dimension, "key", how))
    with settings(spark, NO_BROADCAST):
        assert_rows_equal(lookup(facts, dimension, ["key"], how), expected)


def test_salting_spreads_duplicate_rows_across_partitions(spark, facts, dimension):
    fixed_partitions = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, {**NO_BROADCAST, **fixed_partitions}):
        partition_sizes_df = (
            lookup(facts, dimension, ["key"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(size for _, size in collect_rows(partition_sizes_df)) < N_FACTS / 6


def test_salting_supports_map_columns(spark, facts, dimension):
    facts_with_map_df = facts.withColumn("entry", F.create_map(F.lit("value"), "value"))
    with settings(spark, NO_BROADCAST):
        assert lookup(facts_with_map_df, dimension, ["key"], "left").count() == N_FACTS


def test_only_hot_keys_are_salted(facts):
    assert_rows_equal(KeySkew(facts, ["key"]).hot_keys.select("key"), [(0,)])
    assert KeySkew(facts.filter("value > 0"), ["key"]).hot_keys is None


def test_lookup_rejects_join_types_incompatible_with_salting(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup(facts, dimension, ["key"], "full")


def test_iterative_lookup_join_without_broadcast(spark, facts, dimension):
    with settings(spark, NO_BROADCAST), IterativeLookupJoin(
        facts, ["key"]
    ) as iterative_lookup:
        for iteration in range(2):
            values_df = dimension.withColumn("name", F.col("name") + iteration)
            assert_rows_equal(
                iterative_lookup.join(values_df),
                collect_rows(facts.join(values_df, "key")),
            )


def test_filter_by_keys_is_null_safe(spark):
    df = create_df(spark, [("a", None), ("a", ""), (None, None)], "x string, y string")
    keys_df = create_df(spark, [("a", None)] * 2, "x string, y string")
    assert_rows_equal(filter_by_keys(df, keys_df, ["x", "y"]), [("a", None)])
    assert_rows_equal(
        filter_by_keys(df, keys_df, ["x", "y"], "left_anti"), [("a", ""), (None, None)]
    )


def test_hot_key_detection_accounts_for_self_join_fanout(spark):
    df = spark.range(N_FACTS).select(F.greatest("id", F.lit(600)).alias("key"))
    assert KeySkew(df, ["key"], fraction=1.0).hot_keys is None
    assert_rows_equal(KeySkew(df, ["key"], fraction=1.0, power=2).hot_keys, [(600, 15)])


@pytest.mark.parametrize("options", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_keep_matching_is_exact_with_null_keys(spark, options):
    # The first two keys collide because Spark's hash functions skip nulls.
    keys = [("a", None), (None, "a"), (None, None), ("a", ""), ("b", "c")]
    df = create_df(
        spark, [(*key, n) for n, key in enumerate(keys)], "x string, y string, n int"
    )
    with settings(spark, options):
        matched_df = keep_matching(
            df, create_df(spark, keys[::2], "x string, y string")
        )
        assert_rows_equal(matched_df.select("n"), [(0,), (2,), (4,)])
