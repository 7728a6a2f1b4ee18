"""Tests comparing approximate queries with exact results."""

import math
import shutil
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from stargauge.operators.sampling import sample_parquet_rows
from stargauge.plans.ratings.genres import estimate_genre_reach, rater_sketches
from stargauge.plans.reviews.words import estimate_frequent_words
from stargauge.queries import genres, review_words
from stargauge.queries.sql_views import HISTORY_CTES, REVIEW_CTES
from tests.support import (
    assert_rows_equal,
    create_df,
    utc_datetime,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)


def test_approx_reach_is_close_to_exact_distinct_count(spark, messy_dir):
    sql = f"""WITH {HISTORY_CTES}
    SELECT genre, coalesce(year(rated_on)::VARCHAR, 'all'), count(DISTINCT user_id)
    FROM dated JOIN movie_genres USING (movie_id) GROUP BY genre, ROLLUP (year(rated_on))"""
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(messy_dir, sql))}
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(genres.approx_genre_reach(spark, messy_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())


def test_merges_sketches_of_overlapping_batches(spark):
    def build_sketches(start_user_id, end_user_id):
        ratings_df = spark.range(start_user_id, end_user_id).select(
            F.col("id").cast("string").alias("user_id"),
            F.lit("1").alias("movie_id"),
            F.lit(3.0).alias("rating"),
            F.lit(utc_datetime(0)).alias("rated_at"),
        )
        return rater_sketches(
            ratings_df, create_df(spark, [("1", "One", "War")], "movies")
        )

    reach = collect_rows(
        estimate_genre_reach(
            build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
        )
    )
    assert sorted(period for _, period, _ in reach) == ["1970", "all"]
    assert all(abs(n - 300_000) < 0.02 * 300_000 for *_, n in reach)


def test_approx_percentiles_are_within_rank_error(spark, sample_dir):
    sql = f"""WITH {HISTORY_CTES} SELECT genre, list(avg_rating ORDER BY avg_rating)
    FROM means JOIN movie_genres USING (movie_id) WHERE n_ratings >= 5 GROUP BY 1"""
    exact = dict(collect_rows(run_sql(sample_dir, sql)))
    estimates = collect_rows(genres.approx_genre_percentiles(spark, sample_dir))
    assert sorted(row[:2] for row in estimates) == [
        (g, p) for g in sorted(exact) for p in (50, 90, 99)
    ]
    for genre, percentile, n, mean in estimates:
        ranks = range(
            bisect_left(exact[genre], mean) + 1, bisect_right(exact[genre], mean) + 1
        )
        assert n == len(exact[genre])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.01 * n + 1


def test_sample_is_unbiased_and_independent_of_input_splits(spark, sample_dir):
    sql = f"""WITH {HISTORY_CTES} SELECT genre, count(*), avg(rating), stddev_samp(rating)
    FROM votes JOIN movie_genres USING (movie_id) GROUP BY 1 HAVING count(*) >= 500"""
    sample = collect_rows(genres.sampled_genre_ratings(spark, sample_dir))
    stats_by_genre = {genre: stats for genre, *stats in sample}
    for genre, n, mean, stddev in collect_rows(run_sql(sample_dir, sql)):
        n_sampled, sampled_mean = stats_by_genre[genre]
        assert abs(n_sampled - n / 10) <= 1.5 * math.sqrt(n)
        assert abs(sampled_mean - mean) <= 5 * stddev / math.sqrt(n_sampled)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert_rows_equal(genres.sampled_genre_ratings(spark, sample_dir), sample)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    tables = {
        "ratings": [("a", "1", 4.0, None)] * 10_000,
        "movies": [("1", "One", "War")],
    }
    sample_stats_df = genres.sampled_genre_ratings(
        spark, write_tables(tmp_path, tables)
    )
    [(_, n_sampled, _)] = collect_rows(sample_stats_df)
    assert 850 < n_sampled < 1150


def test_table_partitions_are_sampled_independently(spark, tmp_path):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id % 60 AS place", "id div 60 AS day"
    )
    df.write.partitionBy("day").parquet(str(tmp_path / "table"))
    shutil.copytree(tmp_path / "table", tmp_path / "moved")
    sample_df, relocated_sample_df = (
        sample_parquet_rows(spark.read.parquet(str(tmp_path / name)), 0.1, seed=0)
        for name in ("table", "moved")
    )
    assert sample_df.select("place").distinct().count() >= 58
    assert abs(sample_df.count() - 600) <= 1.5 * math.sqrt(6000)
    assert_rows_equal(relocated_sample_df, collect_rows(sample_df))


def test_frequent_words_respect_both_thresholds(spark, messy_dir):
    sql = f"""WITH {REVIEW_CTES}
    SELECT category, word, count(*), (sum(count(*)) OVER (PARTITION BY category))::BIGINT
    FROM tokens WHERE category IS NOT NULL GROUP BY 1, 2"""
    rows = collect_rows(review_words.approx_frequent_words(spark, messy_dir))
    estimates = {row[:2]: row[2:] for row in rows}
    for category, word, freq, n_tokens in collect_rows(run_sql(messy_dir, sql)):
        if estimate := estimates.pop((category, word), None):
            assert freq >= 0.004 * n_tokens
            assert abs(estimate[0] - freq) <= 0.001 * n_tokens
            assert estimate[1] == n_tokens
        else:
            assert freq < 0.005 * n_tokens
    assert not estimates


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    word = F.when(bucket < 5, "in").when(bucket < 8, "out").otherwise(F.hex("id"))
    tokens_df = spark.range(500_000).select(
        F.lit("C").alias("category"), F.array(word).alias("tokens")
    )
    [(_, frequent_word, freq, n_tokens)] = collect_rows(
        estimate_frequent_words(tokens_df)
    )
    assert (frequent_word, n_tokens) == ("in", 500_000)
    assert abs(freq - 2500) <= 500
