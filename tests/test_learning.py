"""Test the ML models on held-out data and on small synthetic datasets with known structure."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from stargauge.jobs import training
from stargauge.learning.holdout import HELD_OUT_FROM, split_by_time
from stargauge.learning.rating_model import RatingModel
from stargauge.learning.recommender import Recommender
from stargauge.learning.related_words import related_words
from stargauge.learning.review_models import SentimentModel
from stargauge.learning.segments import segment_raters
from stargauge.queries.sql_views import HISTORY_CTES, REVIEW_CTES
from stargauge.sources.warehouse import read_table, read_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    utc_datetime,
    collect_rows,
    run_sql,
)

AFTER_CUTOFF_PREDICATE = "coalesce(rated_on >= '2023-10-01', false)"
TOKENIZED_SCHEMA = (
    "id string, aspect string, category string, sentiment string, tokens array<string>"
)


def report(spark, output_dir):
    return collect_rows(spark.read.parquet(str(output_dir / "report")))


def texts(spark, token_lists):
    rows = [(str(i), None, None, None, tokens) for i, tokens in enumerate(token_lists)]
    return create_df(spark, rows, TOKENIZED_SCHEMA)


def test_split_by_time_trains_on_undated_ratings(spark):
    cutoff = HELD_OUT_FROM.timestamp()
    rows = [
        ("a", "1", 3.0, timestamp)
        for timestamp in (None, utc_datetime(cutoff - 1), utc_datetime(cutoff))
    ]
    train_df, test_df = split_by_time(
        create_df(spark, [*rows, ("a", "1", math.nan, None)], "ratings")
    )
    assert_rows_equal(train_df, rows[:2])
    assert_rows_equal(test_df, rows[2:])


def test_rating_model_outperforms_movie_mean_baseline(spark, sample_dir, tmp_path):
    ratings, movies = read_tables(spark, sample_dir, "ratings", "movies")
    results = training.train_rating_model(ratings, movies, str(tmp_path))
    sql = f"""WITH {HISTORY_CTES}, earlier AS (FROM votes WHERE NOT {AFTER_CUTOFF_PREDICATE})
    SELECT user_id, movie_id, avg(rating), coalesce(min(mean), (SELECT avg(rating) FROM earlier))
    FROM votes LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM earlier GROUP BY 1)
    USING (movie_id) WHERE {AFTER_CUTOFF_PREDICATE} GROUP BY 1, 2"""
    assert_rows_equal(results.drop("predicted"), collect_rows(run_sql(sample_dir, sql)))

    actual, predicted, baseline = np.array([row[2:] for row in collect_rows(results)]).T
    rmses = [
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, baseline)
    ]
    assert 0.5 <= predicted.min() and predicted.max() <= 5
    assert rmses[0] < 0.98 * rmses[1]
    assert report(spark, tmp_path) == [pytest.approx((len(actual), *rmses))]

    model = RatingModel.load(spark, str(tmp_path / "model"))
    cold_start_df = create_df(
        spark, [("nobody", "nothing")], "user_id string, movie_id string"
    )
    [(global_mean,)] = collect_rows(model.overall)
    assert_rows_equal(
        model.predict(cold_start_df), [("nobody", "nothing", global_mean, global_mean)]
    )


def test_no_predictions_without_training_ratings(spark, tmp_path):
    ratings = create_df(spark, [("a", "1", 4.0, HELD_OUT_FROM)], "ratings")
    assert training.train_rating_model(
        ratings, create_df(spark, [], "movies"), str(tmp_path)
    ).isEmpty()


def test_recommender_outperforms_popularity_baseline(spark, sample_dir, tmp_path):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    sql = f"WITH {HISTORY_CTES} SELECT user_id, movie_id, {AFTER_CUTOFF_PREDICATE} FROM votes"
    for user, movie, is_held_out in collect_rows(run_sql(sample_dir, sql)):
        (held_out if is_held_out else seen)[user].add(movie)
    rater_counts = Counter(movie for movies in seen.values() for movie in movies)
    popular_movies = sorted(
        rater_counts, key=lambda movie: (-rater_counts[movie], movie)
    )

    results = training.train_recommender(
        read_table(spark, sample_dir, "ratings"), str(tmp_path)
    )
    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(results)):
        recommendations[user].append(entry)
    assert recommendations.keys() == seen.keys()
    hits = Counter()
    for user, entries in recommendations.items():
        ranks, movies, scores = zip(*entries, strict=True)
        assert ranks == (1, 2, 3, 4, 5)
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(movies) & rater_counts.keys() - seen[user]) == 5
        hits["model"] += len(held_out[user] & set(movies))
        hits["baseline"] += len(
            held_out[user] & set([m for m in popular_movies if m not in seen[user]][:5])
        )
    assert hits["model"] > 1.3 * hits["baseline"]
    assert dict(report(spark, tmp_path)) == hits


def test_recommender_handles_fewer_than_k_unseen_movies(spark):
    rated = [
        *(("all", movie) for movie in "123"),
        ("most", "1"),
        ("most", "2"),
        ("one", "3"),
    ]
    seen = create_df(spark, rated, "user_id string, movie_id string")
    assert_rows_equal(
        Recommender.fit(seen).recommend(seen).drop("score"),
        [("most", 1, "3"), ("one", 1, "1"), ("one", 2, "2")],
    )


def test_neighbours_beyond_top_ten_rank_above_popularity_fallback(spark):
    series = [f"part{i:02d}" for i in range(15)]
    rated = [(f"fan{n}", movie) for n in range(5) for movie in series]
    rated += [("newcomer", movie) for movie in series[:-1]] + [
        (str(n), "hit") for n in range(50)
    ]
    seen = create_df(spark, rated, "user_id string, movie_id string")
    recommendations = (
        Recommender.fit(seen).recommend(seen, k=1).filter("user_id = 'newcomer'")
    )
    assert_rows_equal(recommendations.select("movie_id"), [("part14",)])


def test_weak_neighbours_rank_above_popularity_fallback(spark):
    rater_counts = {"sequel": 150, "spin-off": 10, "rarity": 3}
    rated = [
        (f"{neighbour}{n}", movie)
        for neighbour, n_raters in rater_counts.items()
        for n in range(n_raters)
        for movie in ("original", neighbour)
    ]
    rated += [("newcomer", "original"), *((str(n), "hit") for n in range(200))]
    seen = create_df(spark, rated, "user_id string, movie_id string")
    recommendations = (
        Recommender.fit(seen).recommend(seen, k=4).filter("user_id = 'newcomer'")
    )
    _, _, movies, scores = zip(*sorted(collect_rows(recommendations)), strict=True)
    assert movies == ("sequel", "spin-off", "rarity", "hit")
    assert list(scores) == sorted(scores, reverse=True)


def test_segments_converge_to_compact_clusters(spark, sample_dir, tmp_path):
    sql = f"""WITH {HISTORY_CTES} SELECT user_id, count(DISTINCT movie_id) AS n, list(genre)
    FROM scores JOIN movie_genres USING (movie_id) GROUP BY 1 HAVING n >= 5 ORDER BY 1"""
    users = collect_rows(run_sql(sample_dir, sql))
    genres = sorted({genre for *_, rated in users for genre in rated})
    profiles = np.array(
        [[rated.count(g) / len(rated) for g in genres] for *_, rated in users]
    )

    ratings, movies = read_tables(spark, sample_dir, "ratings", "movies")
    members = sorted(
        collect_rows(training.train_segments(ratings, movies, str(tmp_path)))
    )
    assert [row[:2] for row in members] == [row[:2] for row in users]
    segments = np.array([row[2] for row in members])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.8 * total_sum_of_squares
    for segment, n_users, genre, share in report(spark, tmp_path):
        assert n_users == np.sum(segments == segment)
        assert share == pytest.approx(centroids[segment, genres.index(genre)])


@pytest.mark.parametrize(("n_tastes", "n_users"), [(1, 1), (2, 3), (7, 21), (8, 160)])
def test_segments_recover_synthetic_clusters_with_many_genres(spark, n_tastes, n_users):
    movies = [
        (f"{taste}-{n}", None, f"G{taste}-{n}") for taste in range(8) for n in range(80)
    ]
    movies += [(f"unrated{n}", None, f"A{n % 600}") for n in range(1200)]
    users = [(str(user), user % n_tastes) for user in range(n_users)]
    ratings = [
        (user, f"{taste}-{n}", 3.0, None) for user, taste in users for n in range(80)
    ]
    tables = create_df(spark, ratings, "ratings"), create_df(spark, movies, "movies")
    segment_by_user = {
        user: segment
        for user, _, segment in collect_rows(segment_raters(*tables).members)
    }
    assert len({(taste, segment_by_user[user]) for user, taste in users}) == n_tastes
    assert len(set(segment_by_user.values())) == n_tastes


def test_sentiment_model_meets_balanced_accuracy_threshold(spark, sample_dir, tmp_path):
    reviews, stopwords = read_tables(spark, sample_dir, "reviews", "stopwords")
    results = training.train_sentiment_model(reviews, stopwords, str(tmp_path))
    sql = f"""WITH {REVIEW_CTES} SELECT id, aspect, category, sentiment FROM cleaned
    WHERE sentiment IS NULL OR (id[-1] IN ('1', '2') AND sentiment IN ('positive', 'negative'))"""
    assert_rows_equal(results.drop("predicted"), collect_rows(run_sql(sample_dir, sql)))
    pairs = [row[3:] for row in collect_rows(results)]
    accuracy = {
        sentiment: fmean(
            predicted == label for label, predicted in pairs if label == sentiment
        )
        for sentiment in ("positive", "negative")
    }
    assert fmean(accuracy.values()) >= 0.8
    assert {row[0]: row[2] for row in report(spark, tmp_path)} == pytest.approx(
        accuracy
    )

    model = SentimentModel.load(spark, str(tmp_path / "model"))
    most_negative_word = model.weights.orderBy("weight").first().word
    predictions = model.predict(
        texts(spark, [[most_negative_word], ["never-seen"], []])
    )
    assert_rows_equal(
        predictions.select("id", "predicted"), [("0", "negative"), ("1", "positive")]
    )


def test_sentiment_model_ignores_duplicate_reviews(spark):
    rows = [
        (f"{word}{i}", None, None, sentiment, [word, "room", str(i)])
        for word, sentiment in (("good", "positive"), ("bad", "negative"))
        for i in range(30)
    ]
    weights = collect_rows(
        SentimentModel.fit(create_df(spark, rows, TOKENIZED_SCHEMA)).weights
    )
    assert {word: weight > 0 for word, _, weight in weights} == {
        "good": True,
        "bad": False,
    }

    duplicates = [(f"copy{i}", *rows[-1][1:]) for i in range(500)]
    assert_rows_equal(
        SentimentModel.fit(
            create_df(spark, rows + duplicates, TOKENIZED_SCHEMA)
        ).weights,
        weights,
    )


def test_tagger_predicts_categories_of_held_out_reviews(spark, sample_dir, tmp_path):
    reviews, stopwords = read_tables(spark, sample_dir, "reviews", "stopwords")
    results = training.train_category_tagger(reviews, stopwords, str(tmp_path))
    sql = f"""WITH {REVIEW_CTES},
    learned AS (SELECT category FROM cleaned WHERE id[-1] NOT IN ('1', '2') AND category NOTNULL
                GROUP BY 1 HAVING count(DISTINCT id) >= 5)
    SELECT id, learned.category, coalesce(bool_or(cleaned.category = learned.category), false)
    FROM cleaned, learned WHERE id[-1] IN ('1', '2') GROUP BY 1, 2"""
    assert_rows_equal(results.drop("predicted"), collect_rows(run_sql(sample_dir, sql)))
    actual, predicted = np.array([row[2:] for row in collect_rows(results)]).T
    assert 2 * np.sum(actual & predicted) / (actual.sum() + predicted.sum()) >= 0.75
    n_true_positives = sum(
        n_reviews * recall for _, n_reviews, _, recall in report(spark, tmp_path)
    )
    assert n_true_positives == pytest.approx(np.sum(actual & predicted))


def test_related_words_finds_synonyms_and_unaccented_spellings(spark):
    # Synthetic sentences; the second is the first without diacritics.
    sentences = ["phòng sạch lắm", "phong sach lam", "giá rẻ quá", "giá mềm quá"]
    tokenized = texts(
        spark, [sentence.split() for sentence in sentences] * 3 + [[], ["alone"]]
    )
    nearest = {
        row[0]: (row[2], row[4]) for row in collect_rows(related_words(tokenized, k=1))
    }
    assert nearest["sạch"] == ("sach", True)
    assert nearest["rẻ"] == ("mềm", False)
