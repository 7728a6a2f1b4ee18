"""Test rating queries on boundary cases small enough to verify by hand."""

import math
from datetime import date

import pytest

from tests.support import assert_rows_equal, utc_datetime, collect_rows

SECONDS_PER_DAY = 86_400


def votes(user_id, movie_id, *ratings, day=None):
    return [
        (
            user_id,
            movie_id,
            rating,
            None if day is None else utc_datetime(day * SECONDS_PER_DAY),
        )
        for rating in ratings
    ]


def user(user_id, gender="M", age=30, occupation=None):
    return user_id, gender, age, occupation, None


def test_movie_ids_are_sorted_lexicographically(query):
    ids = [str(i * 37 % 101) for i in range(101)] + ["007", "é", "Z"]
    actual = query(
        "sort_by_key", ratings=[row for movie in ids for row in votes("a", movie, 3)]
    )
    actual_ids = [movie for (movie,) in collect_rows(actual.select("movie_id"))]
    assert actual_ids[:5] == ["0", "007", "1", "10", "100"]
    assert actual_ids == sorted(ids)


def test_quartiles_are_not_interpolated(query):
    ratings = (
        votes("a", "1", 1, 2, 3, 10, None)
        + votes("a", "2", 4)
        + votes("a", "3", *range(5))
    )
    assert_rows_equal(
        query("movie_rating_distribution", ratings=ratings),
        [("1", 4, 1.0, 2.0, 3.0, math.sqrt(50 / 3)), ("2", 1, 4.0, 4.0, 4.0, None)]
        + [("3", 5, 1.0, 2.0, 3.0, math.sqrt(2.5))],
    )


def test_rating_history_uses_utc_day_boundaries(query):
    ratings = [
        ("a", "1", 5, utc_datetime(SECONDS_PER_DAY)),
        ("a", "1", 2, utc_datetime(SECONDS_PER_DAY - 1)),
        ("a", "1", 2, utc_datetime(0)),
    ]
    assert_rows_equal(
        query("movie_rating_history", ratings=ratings + votes("a", "1", 1)),
        [("1", date(1970, 1, 1), 2, 2, 2.0), ("1", date(1970, 1, 2), 1, 3, 3.0)],
    )


def test_burst_lookback_window_is_exactly_28_days(query):
    ratings = votes("a", "seen", 1, 1, 1, day=2) + votes("a", "unseen", 1, 1, 1, day=1)
    for movie in ("seen", "unseen"):
        ratings += votes("a", movie, 2, 3, day=29) + votes("a", movie, *[5] * 5, day=30)
    ratings += votes("a", "four", *[5] * 4, day=30)
    expected = ("unseen", date(1970, 1, 31), 5, 5.0, 2, 2.5)
    assert_rows_equal(query("rating_bursts", ratings=ratings), [expected])


def test_missing_month_does_not_extend_moving_average_window(query):
    ratings = votes("a", "1", 1, 1, day=30) + votes("a", "1", 4, day=59)
    ratings += votes("a", "1", 5, day=90)
    assert_rows_equal(
        query("genre_monthly_trend", ratings=ratings, movies=[("1", None, "War")]),
        [("War", date(1970, 1, 1), 2, 1.0, 1.0), ("War", date(1970, 3, 1), 1, 4.0, 2.0)]
        + [("War", date(1970, 4, 1), 1, 5.0, 4.5)],
    )


def test_ranking_includes_unknown_movies_in_global_mean_and_breaks_ties_by_id(query):
    ratings = votes("a", "9", 5) + votes("a", "10", 5) + votes("a", "unlisted", 1, 1)
    movies = [(movie, "T", None) for movie in ("9", "10", "unrated")]
    assert_rows_equal(
        query("weighted_movie_ranking", ratings=ratings, movies=movies),
        [("10", "T", 1, 20 / 6, 1), ("9", "T", 1, 20 / 6, 2)],
    )


@pytest.mark.parametrize(
    ("name", "group"),
    [("top_movies_per_genre", ["War"]), ("top_movies_per_audience", ["M", "18-35"])],
)
def test_top_movies_require_five_ratings_and_truncate_ties(query, name, group):
    tied_ids = ["10", "5", "6", "7", "8", "9"]
    ratings = [row for movie in tied_ids for row in votes("a", movie, *[3] * 5)]
    ratings += votes("a", "1", *[5] * 4)
    movies = [(movie, "T", "War|War") for movie in ("1", *tied_ids)]
    assert_rows_equal(
        query(name, ratings=ratings, movies=movies, users=[user("a", age=35)]),
        [
            (*group, rank, movie, "T", 3.0, 5)
            for rank, movie in enumerate(tied_ids[:5], 1)
        ],
    )


def test_subtotals_count_distinct_raters(query):
    actual = query(
        "genre_audience_totals",
        ratings=votes("a", "1", 1, 2) + votes("b", "1", 6) + votes("c", "1", 9),
        movies=[("1", None, "War")],
        users=[user("a", age=18), user("b", age=19), user("c", gender="m")],
    )
    age_band_stats = [("0-18", 1.5, 2, 1), ("18-35", 6.0, 1, 1), ("all", 3.0, 3, 2)]
    assert_rows_equal(
        actual,
        [
            ("War", gender, *stats)
            for gender in ("M", "all")
            for stats in age_band_stats
        ],
    )


def test_gender_gap_requires_five_ratings_per_gender(query):
    ratings = votes("m", "1", 1, 2, 3, 4, 5) + votes("f", "1", *[4] * 5)
    ratings += votes("m", "2", *[4] * 5) + votes("f", "2", *[4] * 4)
    actual = query(
        "gender_gap_movies", ratings=ratings, users=[user("m"), user("f", "F")]
    )
    assert_rows_equal(actual, [("1", 5, 5, -1.0, math.sqrt(0.5))])


def test_lift_is_computed_before_min_count_filter(query):
    actual = query(
        "occupation_genre_ratings",
        ratings=votes("a", "1", *[3] * 5)
        + votes("a", "2", *[3] * 4)
        + votes("b", "2", 1, 1, 1),
        movies=[("1", None, "War"), ("2", None, "Noir")],
        users=[user("a", occupation="1"), user("b", occupation="2")],
    )
    assert_rows_equal(actual, [("1", "War", 5, 3.0, (5 / 9) / (5 / 12))])


def test_profile_baseline_includes_own_ratings_and_genre_ties_break_alphabetically(
    query,
):
    ratings = (
        votes("a", "1", 1)
        + votes("a", "2", 5)
        + votes("b", "1", 4, 4)
        + votes("c", "3", 2)
    )
    movies = [("1", None, "War"), ("2", None, "Noir")]
    assert_rows_equal(
        query("user_rating_profiles", ratings=ratings, movies=movies),
        [
            ("a", 2, 2, 3.0, 4.0, "Noir"),
            ("b", 2, 1, 4.0, 3.0, "War"),
            ("c", 1, 1, 2.0, 2.0, None),
        ],
    )


def test_debiasing_stops_after_exactly_ten_iterations(query):
    # Movie and user biases alternately absorb half of the other's residual: 1/2, 3/8, 11/32, etc.
    bias = 1 / 3 + 2 / 3 / 4**10
    ratings = votes("a", "1", *[4] * 5) + votes("b", "2", *[2] * 5)
    assert_rows_equal(
        query("debiased_movie_ratings", ratings=ratings),
        [("1", 5, 4.0, 3 + bias), ("2", 5, 2.0, 3 - bias)],
    )


def test_outlier_rater_counts_once_and_is_downweighted_each_iteration(query):
    consensus = 3.0
    for _ in range(9):
        majority_weight, outlier_weight = (
            1 / (0.25 + (rating - consensus) ** 2) for rating in (4, 1)
        )
        consensus = (8 * majority_weight + outlier_weight) / (
            2 * majority_weight + outlier_weight
        )
    ratings = votes("a", "1", 4) + votes("b", "1", 3, 5) + votes("c", "1", 1, 1, 1)
    assert consensus == pytest.approx(3.9586, abs=1e-4)
    assert_rows_equal(
        query("reputation_weighted_ratings", ratings=ratings), [("1", 3, consensus)]
    )


def test_liked_itemsets_require_min_rating_four_and_min_support_five(query):
    ratings = [
        row
        for user_id in "abcde"
        for movie in "123"
        for row in votes(user_id, movie, 3, 5)
    ]
    ratings += [row for user_id in "abcdf" for row in votes(user_id, "4", 4)] + votes(
        "e", "4", 3.99
    )
    pairs = [(a, b, None, 5, 6 / 5) for a, b in ("12", "13", "23")]
    assert_rows_equal(
        query("movies_liked_together", ratings=ratings), [*pairs, (*"123", 5, 36 / 25)]
    )


def test_rating_can_fail_multiple_integrity_checks(query):
    ratings = votes("a", "7", 0.5, 5, 5.5, day=1) + votes("a", "007", None, None)
    ratings += votes("b", "7", math.inf, day=1)
    tables = {
        "ratings": ratings,
        "movies": [("7", None, None)] * 2,
        "users": [user("a")],
    }
    counts = {
        "all": 6,
        "no_rating": 3,
        "out_of_range": 1,
        "no_time": 2,
        "unknown_user": 1,
    }
    counts |= {"unknown_movie": 2, "repeated_row": 1, "repeated_pair": 3}
    assert_rows_equal(query("rating_integrity_audit", **tables), counts.items())


def test_unknown_ids_are_matched_ignoring_whitespace_and_leading_zeros(query):
    ratings = votes("a", "007", 1, 2) + votes("a", "70", 1) + votes(" a", "7", 1)
    assert_rows_equal(
        query(
            "unlisted_id_audit",
            ratings=ratings,
            movies=[("7", None, None)],
            users=[user("a")],
        ),
        [("movie", "007", 2, "7"), ("movie", "70", 1, None), ("user", " a", 1, "a")],
    )


def test_agreement_requires_ten_movies_with_five_other_raters(query):
    ratings = []
    for movie, rating in enumerate([1, 5] * 5):
        ratings += votes("contrary", str(movie), 6 - rating)
        other_raters = [f"{movie}-{n}" for n in range(4)] + ["nine" if movie else "one"]
        ratings += [
            row for rater in other_raters for row in votes(rater, str(movie), rating)
        ]
    ratings += [
        row for rater in ("contrary", "nine", *"abc") for row in votes(rater, "thin", 3)
    ]
    assert_rows_equal(
        query("rater_agreement", ratings=ratings), [("contrary", 10, -1.0, 4.0)]
    )


def test_retention_counts_calendar_months(query):
    ratings = (
        votes("a", "1", 3, day=30)
        + votes("a", "1", 3, 3, day=31)
        + votes("b", "1", 3, day=0)
    )
    ratings += votes("b", "1", 3) + votes("c", "1", 3, day=31)
    january = date(1970, 1, 1)
    february = date(1970, 2, 1)
    assert_rows_equal(
        query("rater_retention", ratings=ratings),
        [(january, 0, 2, 1.0), (january, 1, 1, 0.5), (february, 0, 1, 1.0)],
    )
