"""Test backfilling recommendations from weak neighbour lists, which can be very long."""

import random
from collections import Counter

from stargauge.learning.recommender import Recommender
from tests.support import assert_rows_equal, create_df, stages_run

SEEN_SCHEMA = "user_id string, movie_id string"
NEIGHBOURS_SCHEMA = "movie_id string, other_id string, score double"


def build_recommender(spark, movies, strong, weak):
    popularity_df = create_df(
        spark, enumerate(movies, 1), "place long, movie_id string"
    )
    return Recommender(
        create_df(spark, strong, NEIGHBOURS_SCHEMA),
        create_df(spark, weak, NEIGHBOURS_SCHEMA),
        popularity_df,
    )


def test_popular_movie_neighbours_do_not_fan_out_per_rater(spark):
    neighbours = [f"m{n}" for n in range(2000)]
    users = [f"u{n}" for n in range(300)]
    weak = [("hit", neighbour, 1 / n) for n, neighbour in enumerate(neighbours, 1)]
    model = build_recommender(spark, ["hit", *reversed(neighbours)], [], weak)
    with stages_run(spark) as stages:
        actual = model.recommend(
            create_df(spark, [(user, "hit") for user in users], SEEN_SCHEMA)
        )
        assert_rows_equal(
            actual.drop("score"),
            [(u, n + 1, neighbours[n]) for u in users for n in range(5)],
        )
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < len(users) * len(neighbours) / 10
    )


def test_weak_neighbour_scores_are_summed_exactly_regardless_of_rank(spark):
    rng = random.Random(3)
    movies = [f"m{n:02d}" for n in range(60)]
    strong = [(a, b, 1.0) for a in movies[:10] for b in rng.sample(movies, 2)]
    weak = [
        (a, b, rng.randint(8, 24) / 64) for a in movies for b in rng.sample(movies, 40)
    ]
    weak += [(movie, "steady", 17 / 64) for movie in movies]
    seen_by_user = {f"u{n}": rng.sample(movies, rng.randint(1, 9)) for n in range(80)}

    expected = []
    for user, seen in seen_by_user.items():
        strong_candidates, weak_scores = {
            b for a, b, _ in strong if a in seen and b not in seen
        }, Counter()
        for a, b, score in weak:
            if a in seen and b not in seen and b not in strong_candidates:
                weak_scores[b] += score
        ranked = sorted((-total, movie) for movie, total in weak_scores.items())
        expected += [
            (user, n, m)
            for n, (_, m) in enumerate(ranked, len(strong_candidates) + 1)
            if n <= 5
        ]
    assert any(movie == "steady" for *_, movie in expected)

    seen_df = create_df(
        spark,
        [(user, movie) for user, seen in seen_by_user.items() for movie in seen],
        SEEN_SCHEMA,
    )
    actual = build_recommender(spark, [*movies, "steady"], strong, weak).recommend(
        seen_df
    )
    assert_rows_equal(actual.filter("score < 1").drop("score"), expected)
