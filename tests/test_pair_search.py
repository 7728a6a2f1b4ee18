"""Test co-occurrence and set similarity search against brute-force Python references."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.operators import sieves
from stargauge.operators import similar_sets as set_search
from stargauge.operators.cooccurrence import TilingConfig, cooccurrences
from stargauge.operators.similar_sets import find_similar_sets
from stargauge.plans.ratings.neighbours import build_pair_candidates, similar_movies
from stargauge.scratch import materialize
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
    stages_run,
)

ENTRIES_SCHEMA = "basket int, item string, weight double"


def random_baskets(rng, n_items, n_oversized):
    items = ["", "\uffee", "\U0001f600", *map(str, range(n_items))]
    baskets = [{"0", *rng.sample(items[:30], rng.randint(1, 6))} for _ in range(150)]
    baskets += [set(rng.sample(items, len(items) - 3)) for _ in range(n_oversized)]
    return [
        {item: rng.randint(-1, 10) / 2 for item in sorted(basket)} for basket in baskets
    ]


def reference_pairs(baskets, min_common):
    products = defaultdict(list)
    for basket in baskets:
        for a, b in combinations(basket, 2):
            products[a, b].append(basket[a] * basket[b])
    return [
        (*pair, len(p), sum(p)) for pair, p in products.items() if len(p) >= min_common
    ]


def create_entries_df(spark, baskets):
    rows = [
        (basket_id, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    return create_df(spark, rows, ENTRIES_SCHEMA)


def normalize_pair_order(pairs):
    item_cols = ("item_a", "item_b")
    return pairs.select(F.least(*item_cols), F.greatest(*item_cols), "n_common", "dot")


@pytest.mark.parametrize(
    ("n_giants", "min_common", "tiling"),
    [
        pytest.param(0, 1, TilingConfig(), id="ordinary"),
        pytest.param(
            0,
            4,
            TilingConfig(pairs_per_tile=100, items_per_array=3),
            id="split every way",
        ),
        pytest.param(2, 4, TilingConfig(pairs_per_tile=500), id="giants set aside"),
        pytest.param(
            6,
            4,
            TilingConfig(pairs_per_tile=3000, items_per_array=50),
            id="many giants",
        ),
    ],
)
def test_cooccurrences_are_exact_for_any_tiling(spark, n_giants, min_common, tiling):
    baskets = random_baskets(random.Random(6), 120, n_giants)
    actual = cooccurrences(create_entries_df(spark, baskets), min_common, tiling=tiling)
    assert_rows_equal(
        normalize_pair_order(actual), reference_pairs(baskets, min_common)
    )


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(items_per_array=3)],
    ids=["whole", "in parts"],
)
def test_entries_are_shuffled_by_basket_only_once(spark, monkeypatch, tiling):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, label)

    monkeypatch.setattr("stargauge.operators.cooccurrence.materialize", materialize_spy)
    cooccurrences(
        create_entries_df(spark, random_baskets(random.Random(6), 120, 0)),
        1,
        tiling=tiling,
    )
    plan_above_joins = plans["pairs"].partition("Join")[0]
    assert plan_above_joins.count("Exchange hashpartitioning(basket") == 1


@pytest.mark.parametrize(
    "tiling", [TilingConfig(40), TilingConfig(40, 3)], ids=["whole", "in parts"]
)
def test_baskets_stay_grouped_across_arrow_batches_including_null_key(spark, tiling):
    baskets = [
        {"0": 2.0, "1": 3.0, "2": 0.0},
        *random_baskets(random.Random(6), 120, 0),
    ]
    entries = create_entries_df(spark, baskets).withColumn(
        "basket", F.nullif("basket", F.lit(0))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_rows_equal(
            normalize_pair_order(cooccurrences(entries, 1, tiling=tiling)),
            reference_pairs(baskets, 1),
        )


def test_pairs_list_less_frequent_item_first_and_include_item_aggregates(spark):
    baskets = [{"a": 1.0, "b": 2.0}, {"a": 3.0, "b": 4.0, "c": 1.0}, {"a": 5.0}]
    actual = cooccurrences(
        create_entries_df(spark, baskets), 2, [F.sum("weight").alias("total")]
    )
    item_cols = (
        f"{name}_{side}" for side in "ab" for name in ("item", "n_baskets", "total")
    )
    assert_rows_equal(
        actual.select(*item_cols, "dot"), [("b", 2, 6.0, "a", 3, 9.0, 14.0)]
    )


@pytest.mark.parametrize("n_giants", [1, 6])
def test_oversized_baskets_are_not_expanded_into_all_pairs(spark, n_giants):
    items = [f"{i:06d}" for i in range(30_000 * (n_giants + 1))]
    pair_baskets = [
        dict.fromkeys(items[start : start + 2], 1.0)
        for start in range(0, len(items), 2)
    ]
    oversized_baskets = [
        {i: 2.0 for pair in pair_baskets[n::n_giants] for i in pair}
        for n in range(n_giants)
    ]
    actual = cooccurrences(
        create_entries_df(spark, oversized_baskets + pair_baskets), min_common=2
    )
    assert_rows_equal(
        normalize_pair_order(actual), [(*pair, 2, 5.0) for pair in pair_baskets]
    )


@pytest.mark.parametrize(
    ("n_giants", "tiling", "is_tight"),
    [
        (0, TilingConfig(), True),
        (0, TilingConfig(400, 3), False),
        (2, TilingConfig(500), False),
    ],
    ids=["ordinary", "split every way", "giants set aside"],
)
def test_min_jaccard_filter_has_no_false_negatives(spark, n_giants, tiling, is_tight):
    baskets = random_baskets(random.Random(6), 120, n_giants)
    n_baskets = Counter(item for basket in baskets for item in basket)
    pairs = reference_pairs(baskets, 3)
    similar_pairs = {
        p for p in pairs if p[2] / (n_baskets[p[0]] + n_baskets[p[1]] - p[2]) >= 0.125
    }
    pair_filter = sieves.min_jaccard_filter(0.125)
    actual = set(
        collect_rows(
            normalize_pair_order(
                cooccurrences(
                    create_entries_df(spark, baskets), 3, (), pair_filter, tiling
                )
            )
        )
    )
    assert similar_pairs <= actual < set(pairs)
    assert actual == similar_pairs or not is_tight


def test_top_k_cosine_filter_keeps_nearest_neighbours_of_both_items(spark):
    baskets = random_baskets(random.Random(6), 120, 0)
    pairs = reference_pairs(baskets, 1)
    pair_filter = sieves.top_k_cosine_filter(2, "one", tolerance=0)
    actual = cooccurrences(
        create_entries_df(spark, baskets), 1, [F.lit(1.0).alias("one")], pair_filter
    )
    actual = set(collect_rows(normalize_pair_order(actual)))
    for item in {item for basket in baskets for item in basket}:
        item_pairs = [pair for pair in pairs if item in pair[:2]]
        assert {
            pair
            for pair in item_pairs
            if pair[3] >= sorted(p[3] for p in item_pairs)[-2]
        } <= actual
    assert len(actual) < len(pairs)


def test_top_k_cosine_filter_tolerates_approximate_norms():
    pairs = {
        "a": np.array([0, 0, 1]),
        "b": np.array([1, 2, 2]),
        "dot": np.array([1.0, 0.99, 5]),
    }
    approx_norms = np.array([1, 1.03, 0.97])
    keep = sieves.top_k_cosine_filter(1, "length", tolerance=0, length_error=0.03).keep
    assert keep(
        **pairs, figure_a=approx_norms[pairs["a"]], figure_b=approx_norms[pairs["b"]]
    )[0]


def test_similar_movies_shuffles_only_a_few_bytes_per_pair(spark, monkeypatch):
    rng, n_users, n_rated = random.Random(2), 300, 100
    rows = [
        (str(user), str(movie), rng.randint(1, 10) / 2, None)
        for user in range(n_users)
        for movie in rng.sample(range(3000), n_rated)
    ]
    tiled_cooccurrences = partial(
        cooccurrences, tiling=TilingConfig(pairs_per_tile=12_000)
    )
    monkeypatch.setattr(
        "stargauge.plans.ratings.neighbours.cooccurrences", tiled_cooccurrences
    )
    with stages_run(spark) as stages:
        assert collect_rows(similar_movies(create_df(spark, rows, "ratings")))
    n_pairs = n_users * n_rated * (n_rated - 1) / 2
    assert 0 < max(stage.shuffleWriteBytes() for stage in stages) < 4 * n_pairs


def test_triple_candidates_are_bounded_by_each_users_likes(spark):
    partners = [f"hit{n}" for n in range(200)]
    pairs = [(n, "rare", partner) for n, partner in enumerate(partners)] + [
        (-1, "odd", "hit0")
    ]
    likes = [
        (str(n), movie)
        for n, partner in enumerate(partners)
        for movie in ("rare", partner)
    ]
    likes += [("busy", movie) for movie in ("odd", *partners)]
    candidates_from_likes, candidates_from_pairs = build_pair_candidates(
        create_df(spark, likes, "user_id string, movie_id string"),
        create_df(spark, pairs, "item long, rare_id string, partner_id string"),
    )
    assert (candidates_from_likes.count(), candidates_from_pairs.count()) == (200, 1)


def test_identical_sets_are_deduplicated_before_comparison(spark, monkeypatch):
    candidate_counts = []
    count_common = set_search._count_common

    def count_common_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return count_common(candidates, *args)

    monkeypatch.setattr(set_search, "_count_common", count_common_spy)
    monkeypatch.setattr(set_search, "_OWNERS_PER_BLOCK", 7)
    sizes = [12] * 30 + [16] * 20
    rows = [
        (owner, element) for owner, size in enumerate(sizes) for element in range(size)
    ]
    assert_rows_equal(
        find_similar_sets(create_df(spark, rows, "owner int, element int"), 10, 0.5),
        [(a, b, sizes[a], sizes[a] / sizes[b]) for a, b in combinations(range(50), 2)],
    )
    assert candidate_counts == [1]


def test_find_similar_sets_at_threshold_with_disjoint_rarest_elements(spark):
    rows, expected = [], []
    for pair_id, (n_common, n_unique_a) in enumerate(product(range(1, 90), (0, 1, 30))):
        n_unique_a = min(n_unique_a, n_common // 2)
        for side, n_unique in enumerate((n_unique_a, n_common - n_unique_a)):
            unique_elements = (f"{side}-{i}" for i in range(n_unique))
            rows += [
                (2 * pair_id + side, f"{pair_id}/{element}")
                for element in (*range(n_common), *unique_elements)
            ]
        expected.append((2 * pair_id, 2 * pair_id + 1, n_common, 0.5))
    assert_rows_equal(
        find_similar_sets(create_df(spark, rows, "owner int, element string"), 1, 0.5),
        expected,
    )


@pytest.mark.parametrize(
    ("min_overlap", "elements_per_array"), [("0.5", 1000), ("0.1", 7)]
)
def test_find_similar_sets_matches_brute_force(spark, min_overlap, elements_per_array):
    rng, sets = random.Random(7), []
    for _ in range(40):
        original = rng.sample(range(1, 150), rng.randint(1, 50))
        for _ in range(4):
            subset = rng.sample(
                original, rng.randint(len(original) // 2, len(original))
            )
            sets.append({0, *subset, *rng.sample(range(150), rng.randint(0, 4))})
    sets += [sets[0]] * 3 + [
        set(range(200, 210)),
        set(range(200, 220)),
        set(range(200, 221)),
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3
        and Fraction(len(x & y), len(x | y)) >= Fraction(min_overlap)
    ]
    rows = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    members = create_df(spark, rows, "owner int, element int")
    assert_rows_equal(
        find_similar_sets(members, 3, float(min_overlap), elements_per_array), expected
    )
