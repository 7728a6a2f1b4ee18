"""Per-tile filters that let ``cooccurrences`` prune pairs its caller would discard anyway.

The predicates are closures, so they are serialized to executors by value.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PairFilter:
    """A per-tile filter whose ``keep`` predicate returns a mask of the candidate pairs to retain.

    ``keep`` receives arrays as keyword arguments: the codes ``a`` and ``b`` of the rarer and the
    other item, their metrics ``figure_a`` and ``figure_b`` from the item column named by
    ``figure``, and each pair's ``n_common`` and ``dot``. Pairs where ``figure_b`` exceeds
    ``max_ratio`` times ``figure_a`` are skipped before counting; setting ``max_ratio`` requires
    ``figure`` to be ``n_baskets``.
    """

    figure: str = "n_baskets"
    keep: Callable[..., np.ndarray] | None = None
    max_ratio: float = math.inf


def min_jaccard_filter(min_jaccard: float) -> PairFilter:
    """Build a filter for pairs whose Jaccard similarity is at least ``min_jaccard``."""

    def keep(n_common, figure_a, figure_b, **_):
        return n_common / (figure_a + figure_b - n_common) >= min_jaccard

    return PairFilter(
        keep=keep, max_ratio=(1 + 1e-9) / min_jaccard if min_jaccard else math.inf
    )


def top_k_cosine_filter(
    k: int, norm_col: str, tolerance: float, length_error: float = 0.0
) -> PairFilter:
    """Build a filter for pairs in either item's per-tile top ``k`` by cosine similarity.

    Pairs within ``tolerance`` of the cutoff are also kept. ``length_error`` is the maximum
    relative error of the vector norms in ``norm_col``.
    """
    error = (1 + length_error) ** 2 - 1

    def is_near_top_k(items, cosines):
        order = np.lexsort((-cosines, items))
        starts, ends = (
            items[order].searchsorted(items, side) for side in ("left", "right")
        )
        upper, lower = (
            cosines * (1 + sign * error * np.sign(cosines)) for sign in (1, -1)
        )
        return upper >= lower[order[np.minimum(starts + k, ends) - 1]] - tolerance

    def keep(a, b, figure_a, figure_b, dot, **_):
        norm_products = figure_a * figure_b
        with np.errstate(all="ignore"):
            cosines = np.where(norm_products > 0, dot / norm_products, np.nan)
        is_non_finite = ~np.isfinite(cosines)
        scores = np.tile(np.where(is_non_finite, -np.inf, cosines), 2)
        return is_non_finite | is_near_top_k(np.append(a, b), scores).reshape(
            2, -1
        ).any(axis=0)

    return PairFilter(norm_col, keep)
