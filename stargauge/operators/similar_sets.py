"""An exact Jaccard similarity join that avoids a self-join on individual elements.

Prefix filtering relies on sufficiently similar sets sharing some of their *rarest* elements
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). If those elements
are hashed into k classes and k + 1 are shared, two shared elements fall in the same class (Wang
et al., "Local Similarity Search for Unstructured Text", 2016). Sets are therefore joined on
*signatures* of two rare elements from one class, which unrelated sets seldom share. A class holds
about a dozen elements regardless of set size. Candidate pairs are then verified exactly.

Identical sets are deduplicated first. Only the smallest owner of each group takes part in the
join, as its *representative*, and the matches are expanded to the other owners at the end.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.ranking import running_sums
from stargauge.operators.sizing import (
    fits_broadcast,
    with_reliable_size,
    get_shuffle_partitions,
)
from stargauge.scratch import materialize

ELEMENTS_PER_ARRAY = 50_000
# Use one hash class per this many required common elements (or up to twice as many).
_SHARED_PER_CLASS = 5
_OWNERS_PER_BLOCK = 1_000


def find_similar_sets(
    members: DataFrame,
    min_size: int,
    min_similarity: float,
    elements_per_array: int = ELEMENTS_PER_ARRAY,
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    ``members`` has one row per ``owner`` and ``element`` and should be materialized. Sets smaller
    than ``min_size`` are ignored. The result has ``owner_a`` < ``owner_b``, ``n_common`` and
    ``overlap``. Hash class sizes, and so the cost, grow quickly for thresholds below 0.5.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity)).limit_denominator(10**6)
    groups = _group_identical_sets(members, min_size)
    sizes = with_reliable_size(
        groups.filter(F.col("owner") == F.col("first")).select("owner", "size")
    )
    members = materialize(lookup(members, sizes, ["owner"]), "different-sets")
    ranked = _rank_elements(members, sizes, elements_per_array)
    classes = materialize(_group_rare_elements(ranked, min_size, threshold), "classes")
    candidates = materialize(_find_candidate_pairs(classes, threshold), "candidates")
    common_counts = _count_common(candidates, members, elements_per_array)

    size_a = F.col("size_a")
    size_b = F.col("size_b")
    n_common = F.col("n_common")
    cross_group = common_counts.filter(
        n_common >= _needed(size_a, size_b, threshold)
    ).select(
        "owner_a",
        "owner_b",
        n_common,
        (n_common / (size_a + size_b - n_common)).alias("overlap"),
    )
    within_group = groups.filter(
        (F.col("owner") == F.col("first")) & (F.col("n_owners") > 1)
    )
    return _expand_group_pairs(
        cross_group.union(within_group.select("owner", "first", "size", F.lit(1.0))),
        groups,
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets that have at least ``min_size`` elements.

    Each row has a set's ``owner`` and ``size``, and its group's representative (``first``) and
    ``n_owners``. Sets count as identical if their sizes and two independent 64-bit digests match.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(salt), "element")).alias(f"digest_{salt}")
        for salt in (1, 2)
    )
    sets = members.groupBy("owner").agg(F.count("*").alias("size"), *digests)
    sets = materialize(sets.filter(F.col("size") >= min_size), "set-digests")
    group_keys = ["size", "digest_1", "digest_2"]
    groups = sets.groupBy(group_keys).agg(
        F.min("owner").alias("first"), F.count("*").alias("n_owners")
    )
    return materialize(lookup(sets, groups, group_keys).drop(*group_keys[1:]), "rings")


def _expand_group_pairs(group_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all owner pairs, one pair of blocks at a time."""
    block = F.pmod(F.xxhash64("owner"), F.ceil(F.col("n_owners") / _OWNERS_PER_BLOCK))
    blocks = with_reliable_size(
        groups.groupBy("first", block).agg(F.collect_list("owner"))
    )
    group_pairs = materialize(group_pairs, "links")
    for side in "ab":
        side_blocks = blocks.toDF(f"owner_{side}", f"block_{side}", f"owners_{side}")
        group_pairs = lookup(group_pairs, side_blocks, [f"owner_{side}"])
    # Fix the partition count: the explodes add so many rows that input size understates the work.
    n_partitions = get_shuffle_partitions(group_pairs.sparkSession)
    return (
        group_pairs.repartition(
            n_partitions, "owner_a", "block_a", "owner_b", "block_b"
        )
        .withColumn("a", F.explode("owners_a"))
        .withColumn("b", F.explode("owners_b"))
        .filter((F.col("owner_a") != F.col("owner_b")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b"), F.greatest("a", "b"), "n_common", "overlap")
        .toDF("owner_a", "owner_b", "n_common", "overlap")
    )


def _ceil_fraction(value: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(value * fraction)`` with integers, so pairs at the threshold are kept."""
    dividend = value * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", dividend, F.lit(fraction.denominator))


def _needed(size_a: Column, size_b: Column, threshold: Fraction) -> Column:
    """Return the minimum intersection size for two sets to reach the threshold."""
    return _ceil_fraction(size_a + size_b, threshold / (1 + threshold))


def _signature_level(size: Column, threshold: Fraction) -> Column:
    """Return the level at which a set joins larger sets. Level 0 uses one-element signatures."""
    min_common = _needed(size, size, threshold)
    doublings = F.floor(F.log2(F.greatest(min_common / _SHARED_PER_CLASS, F.lit(1))))
    return F.when(min_common < 2, 0).otherwise(doublings + 1).cast("int")


def _n_classes() -> Column:
    """Return the number of hash classes for ``level``: 0, 1, 2, 4 and so on."""
    return F.floor(F.pow(2, F.col("level") - 1))


def _rank_elements(
    members: DataFrame, sizes: DataFrame, elements_per_array: int
) -> DataFrame:
    """Add each element's ``rank`` within its set, by descending global frequency.

    Sets that are too large for one array are ranked across multiple tasks.
    """
    frequencies = with_reliable_size(count_by(members, "element", name="popularity"))
    with_frequency = lookup(members, frequencies, ["element"])

    order = [F.desc("popularity"), "element"]
    is_oversized = F.col("size") > elements_per_array
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(*order))
    ranked = with_frequency.filter(~is_oversized).withColumn("rank", rank)
    if sizes.filter(is_oversized).isEmpty():
        return ranked
    oversized = running_sums(
        with_frequency.filter(is_oversized), order, by=["owner"], rank=F.lit(1)
    )
    return ranked.unionByName(oversized)


def _group_rare_elements(
    ranked: DataFrame, min_size: int, threshold: Fraction
) -> DataFrame:
    """Group each set's rare ``elements`` by hash class.

    Groups are built at the set's own level and at the level of any smaller set it could match.
    """
    size = F.col("size")
    min_match_size = F.greatest(_ceil_fraction(size, threshold), F.lit(min_size))
    levels = F.sequence(
        _signature_level(min_match_size, threshold), _signature_level(size, threshold)
    )
    hash_class = F.pmod(F.xxhash64("element"), F.greatest(_n_classes(), F.lit(1)))
    return (
        ranked.withColumn("level", F.explode(levels))
        .filter(
            F.col("rank") + _n_classes() >= _needed(size, min_match_size, threshold)
        )
        .groupBy("owner", "size", "level", hash_class.alias("class"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "element"))).alias("elements")
        )
        .drop("class")
    )


def _build_signatures(classes: DataFrame) -> DataFrame:
    """Build a ``signature`` for each pair of elements in a class, or each element at level 0.

    A signature can be the first that two sets share only if their required intersection size
    is at most ``reach``.
    """
    first = F.col("first")
    position = F.col("position")
    rarer_elements = F.slice("elements", position + 2, F.size("elements"))
    second_elements = F.when(F.col("level") == 0, F.array(first)).otherwise(
        rarer_elements
    )
    return (
        classes.select("*", F.posexplode("elements").alias("position", "first"))
        .withColumn("second", F.explode(second_elements))
        .select(
            F.xxhash64("level", "first.element", "second.element").alias("signature"),
            "owner",
            "size",
            (first["rank"] + _n_classes()).alias("reach"),
        )
    )


def _find_candidate_pairs(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs that share a signature within its ``reach`` bound; ``a`` is the smaller set."""
    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    at_own_level = classes.filter(F.col("level") == _signature_level(size, threshold))
    smaller = _build_signatures(at_own_level).filter(
        F.col("reach") >= _needed(size, size, threshold)
    )
    smaller = materialize(
        smaller.toDF("signature", "owner_a", "size_a", "reach_a"), "signatures"
    )
    skew = KeySkew(smaller, ["signature"], power=2)
    if not fits_broadcast(smaller):
        # The planner uses the other side's pre-explode size and might wrongly broadcast it.
        smaller = smaller.hint("merge")
    larger = _build_signatures(classes).toDF(
        "signature", "owner_b", "size_b", "reach_b"
    )
    matches = lookup(larger, smaller, ["signature"], skew=skew)
    return (
        matches.filter(F.struct(size_a, "owner_a") < F.struct(size_b, "owner_b"))
        .filter(
            F.least(size_a, "reach_a", "reach_b") >= _needed(size_a, size_b, threshold)
        )
        .select("owner_a", "size_a", "owner_b", "size_b")
        .distinct()
    )


def _count_common(
    candidates: DataFrame, members: DataFrame, elements_per_array: int
) -> DataFrame:
    """Count each candidate pair's common elements, using hash buckets to keep arrays small."""
    max_size = candidates.agg(F.max("size_b")).first()[0] or 1
    n_buckets = math.ceil(max_size / elements_per_array)
    owners = candidates.select(
        F.explode(F.array("owner_a", "owner_b")).alias("owner")
    ).distinct()
    arrays = (
        lookup(members, with_reliable_size(owners), ["owner"], "left_semi")
        .groupBy("owner", F.pmod(F.hash("element"), F.lit(n_buckets)).alias("range"))
        .agg(F.collect_list("element").alias("elements"))
    )
    arrays = materialize(arrays, "sets")
    with_a = lookup(
        candidates, arrays.toDF("owner_a", "range", "elements_a"), ["owner_a"]
    )
    with_both = lookup(
        with_a, arrays.toDF("owner_b", "range", "elements_b"), ["owner_b", "range"]
    )
    return with_both.groupBy(*candidates.columns).agg(
        F.sum(F.size(F.array_intersect("elements_a", "elements_b"))).alias("n_common")
    )
