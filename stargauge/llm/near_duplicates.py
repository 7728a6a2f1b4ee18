"""Near-duplicate clustering with min-max hash LSH, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes are bucketed by signature band and compared with one pivot per bucket.
   This resolves a cluster of near duplicates in linear time.
3. A large bucket that still spans several components, e.g. because of a shared passage, is
   re-bucketed by its members' rarest shingles. This prefix filter has no false negatives.
4. More pivots are compared with the members of other components until every bucket is resolved.
   The first is the bucket's *hub*: the member with the least unique text, such as the original of
   many edited copies.

Candidate pairs are prefiltered by signature, and texts are joined only for the pairs that pass.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.blocks import Columns, map_blocks
from stargauge.llm.documents import (
    KEY_TYPE,
    join_findings,
    document_key,
    materialize_with_size_check,
    temp_column_name,
)
from stargauge.llm.shingles import ShingleSets, band_keys, compute_sketches
from stargauge.operators.graph import connected_components
from stargauge.operators.joins import lookup
from stargauge.scratch import materialize

# Buckets that need at most this many pivots are resolved in one iteration. Larger ones start with
# their hub and sample several times more pivots in each subsequent iteration.
_SMALL_BUCKET = 12
_PIVOT_GROWTH = 4
_LINKS_PER_TASK = 1_000_000
# Prune a pair only if its estimated similarity is this many standard deviations below threshold.
_DEVIATIONS = 6


class SimilarityConfig(NamedTuple):
    """Jaccard similarity threshold and LSH parameters for candidate generation.

    The defaults give 32 bands, and a pair exactly at the threshold collides in none of them with
    a probability of 5 in a million. At a similarity of 0.8 it is 5 in a hundred million.
    """

    min_percent: int = 75
    shingle_words: int = 5
    permutations: int = 64
    band_size: int = 4

    def is_reached(self, shared: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``shared`` common shingles meet the threshold."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)

    def is_plausible(self, sketch: Column, other_sketch: Column) -> Column:
        """Check whether two sketches may match; misses 1 in 100 million pairs at the threshold."""
        n_values = 2 * self.permutations
        threshold = self.min_percent / 100
        stddev = math.sqrt(n_values * threshold * (1 - threshold))
        matches = F.array_remove(
            F.zip_with(sketch, other_sketch, lambda a, b: a == b), False
        )
        return F.size(matches) >= n_values * threshold - _DEVIATIONS * stddev

    def largest_partner(self, shared: Column, size: Column) -> Column:
        """Return the largest set size that can match a set of ``size``, given their overlap."""
        return 100 * shared / self.min_percent + shared - size


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Texts are never truncated, and the threshold is inclusive.

    A null text or one with no words matches nothing. A row with a null id links other rows as
    usual, but non-null ids take precedence as ``component_id``. Duplicate rows each get the same
    result. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    component_id = F.col("first.doc_id")
    return _find_group_representatives(docs, similarity).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id.

    Ties between different texts with that id are broken by hash. Duplicate rows are kept once.
    """
    duplicate_keys = materialize(
        _find_group_representatives(docs, similarity)
        .groupBy("key", (F.col("key") == F.col("first")).alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus",
    )
    unique_docs = join_findings(
        docs, document_key(), duplicate_keys.select("key"), "left_anti"
    )
    repeated_representatives = duplicate_keys.filter("is_first").select("key")
    if repeated_representatives.isEmpty():
        return unique_docs
    key = temp_column_name()
    duplicates = join_findings(
        docs, document_key(), repeated_representatives, "left_semi"
    )
    return unique_docs.union(
        duplicates.withColumn(key, document_key()).dropDuplicates([key]).drop(key)
    )


def _find_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its group's smallest key, ``first``."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    ddl = f"key {KEY_TYPE}, size long, digest binary, bands array<long>, sketch array<byte>"
    signatures = materialize(
        map_blocks(keyed_docs, partial(_compute_signatures, similarity), ddl),
        "signatures",
    )
    signature_aggs = (F.first(name).alias(name) for name in ("bands", "sketch"))
    nodes = materialize(
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("key").alias("key"), F.count("*").alias("rows"), *signature_aggs)
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = _cluster_nodes(nodes, keyed_docs, similarity)
    clustered = materialize(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select("digest", "key", F.coalesce("component", "node").alias("component")),
        "grouped",
    )
    min_keys = clustered.groupBy(F.col("component").alias("group")).agg(
        F.min("key").alias("first")
    )
    digest_lookup = join_findings(
        clustered, F.col("component"), min_keys.toDF("key", "first")
    )
    digest_lookup = digest_lookup.select(F.col("digest").alias("key"), "first")
    joined = join_findings(
        signatures.select("key", "size", "digest"), F.col("digest"), digest_lookup
    )
    return joined.select("key", "size", F.coalesce("first", "key").alias("first"))


def _compute_signatures(similarity: SimilarityConfig, block: pa.RecordBatch) -> Columns:
    sets = ShingleSets(block["text"], similarity.shingle_words)
    signatures = sets.signatures(similarity.permutations)
    return {
        "key": block["key"],
        "size": sets.sizes,
        "digest": sets.digests(),
        "bands": list(band_keys(signatures, similarity.band_size)),
        "sketch": list(compute_sketches(signatures)),
    }


def _cluster_nodes(
    nodes: DataFrame, keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    Each bucket member has a ``node``, a ``size`` and a ``reach``: an upper bound on the shingles
    it shares with any match that must be found in this bucket.
    """
    members = _find_collision_buckets(nodes)
    candidates = nodes.select("key", "node", "sketch").join(
        members[["node"]].distinct(), "node"
    )
    texts = materialize(
        join_findings(keyed_docs, F.col("key"), candidates, "inner").drop("key"),
        "texts",
    )

    members = members.filter(F.col("node") != F.col("pivot"))
    pairs = members.select("node", "pivot").distinct()
    components = _find_components(_confirm(pairs, texts, similarity))
    members = members.filter("n_members > 2").withColumn("reach", F.col("size"))
    members = _find_unresolved_buckets(members, components, similarity)

    is_small = F.col("n_members") <= _SMALL_BUCKET
    large_bucket_nodes = members.filter(~is_small).select("node")
    if not large_bucket_nodes.isEmpty():
        rebucketed = _rare_shingle_buckets(
            texts.join(large_bucket_nodes.distinct(), "node"), similarity
        )
        small_buckets = members.filter(is_small).select(rebucketed.columns)
        members = _find_unresolved_buckets(
            small_buckets.union(rebucketed), components, similarity
        )

    n_samples = 0
    while not members.isEmpty():
        is_resolved = F.col("n_outsiders") <= max(n_samples, _SMALL_BUCKET)
        is_sampled = (
            F.pmod(F.xxhash64("node", F.lit(n_samples)), F.col("n_outsiders"))
            < n_samples
        )
        is_pivot = F.col("is_outsider") & (is_resolved | is_sampled)
        is_pivot |= (F.col("node") == F.col("hub")) & ~is_resolved
        edges = _confirm(
            _pairs_with_pivots(members, is_pivot, similarity), texts, similarity
        )
        if not edges.isEmpty():
            components = _find_components(edges.union(components))
        members = members.filter(~is_pivot & ~is_resolved)
        if not members.isEmpty():
            members = _find_unresolved_buckets(members, components, similarity)
        n_samples = max(n_samples * _PIVOT_GROWTH, _SMALL_BUCKET)
    return components


def _find_collision_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, each with its bucket's ``pivot``."""
    banded = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy(F.col("bucket").alias("key"))
        .agg(F.count("*").alias("n_members"), F.min("node").alias("pivot"))
        .filter("n_members > 1")
    )
    return materialize(
        join_findings(banded, F.col("bucket"), buckets, "inner"), "members"
    )


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row has its ``component``, an ``is_outsider`` flag, and its bucket's ``n_members``,
    ``hub`` and ``n_outsiders``. Insiders need no comparison with each other, so every unresolved
    pair includes an outsider. The insiders are either the largest component or the members that
    can only match smaller sets, whichever group is larger.
    """
    assigned = join_findings(
        members.drop("component"), F.col("node"), components.toDF("key", "component")
    )
    component = F.coalesce("component", "node").alias("component")
    assigned = materialize(
        assigned.select("bucket", "node", "size", "reach", component), "placed"
    )
    max_match_size = similarity.largest_partner(F.col("reach"), F.col("size"))
    needs_smaller = max_match_size < F.col("size")
    n_insiders = F.greatest(F.max("count"), F.sum("n_needing"))
    buckets = (
        assigned.groupBy(F.col("bucket").alias("key"), "component")
        .agg(
            F.count("*").alias("count"),
            F.count_if(needs_smaller).alias("n_needing"),
            F.max(max_match_size).alias("room"),
            F.max_by("node", max_match_size).alias("hub"),
        )
        .groupBy("key")
        .agg(
            F.sum("count").alias("n_members"),
            F.max_by("hub", "room").alias("hub"),
            F.when(F.max("count") == n_insiders, F.max_by("component", "count")).alias(
                "inside"
            ),
            (F.sum("count") - n_insiders).alias("n_outsiders"),
        )
        .filter("n_outsiders > 0")
    )
    is_outsider = F.coalesce(F.col("component") != F.col("inside"), ~needs_smaller)
    unresolved = join_findings(assigned, F.col("bucket"), buckets, "inner")
    return materialize(unresolved.withColumn("is_outsider", is_outsider), "open")


def _rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build prefix-filter buckets, where any two similar texts collide on their rarest shared shingle.

    Texts that can only match smaller ones on a shingle are grouped with those in a second bucket.
    """
    ddl = "bucket long, node long, size long"
    shingles = materialize(
        map_blocks(texts, partial(_explode_shingles, similarity), ddl), "shingles"
    )
    shared = (
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("frequency"), F.min("size").alias("smallest"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "bucket")
    max_overlap, size = F.col("reach"), F.col("size")
    members = materialize(
        lookup(shingles, materialize(shared, "shared"), ["bucket"])
        .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
        .filter(
            similarity.is_reached(
                max_overlap, size, F.greatest("smallest", max_overlap)
            )
        )
        .select("bucket", "node", "size", "reach"),
        "prefixes",
    )
    max_match_size = similarity.largest_partner(max_overlap, size)
    size_limits = (
        members.filter(max_match_size < size)
        .groupBy("bucket")
        .agg(F.max(max_match_size))
        .toDF("key", "wanted")
    )
    secondary_buckets = (
        join_findings(members, F.col("bucket"), size_limits, "inner")
        .filter((max_match_size < size) | (size <= F.col("wanted")))
        .withColumn("bucket", F.bitwise_not("bucket"))
    )
    return members.filter(max_match_size >= size).union(
        secondary_buckets.drop("wanted")
    )


def _explode_shingles(similarity: SimilarityConfig, block: pa.RecordBatch) -> Columns:
    sets = ShingleSets(block["text"], similarity.shingle_words)
    return {
        "bucket": sets.hashes.view(np.int64),
        "node": block["node"].take(sets.owners),
        "size": sets.sizes[sets.owners],
    }


def _pairs_with_pivots(
    members: DataFrame, is_pivot: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each pivot with the members of other components that could meet the threshold."""
    pivots = members.filter(is_pivot).select(
        "bucket", F.struct("node", "size", "reach", "component").alias("pivot")
    )
    max_overlap = F.least("reach", "pivot.reach")
    return (
        lookup(members, pivots, ["bucket"])
        .filter(F.col("component") != F.col("pivot.component"))
        .filter(~is_pivot | (F.col("node") > F.col("pivot.node")))
        .filter(similarity.is_reached(max_overlap, F.col("size"), F.col("pivot.size")))
        .select("node", F.col("pivot.node").alias("pivot"))
        .distinct()
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose exact Jaccard similarity meets the threshold."""
    with_sketches = _with_both(pairs, texts, "sketch")
    candidates = with_sketches.filter(
        similarity.is_plausible(F.col("sketch"), F.col("pivot_sketch"))
    )
    with_texts = _with_both(candidates.select("node", "pivot"), texts, "text")
    ddl = "node long, pivot long, shared long, size long, pivot_size long"
    overlaps = map_blocks(with_texts, partial(_count_shared_shingles, similarity), ddl)
    is_match = similarity.is_reached(
        F.col("shared"), F.col("size"), F.col("pivot_size")
    )
    return materialize(overlaps.filter(is_match).select("node", "pivot"), "links")


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Join the node's and the pivot's ``column`` onto each pair, deduplicating ``texts`` by node."""
    pairs, can_broadcast = materialize_with_size_check(pairs, "pairs")

    def build_lookup(join_key: str, alias: str) -> DataFrame:
        values = texts.select(F.col("node").alias(join_key), F.col(column).alias(alias))
        if can_broadcast:
            values = values.join(
                F.broadcast(pairs.select(join_key)), join_key, "left_semi"
            )
        return values.dropDuplicates([join_key])

    with_pivot = lookup(pairs, build_lookup("pivot", f"pivot_{column}"), ["pivot"])
    return with_pivot.join(build_lookup("node", column), "node")


def _count_shared_shingles(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> Columns:
    texts = pa.concat_arrays([block["text"], block["pivot_text"]]).dictionary_encode()
    sets = ShingleSets(texts.dictionary, similarity.shingle_words)
    node_indices, pivot_indices = texts.indices.to_numpy().reshape(2, -1)
    return {
        "node": block["node"],
        "pivot": block["pivot"],
        "shared": [
            len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            for left, right in zip(node_indices, pivot_indices, strict=True)
        ],
        "size": sets.sizes[node_indices],
        "pivot_size": sets.sizes[pivot_indices],
    }


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting each partition's edges into star graphs."""
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _contract_edges, "a long, b long"
    )
    return materialize(connected_components(star_edges), "components")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
