"""Graph algorithms as iterative joins, checkpointed to limit recomputation after executor loss.

An edge table has the columns ``a`` and ``b`` and lists each undirected edge once.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import KeySkew, IterativeLookupJoin, lookup
from stargauge.operators.sizing import with_reliable_size
from stargauge.scratch import IterationCheckpoint, materialize

# k-core peeling usually converges in a few steps. This many suggests a cascade along a chain.
_STEPS_BETWEEN_CHAIN_CUTS = 6
_ITERATIONS_PER_STORE = 2


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("a").alias("node"), F.col("b").alias("other"))
    backward = F.struct(F.col("b").alias("node"), F.col("a").alias("other"))
    return edges.select(F.inline(F.array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration halves chain lengths without increasing the
    number of edges.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    checkpoint = IterationCheckpoint("links")
    links = checkpoint.store(links)
    while not _is_star_forest(links):
        links = checkpoint.store(_small_star(checkpoint.store(_large_star(links))))
    roots = links.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return links.toDF("node", "component").unionByName(roots)


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = lookup(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(links, _min_neighbours(links), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_violation = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(node, degree)`` for the largest subgraph in which every degree is at least ``k``.

    ``edges`` should be materialized, since every step scans it. Each step removes the nodes with
    degree below ``k`` and decrements their neighbours' degrees. The size of the removed set is
    measured so that a small one is broadcast without shuffling the edges. The edge table is
    compacted and checkpointed whenever half of its edges have been removed.
    """
    degree_checkpoint = IterationCheckpoint("degrees")
    edge_checkpoint = IterationCheckpoint("edges")
    skew = KeySkew(_symmetrize_edges(edges), ["node"])
    nodes = degree_checkpoint.store(
        count_by(_symmetrize_edges(edges), "node", name="degree")
    )
    n_scanned = 0
    for step in count(1):
        n_to_remove, n_active = nodes.agg(
            F.count_if(F.col("degree") < k), F.sum("degree")
        ).first()
        if not n_to_remove:
            break
        n_scanned = n_scanned or n_active
        if 2 * n_active <= n_scanned:
            edges = edge_checkpoint.store(_induced_subgraph(edges, nodes))
            n_scanned = n_active
            skew = KeySkew(_symmetrize_edges(edges), ["node"])
        to_remove = with_reliable_size(nodes.filter(F.col("degree") < k).select("node"))
        remaining = nodes.filter(F.col("degree") >= k)
        if step % _STEPS_BETWEEN_CHAIN_CUTS == 0:
            to_remove = materialize(
                _with_dependent_chains(to_remove, nodes, edges, k), "doomed"
            )
            remaining = remaining.join(to_remove, "node", "left_anti")
        removed_edges = lookup(
            _symmetrize_edges(edges), to_remove, ["node"], "left_semi", skew
        )
        decrements = count_by(removed_edges, F.col("other").alias("node"), name="lost")
        degree = F.col("degree") - F.zeroifnull("lost")
        nodes = remaining.join(decrements, "node", "left").select(
            "node", degree.alias("degree")
        )
        nodes = degree_checkpoint.store(nodes)
    return nodes


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = with_reliable_size(nodes.select("node"))
    for side in ("a", "b"):
        edges = lookup(edges, nodes.toDF(side), [side], "left_semi")
    return edges


def _with_dependent_chains(
    to_remove: DataFrame, nodes: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Extend ``to_remove`` with the nodes connected to it through nodes of degree at most ``k``.

    Regular peeling would remove them all as well, but only one hop per step.
    """
    chains = connected_components(
        _induced_subgraph(edges, nodes.filter(F.col("degree") <= k))
    )
    affected = chains.join(to_remove, "node").select("component").distinct()
    return (
        lookup(chains, affected, ["component"])
        .select("node")
        .union(to_remove)
        .distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score``, initialized to 1.

    Nodes are assigned numeric IDs first, so the iterations join and shuffle on integer keys.
    """
    nodes = count_by(_symmetrize_edges(edges), "node", name="degree")
    nodes = materialize(
        nodes.withColumn("number", F.monotonically_increasing_id()), "nodes"
    )
    encoded = edges
    for side in ("a", "b"):
        node_ids = nodes.select(
            F.col("node").alias(side), F.col("number").alias(f"number_{side}")
        )
        encoded = lookup(encoded, node_ids, [side], skew=KeySkew(edges, [side]))
    encoded = materialize(
        encoded.select("number_a", "number_b").toDF("a", "b"), "edges"
    )

    checkpoint = IterationCheckpoint("scores")
    scores = nodes.select("number", "degree", F.lit(1.0).alias("score"))
    target = F.col("to").alias("number")
    contribution = (F.col("score") / F.col("degree")).alias("share")
    score = ((1 - damping) + damping * F.sum("share")).alias("score")
    with IterativeLookupJoin(
        _symmetrize_edges(encoded).toDF("number", "to"), ["number"]
    ) as arcs:
        for iteration in range(1, iterations + 1):
            incoming = arcs.join(scores.select("number", contribution)).select(
                target, "share"
            )
            scores = incoming.groupBy("number").agg(F.count("*").alias("degree"), score)
            if iteration % _ITERATIONS_PER_STORE == 0 or iteration == iterations:
                scores = checkpoint.store(scores)
    return nodes.join(scores.drop("degree"), "number").select("node", "degree", "score")
