"""Item co-occurrence counts, computed as an exact tiled sparse matrix product.

A self-join would produce a row for every pair in every basket. Instead, items are
hash-partitioned into tiles. Each tile receives the baskets of its *anchor* items as packed arrays,
counts the co-occurring *partner* items in NumPy, and returns only the pairs that share enough
baskets. Items are encoded in ascending frequency order and each pair is anchored on its rarer item,
so popular items have few partners. Because a basket is replicated to many tiles, the arrays are
shuffled as compressed bundles that take a few bytes per partner.

Skew is handled by splitting the work, never by truncating the data:

* A hot item's baskets are salted across several tiles, and the partial counts are summed.
* A long basket is split into parts and packed by multiple tasks to keep its arrays small.
* Oversized baskets, each producing more pairs than all much smaller baskets combined, defer the
  items that appear in too few oversized baskets to form a pair. Such a pair must also occur in a
  regular basket, so the tiles still find it, and the deferred counts are added afterwards.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.aggregates import count_by
from stargauge.operators.joins import KeySkew, lookup
from stargauge.operators.sieves import PairFilter
from stargauge.operators.sizing import with_reliable_size, get_shuffle_partitions
from stargauge.scratch import materialize
from stargauge.session import run_concurrently

_BUNDLE_SCHEMA = (
    "tile long, lengths binary, anchors binary, codes binary, numbers binary"
)


@dataclass(frozen=True)
class TilingConfig:
    """Per-task work and memory sizing. These settings do not affect the results."""

    pairs_per_tile: int = 2_000_000
    items_per_array: int = 2_000


@dataclass(frozen=True)
class _Workload:
    n_entries: float
    n_ordered_pairs: float
    longest_basket: float


def cooccurrences(
    entries: DataFrame,
    min_common: int,
    figures: Sequence[Column] = (),
    sieve: PairFilter = PairFilter(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return one row for each pair of items that share at least ``min_common`` baskets.

    ``entries`` has one row per ``basket`` and ``item``, with a ``weight``, and should be
    materialized because it is read several times. The result contains ``n_common``, the number of
    shared baskets, and ``dot``, the dot product of the two items' weights over those baskets. It
    also contains each side's ``item``, ``n_baskets`` and ``figures`` (per-item aggregates of
    ``entries``), suffixed with ``_a`` for the rarer item and ``_b`` for the other.

    ``sieve`` prunes most unwanted pairs within each tile. Pairs that have only a partial count
    at that stage are not pruned, so the caller must still apply its own filter.
    """
    sizes = count_by(entries, "basket", name="size")
    items, workload = run_concurrently(
        entries.sparkSession,
        partial(_encode_frequent_items, entries, min_common, figures),
        partial(_estimate_workload, sizes),
    )
    codes = items.select(
        "item", "code", "n_baskets", F.col(sieve.figure).alias("figure")
    )
    encoded = lookup(entries, codes, ["item"]).drop("item")

    oversized = _find_oversized_baskets(sizes, workload, tiling)
    if oversized is None:
        pairs = _tiled_product(encoded, sizes, min_common, sieve, workload, tiling)
    else:
        pairs = _skew_aware_product(encoded, oversized, min_common, sieve, tiling)
    return join_pair_details(materialize(pairs, "pairs"), items, "code").drop(
        "code_a", "code_b"
    )


def join_pair_details(
    pairs: DataFrame, details: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``details`` to materialized pairs on ``<key>_a`` and ``<key>_b``, using those suffixes."""
    enriched, details = pairs, with_reliable_size(details)
    for side in ("a", "b"):
        keys = [f"{key}_{side}"]
        renamed = details.toDF(*(f"{name}_{side}" for name in details.columns))
        enriched = lookup(enriched, renamed, keys, how, KeySkew(pairs, keys))
    return enriched


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions by swapping its ``_a`` and ``_b`` columns."""
    opposite = {"_a": "_b", "_b": "_a"}
    side_cols = [name for name in pairs.columns if name[-2:] in opposite]
    swapped = (F.col(name[:-2] + opposite[name[-2:]]).alias(name) for name in side_cols)
    shared_cols = (name for name in pairs.columns if name not in side_cols)
    return pairs.select(
        F.inline(F.array(F.struct(*side_cols), F.struct(*swapped))), *shared_cols
    )


def _encode_frequent_items(
    entries: DataFrame, min_common: int, figures: Sequence[Column]
) -> DataFrame:
    """Materialize items in at least ``min_common`` baskets, with a frequency-ordered ``code``."""
    frequent = (
        entries.groupBy("item")
        .agg(F.count("*").alias("n_baskets"), *figures)
        .filter(F.col("n_baskets") >= min_common)
        .orderBy("n_baskets", "item")
    )
    return materialize(
        frequent.withColumn("code", F.monotonically_increasing_id()), "items"
    )


def _estimate_workload(sizes: DataFrame) -> _Workload:
    size = F.col("size").cast("double")
    stats = sizes.agg(F.sum(size), F.sum(size * size), F.max(size)).first()
    return _Workload(*(stat or 1.0 for stat in stats))


def _find_oversized_baskets(
    sizes: DataFrame, workload: _Workload, tiling: TilingConfig
) -> DataFrame | None:
    """Return the oversized baskets, or ``None`` if there are none.

    The cutoff is the first size bucket in which one basket produces more pairs than both a tile's
    capacity and all smaller buckets combined. Sizes are bucketed by powers of two so that
    outliers of similar size do not mask each other.
    """
    if workload.longest_basket**2 <= tiling.pairs_per_tile:
        return None
    size = F.col("size").cast("double")
    cumulative_pairs = 0.0
    buckets = sizes.groupBy(F.floor(F.log2(size))).agg(
        F.min(size), F.max(size), F.sum(size * size)
    )
    for _, min_size, max_size, n_pairs in sorted(buckets.collect()):
        if max_size**2 > max(cumulative_pairs, tiling.pairs_per_tile):
            return with_reliable_size(sizes.filter(size >= min_size).select("basket"))
        cumulative_pairs += n_pairs
    return None


def _skew_aware_product(
    encoded: DataFrame,
    oversized: DataFrame,
    min_common: int,
    sieve: PairFilter,
    tiling: TilingConfig,
) -> DataFrame:
    """Count pairs while keeping some entries of oversized baskets out of the tiled product.

    An entry is deferred if its item appears in fewer than ``min_common`` oversized baskets. Its
    contribution is added to the candidate pairs afterwards.
    """
    oversized_rows = lookup(encoded, oversized, ["basket"], "left_semi")
    item_counts = with_reliable_size(count_by(oversized_rows, "code", name="n_giants"))
    oversized_rows = materialize(
        lookup(oversized_rows, item_counts, ["code"]), "giant-entries"
    )
    is_deferred = F.col("n_giants") < min_common
    max_deferred = (
        oversized_rows.filter(is_deferred).agg(F.max("n_giants")).first()[0] or 0
    )

    regular_rows = lookup(encoded, oversized, ["basket"], "left_anti")
    remaining = regular_rows.unionByName(
        oversized_rows.filter(~is_deferred).drop("n_giants")
    )
    sizes = count_by(remaining, "basket", name="size")
    sieve = replace(sieve, keep=None) if max_deferred else sieve
    candidates = _tiled_product(
        remaining,
        sizes,
        min_common - max_deferred,
        sieve,
        _estimate_workload(sizes),
        tiling,
    )
    candidates = materialize(candidates, "partial-pairs")

    pair_keys = ["code_a", "code_b"]
    directed_pairs = symmetrize_pairs(candidates.select(*pair_keys))
    deferred = oversized_rows.filter(is_deferred).select("code", "basket", "weight")
    matched_a = lookup(
        directed_pairs, deferred.toDF("code_a", "basket", "weight_a"), ["code_a"]
    )
    matched = lookup(
        matched_a,
        oversized_rows.withColumnRenamed("code", "code_b"),
        ["basket", "code_b"],
    )
    deferred_counts = matched.filter(
        ~is_deferred | (F.col("code_a") < F.col("code_b"))
    ).select(
        F.least(*pair_keys),
        F.greatest(*pair_keys),
        F.lit(1),
        F.col("weight_a") * F.col("weight"),
    )
    return _merge_partial_counts(candidates.union(deferred_counts), min_common)


def _merge_partial_counts(partial_counts: DataFrame, min_common: int) -> DataFrame:
    return (
        partial_counts.groupBy("code_a", "code_b")
        .agg(F.sum("n_common").alias("n_common"), F.sum("dot").alias("dot"))
        .filter(F.col("n_common") >= min_common)
    )


def _tiled_product(
    encoded: DataFrame,
    sizes: DataFrame,
    min_common: int,
    sieve: PairFilter,
    workload: _Workload,
    tiling: TilingConfig,
) -> DataFrame:
    spark = encoded.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_tiles = max(
        cores, math.ceil(workload.n_ordered_pairs / 2 / tiling.pairs_per_tile)
    )

    # Salt hot items so that no single salt is likely to fill more than a quarter of a tile.
    baskets_per_salt = (
        tiling.pairs_per_tile / 4 / (workload.n_ordered_pairs / workload.n_entries)
    )
    n_salts = F.ceil(F.col("n_baskets") / baskets_per_salt)
    salt = F.pmod(F.xxhash64("basket"), n_salts)
    tile = ((F.pmod(F.xxhash64("code"), F.lit(n_tiles)) + salt) % n_tiles).cast("int")
    tiled = encoded.withColumns({"tile": tile, "is_split": n_salts > 1})

    # Fix the task count: rows expand so much that input size is a poor estimate of the work.
    n_tasks = min(n_tiles, max(cores, get_shuffle_partitions(spark)))
    parts = _split_long_baskets(tiled, sizes, workload, tiling)
    packed = _pack_baskets(parts, n_tasks)
    counter = _make_tile_counter(
        min_common, sieve, pairs_per_pass=max(tiling.pairs_per_tile // 16, 1)
    )
    partial_counts = (
        packed.mapInArrow(
            _make_bundler(sieve.max_ratio, tiling.pairs_per_tile), _BUNDLE_SCHEMA
        )
        .withColumn("tile", F.col("tile").cast("int"))
        .repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(counter, "code_a long, code_b long, n_common long, dot double")
    )
    return _merge_partial_counts(partial_counts, min_common)


def _split_long_baskets(
    tiled: DataFrame, sizes: DataFrame, workload: _Workload, tiling: TilingConfig
) -> DataFrame:
    """Split long baskets into parts, adding ``part``, ``is_anchor`` and ``is_partner`` columns.

    A long basket's entries are divided into n buckets, with one part for each of the n * n
    combinations of anchor bucket and partner bucket. Other baskets have a single part.
    ``part`` is omitted if no basket is long: Spark would remove a constant from the grouping keys
    but not from the partitioning keys, and would therefore shuffle the baskets twice.
    """
    if workload.longest_basket <= tiling.items_per_array:
        return tiled.withColumns({"is_anchor": F.lit(True), "is_partner": F.lit(True)})

    long_baskets = with_reliable_size(
        sizes.filter(F.col("size") > tiling.items_per_array)
    )
    n = F.coalesce(F.ceil(F.col("size") / tiling.items_per_array), F.lit(1))
    bucket = F.col("tile") % n
    anchor_parts = F.sequence(bucket * n, bucket * n + n - 1)
    partner_parts = F.sequence(bucket, bucket + (n - 1) * n, n)
    return (
        lookup(tiled, long_baskets, ["basket"], "left")
        .withColumn("part", F.explode(F.array_union(anchor_parts, partner_parts)))
        .withColumn("is_anchor", F.floor(F.col("part") / n) == bucket)
        .withColumn("is_partner", F.col("part") % n == bucket)
    )


def _pack_baskets(parts: DataFrame, n_tasks: int) -> DataFrame:
    """Sort each part's entries contiguously by ``code`` and flag the first with ``opens_part``."""
    keys = [name for name in ("basket", "part") if name in parts.columns]
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy("code")) == 1
    entry_cols = [
        "tile",
        "code",
        "weight",
        "figure",
        "is_split",
        "is_anchor",
        "is_partner",
    ]
    return parts.repartition(n_tasks, *keys).select(
        *entry_cols, is_first.alias("opens_part")
    )


def _make_bundler(
    max_ratio: float, flush_threshold: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that serializes parts into compressed per-tile bundles.

    A bundle has one row for each part with anchors in its tile, containing those anchors and
    their candidate partners.
    """

    def compress(*columns: np.ndarray) -> bytes:
        """Byte-shuffle and compress the columns; most byte planes are nearly constant."""
        planes = b"".join(
            column.view(np.uint8).reshape(-1, 8).T.copy() for column in columns
        )
        return len(planes).to_bytes(8, "little") + pa.compress(
            planes, "zstd", asbytes=True
        )

    def find_upper_bounds(
        value_parts: np.ndarray,
        values: np.ndarray,
        query_parts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the global index at which each queried part's sorted values exceed its limit."""
        distinct, ranks = np.unique(np.append(values, limits), return_inverse=True)
        keys = np.append(value_parts, query_parts) * len(distinct) + ranks
        return keys[: len(values)].searchsorted(keys[len(values) :], "right")

    def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.arange(lengths.sum()) + np.repeat(
            starts + lengths - np.cumsum(lengths), lengths
        )

    def build_bundles(packed: pa.Table) -> Iterator[pa.RecordBatch]:
        tiles, code, is_split, weight, metric = (
            packed[name].to_numpy().astype(dtype)
            for dtype, names in (
                (np.int64, "tile code is_split"),
                (float, "weight figure"),
            )
            for name in names.split()
        )
        parts = np.cumsum(packed["opens_part"].to_numpy())
        partners = np.flatnonzero(packed["is_partner"].to_numpy())
        anchors = np.flatnonzero(packed["is_anchor"].to_numpy())
        anchors = anchors[np.argsort(tiles[anchors], kind="stable")]
        part, tile = parts[anchors], tiles[anchors]
        offsets = np.flatnonzero(np.diff(part, prepend=-1) | np.diff(tile, prepend=-1))
        n_anchors = np.diff(offsets, append=len(part))
        part = part[offsets]
        tile = tile[offsets]
        starts = partners.searchsorted(anchors[offsets], "right")
        if max_ratio < math.inf:
            limits = max_ratio * metric[anchors[offsets + n_anchors - 1]]
            ends = find_upper_bounds(parts[partners], metric[partners], part, limits)
        else:
            ends = parts[partners].searchsorted(part, "right")

        rows = np.flatnonzero(starts < ends)
        for tile_rows in filter(
            len, np.split(rows, np.flatnonzero(np.diff(tile[rows])) + 1)
        ):
            n_partners = ends[tile_rows] - starts[tile_rows]
            a_idx = anchors[expand_ranges(offsets[tile_rows], n_anchors[tile_rows])]
            p_idx = partners[expand_ranges(starts[tile_rows], n_partners)]
            row = {
                "tile": int(tile[tile_rows[0]]),
                "lengths": compress(n_anchors[tile_rows], n_partners),
                "anchors": compress(
                    code[a_idx], weight[a_idx], metric[a_idx], is_split[a_idx]
                ),
                "codes": compress(code[p_idx]),
                "numbers": compress(weight[p_idx], metric[p_idx]),
            }
            yield pa.RecordBatch.from_pylist([row])

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            # A part can span batches, so flush the buffer only at a part boundary.
            if (
                n_buffered >= flush_threshold
                and (boundary := batch["opens_part"].index(True).as_py()) >= 0
            ):
                yield from build_bundles(
                    pa.Table.from_batches([*buffer, batch[:boundary]])
                )
                buffer = []
                n_buffered = 0
                batch = batch[boundary:]
            buffer.append(batch)
            n_buffered += batch["is_anchor"].true_count + batch["is_partner"].true_count
        if n_buffered:
            yield from build_bundles(pa.Table.from_batches(buffer))

    return bundle_partition


def _make_tile_counter(
    min_common: int, sieve: PairFilter, pairs_per_pass: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that counts the pairs in a tile.

    The closure is serialized by value, so executors do not need this package installed.
    """
    predicate, max_ratio = sieve.keep, sieve.max_ratio

    def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values and each input value's index into them."""
        encoded = pc.dictionary_encode(values)
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
            np.int64
        )

    def decompress(bundles: pa.ChunkedArray, *dtypes: type) -> list[np.ndarray]:
        codec, chunks = pa.Codec("zstd"), []
        for payload in bundles.to_pylist():
            planes = codec.decompress(
                payload[8:], int.from_bytes(payload[:8], "little")
            )
            planes = np.frombuffer(planes, np.uint8).reshape(len(dtypes), 8, -1)
            chunks.append(planes.transpose(0, 2, 1).copy())
        columns = zip(np.concatenate(chunks, axis=1), dtypes, strict=True)
        return [column.ravel().view(dtype) for column, dtype in columns]

    def count_tile(tile: pa.Table) -> pa.Table:
        n_anchors, row_lengths = decompress(tile["lengths"], np.int64, np.int64)
        a_code, a_weight, a_metric, a_is_split = decompress(
            tile["anchors"], np.int64, float, float, np.int64
        )
        [p_code] = decompress(tile["codes"], np.int64)
        p_weight, p_metric = decompress(tile["numbers"], float, float)
        (a_items, a_item), (p_items, p_item) = factorize(a_code), factorize(p_code)
        # Items split across tiles have only partial counts here, so their pairs cannot be pruned.
        is_split = np.empty(len(a_items), bool)
        a_metrics = np.empty(len(a_items))
        p_metrics = np.empty(len(p_items))
        is_split[a_item], a_metrics[a_item], p_metrics[p_item] = (
            a_is_split,
            a_metric,
            p_metric,
        )

        a_row = np.repeat(np.arange(len(n_anchors)), n_anchors)
        lengths = row_lengths[a_row]
        ends = np.cumsum(row_lengths)[a_row]

        # Process all baskets of an anchor item in the same pass so that its counts are complete.
        pass_ids = (np.cumsum(np.bincount(a_item, weights=lengths)) // pairs_per_pass)[
            a_item
        ]
        results = []
        for pass_id in np.unique(pass_ids):
            selected = np.flatnonzero(pass_ids == pass_id)
            n_partners = lengths[selected]
            left = np.repeat(selected, n_partners)
            right = np.arange(len(left)) + np.repeat(
                ends[selected] - np.cumsum(n_partners), n_partners
            )
            is_candidate = a_code[left] < p_code[right]
            if max_ratio < math.inf:
                is_candidate &= p_metric[right] <= max_ratio * a_metric[left]
            left = left[is_candidate]
            right = right[is_candidate]

            pairs, pair_idx = factorize(a_item[left] * len(p_items) + p_item[right])
            n_common = np.bincount(pair_idx)
            dot = np.bincount(
                pair_idx, weights=a_weight[left] * p_weight[right]
            ).astype(float)
            a_idx, p_idx = np.divmod(pairs, len(p_items))
            mask = (n_common >= min_common) | is_split[a_idx]
            results.append((a_idx[mask], p_idx[mask], n_common[mask], dot[mask]))

        a_idx, p_idx, n_common, dot = map(np.concatenate, zip(*results, strict=True))
        pairs = {
            "a": a_items[a_idx],
            "b": p_items[p_idx],
            "n_common": n_common,
            "dot": dot,
        }
        mask, is_complete = np.ones(len(a_idx), bool), ~is_split[a_idx]
        if predicate:
            inputs = {
                **pairs,
                "figure_a": a_metrics[a_idx],
                "figure_b": p_metrics[p_idx],
            }
            mask[is_complete] = predicate(
                **{name: inputs[name][is_complete] for name in inputs}
            )
        columns = [column[mask] for column in pairs.values()]
        return pa.table(columns, names=["code_a", "code_b", "n_common", "dot"])

    return count_tile
