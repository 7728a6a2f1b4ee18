"""Exact substring deduplication using suffix automata.

The *reference* is the set of text segments that later text may duplicate. It is split into shards,
most frequently referenced segments first, and each shard is indexed by a suffix automaton.
Documents are streamed through the automata to compute matching statistics, and maximal matches
that meet the minimum length are removed. The first shards are broadcast. Because the reference
grows with the corpus, the remaining shards are shuffled only to the tasks that need them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import lengths_to_offsets
from stargauge.llm.blocks import Columns, arrow_schema, block_column, iter_blocks
from stargauge.llm.documents import (
    KEY_TYPE,
    join_findings,
    document_key,
    with_fields,
    temp_column_name,
)
from stargauge.llm.repeat_routing import (
    merge_spans,
    route_segments,
    find_candidate_segments,
)
from stargauge.llm.suffix_automaton import SuffixAutomaton
from stargauge.llm.words import Words
from stargauge.operators.ranking import running_sums
from stargauge.scratch import materialize

_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ShardingConfig(NamedTuple):
    """Tuning options for sharding the reference. They do not affect results.

    At most about ``broadcast_shards * shard_words`` words are broadcast. Each remaining shard is
    replicated to one task per ``streamed_words`` words matched against it.
    """

    shard_words: int = 65_536
    broadcast_shards: int = 8
    streamed_words: int = 2_000_000


class _Shard:
    """A suffix automaton over one shard's reference segments, concatenated in corpus order."""

    def __init__(self, segments: pa.Table):
        segments = segments.sort_by("stretch")
        # The None separator never equals a word, so matches cannot cross segment boundaries.
        texts = [[*text.split(), None] for text in segments["text"].to_pylist()]
        self._stretches = segments["stretch"].to_numpy()
        self._bounds = lengths_to_offsets([len(words) for words in texts])
        self._automaton = SuffixAutomaton(word for words in texts for word in words)

    def repeats(self, probe: dict, min_words: int) -> Iterator[dict]:
        """Yield the probe segment's maximal spans that match earlier corpus text in this shard."""
        first, last = probe["first"], probe["last"]
        left_index, right_index = self._stretches.searchsorted(
            [probe["stretch"], probe["stretch"] + 1]
        )
        limit = int(self._bounds[left_index])
        is_in_shard = right_index > left_index
        limits = (
            range(limit + first, limit + last)
            if is_in_shard
            else [limit] * (last - first)
        )
        words = probe["text"].split()[first:last]
        lengths = np.array(self._automaton.matching_statistics(words, limits))
        is_maximal = np.diff(lengths, append=0) <= 0
        for position in np.flatnonzero(is_maximal & (lengths >= min_words)).tolist():
            end = probe["start"] + first + position + 1
            yield {
                "key": probe["key"],
                "start": end - int(lengths[position]),
                "end": end,
            }


def find_repeated_spans(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return the ``key`` and duplicate ``spans`` (word index ranges) of each affected document."""
    segments = find_candidate_segments(
        docs.select(document_key().alias("key"), "text"), min_words
    )
    routes = materialize(route_segments(segments, min_words), "routes")
    layout = _assign_reference_shards(segments, routes, sharding)
    probes = materialize(
        join_findings(
            routes, F.col("source"), layout.withColumnRenamed("stretch", "key"), "inner"
        )
        .groupBy(
            "stretch",
            "shard",
            F.pmod(F.hash("stretch"), F.col("n_copies")).alias("copy"),
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last")),
        "probes",
    )
    is_broadcast = F.col("shard") < sharding.broadcast_shards
    broadcast_inputs = layout.filter(is_broadcast), probes.filter(is_broadcast)
    spans = _match_by_broadcast(segments, *broadcast_inputs, min_words)
    if not layout.filter(~is_broadcast).isEmpty():
        shuffle_inputs = layout.filter(~is_broadcast), probes.filter(~is_broadcast)
        spans = spans.union(_match_by_shuffle(segments, *shuffle_inputs, min_words))
    return merge_spans(spans)


def _assign_reference_shards(
    segments: DataFrame, routes: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Assign each source segment to a ``shard`` and compute that shard's replica count."""
    sizes = segments.select("stretch", "n_words")
    sources = (
        routes.join(sizes, "stretch")
        .groupBy(F.col("source").alias("stretch"))
        .agg(F.count("*").alias("n_readers"), F.sum("n_words").alias("demand"))
        .join(sizes, "stretch")
    )
    ranked_sources = running_sums(
        sources, [F.desc("n_readers"), "stretch"], filled=F.col("n_words")
    )
    shard_load = F.sum("demand").over(Window.partitionBy("shard"))
    return materialize(
        ranked_sources.withColumn(
            "shard", F.floor((F.col("filled") - 1) / sharding.shard_words)
        ).select(
            "stretch",
            "shard",
            F.ceil(shard_load / sharding.streamed_words).alias("n_copies"),
        ),
        "layout",
    )


def _match_by_broadcast(
    segments: DataFrame, layout: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    """Build the shards' automata in parallel, broadcast them, and match probes against them."""
    schema = arrow_schema(_SPAN_SCHEMA)

    def build_automaton(reference: pa.Table) -> pa.Table:
        automaton = cloudpickle.dumps(_Shard(reference))
        return pa.table({"shard": reference["shard"][:1], "automaton": [automaton]})

    shards = segments.join(F.broadcast(layout), "stretch").groupBy("shard")
    automata_df = shards.applyInArrow(build_automaton, "shard long, automaton binary")
    automata = segments.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))

    def match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in iter_blocks(batch)
            for row in block.to_pylist()
        )
        for shard_id, shard_probes in groupby(rows, itemgetter("shard")):
            shard = cloudpickle.loads(automata.value[shard_id])
            spans = [
                span
                for probe in shard_probes
                for span in shard.repeats(probe, min_words)
            ]
            yield pa.RecordBatch.from_pylist(spans, schema)

    return (
        probes.join(segments, "stretch")
        .sortWithinPartitions("shard")
        .mapInArrow(match_probes, _SPAN_SCHEMA)
    )


def _match_by_shuffle(
    segments: DataFrame, layout: DataFrame, probes: DataFrame, min_words: int
) -> DataFrame:
    """Shuffle each shard replica to the same task as its assigned probes and match them."""
    schema = arrow_schema(_SPAN_SCHEMA)

    def match_probes(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows.filter(rows["first"].is_null()))
        shard_probes = rows.filter(rows["first"].is_valid()).to_pylist()
        spans = [
            span for probe in shard_probes for span in shard.repeats(probe, min_words)
        ]
        return pa.Table.from_pylist(spans, schema)

    replica_id = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)).alias("copy")
    # Union in the reference segments as probes with a null range, so one join fetches all texts.
    probes_and_references = probes.unionByName(
        layout.select("stretch", "shard", replica_id), allowMissingColumns=True
    )
    return (
        probes_and_references.join(segments, "stretch")
        .groupBy("shard", "copy")
        .applyInArrow(match_probes, _SPAN_SCHEMA)
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add the counts ``n_words`` and ``n_removed``.

    A word is removed if it belongs to a sequence of ``min_words`` words that also starts earlier
    in the input, either in a document with a smaller id or earlier in the same document. Words are
    split on ASCII whitespace and compared exactly. Texts may be of any length.

    Whitespace in the remaining text is preserved, a text with every word removed becomes empty,
    and a null text stays null. Null ids sort last, and ties on id are broken by text hash.
    Duplicate rows count as one document and all get the same result. The counts overwrite existing
    columns with the same names. Empty input returns no rows.
    """
    spans_col = temp_column_name()
    with _eager_shuffle_cleanup(docs.sparkSession):
        repeated_spans = find_repeated_spans(docs, min_words, sharding)
        docs_with_spans = join_findings(
            docs, document_key(), repeated_spans.withColumnRenamed("spans", spans_col)
        )
    ddl = "text string, n_words long, n_removed long"
    deduplicated = block_column(_cut, ddl, text=F.col("text"), spans=F.col(spans_col))
    return with_fields(docs_with_spans, deduplicated).drop(spans_col)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once a step is materialized, rather than waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _cut(block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    texts = block["text"].cast(pa.binary()).to_pylist()
    n_removed = [0] * len(texts)
    for row, spans in enumerate(block["spans"].to_pylist()):
        if not spans:
            continue
        starts = (
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.byte_bounds[row]
        )
        starts = np.append(starts, len(texts[row]))
        offsets = [
            0,
            *(starts[span[field]] for span in spans for field in ("start", "end")),
            None,
        ]
        remaining_text = b"".join(
            texts[row][start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        texts[row] = (
            remaining_text.rstrip()
            if spans[-1]["end"] == words.counts[row]
            else remaining_text
        )
        n_removed[row] = sum(span["end"] - span["start"] for span in spans)
    text = pa.array(texts, pa.binary()).view(pa.string())
    return {"text": text, "n_words": words.counts, "n_removed": n_removed}
