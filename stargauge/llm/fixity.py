"""Audit replicas of a WARC collection using Merkle trees (Merkle, 1987).

A tree is built for each replica of each file. A leaf hashes the records that start in one offset
range, and an internal node hashes its children in order. Replicas are compared at the roots, and
only mismatched branches are traversed down to the records. The trees are materialized as tables,
so comparing them does not re-read the archives.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargauge.llm.blocks import arrow_schema
from stargauge.llm.documents import join_findings
from stargauge.llm.warc import resolve_filesystem, scan_records
from stargauge.operators.relational import union_all
from stargauge.scratch import materialize
from stargauge.sources.filesystem import Location

_RECORD_SCHEMA = """
    replica int, file string, split long, offset long, length long, digest binary,
    is_sound boolean, record_id string, uri string
"""
_RECORDS_PER_BATCH = 4096
_NODE_KEYS = ["file", "node"]


class MerkleForest(NamedTuple):
    """The Merkle trees for every replica of every file.

    ``levels`` is ordered from roots to leaves. Each level has the columns ``replica``, ``file``,
    ``node``, ``parent``, ``digest``, ``length`` and ``n_records``. In ``records``, ``parent``
    identifies the record's leaf node.
    """

    n_replicas: int
    levels: list[DataFrame]
    records: DataFrame


def build_forest(
    spark: SparkSession,
    replicas: Sequence[str],
    range_bytes: int = 1 << 16,
    fan_out: int = 32,
    height: int = 3,
    split_bytes: int = 128 << 20,
) -> MerkleForest:
    """Build a Merkle tree for every ``*.warc.gz`` under each directory in ``replicas``.

    Each task scans ``split_bytes``. A leaf covers ``range_bytes``, and there are ``height`` levels
    above the leaves. Nodes have at most ``fan_out`` children, except the root, which has no limit.
    Files are identified by their path relative to the replica directory. Empty files are treated
    as missing, as are all files of a replica whose directory does not exist.
    """
    files_df = union_all(
        _list_archive_files(spark, replica, directory)
        for replica, directory in enumerate(replicas)
    )
    split_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits_df = files_df.filter("size > 0").withColumn(
        "split", F.explode(split_offsets)
    )
    records_df = splits_df.repartition(max(splits_df.count(), 1)).mapInArrow(
        _make_scanner(split_bytes), _RECORD_SCHEMA
    )
    leaf_id = F.call_function("div", F.col("offset"), F.lit(range_bytes))
    records_df = _drop_nested_records(
        materialize(records_df.withColumn("parent", leaf_id), "records")
    )
    level_df = records_df.withColumns({"node": F.col("offset"), "n_records": F.lit(1)})
    levels = []
    for level in range(height + 1):
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        serialized = F.transform(
            children, lambda c: F.concat_ws(":", c["node"], F.hex(c["digest"]))
        )
        digest = F.unhex(F.sha2(F.concat_ws(" ", F.lit(level), serialized), 256))
        parent_id = F.call_function("div", F.col("node"), F.lit(fan_out))
        level_df = materialize(
            level_df.groupBy("replica", "file", F.col("parent").alias("above"))
            .agg(
                digest.alias("digest"),
                *(F.sum(n).alias(n) for n in ("length", "n_records")),
            )
            .withColumnRenamed("above", "node")
            .withColumn(
                "parent", parent_id if level < height - 1 else F.lit(0).cast("long")
            ),
            "level",
        )
        levels.insert(0, level_df)
    return MerkleForest(len(replicas), levels, records_df)


def _list_archive_files(spark: SparkSession, replica: int, directory: str) -> DataFrame:
    location = Location(spark, directory)
    if not location.exists():
        return spark.createDataFrame(
            [], "replica int, path string, size long, root string"
        )
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    return reader.load(directory, "binaryFile").select(
        F.lit(replica).alias("replica"),
        F.col("_metadata.file_path").alias("path"),
        F.col("length").alias("size"),
        F.lit(location.qualified()).alias("root"),
    )


def _make_scanner(split_bytes: int) -> Callable:
    schema = arrow_schema(_RECORD_SCHEMA)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(unquote(file["path"]))
            relative_path = path.removeprefix(resolve_filesystem(file["root"])[1])
            start = file["split"]
            metadata = {
                "replica": file["replica"],
                "file": relative_path.lstrip("/"),
                "split": start,
            }
            with filesystem.open_input_file(path) as stream:
                records = scan_records(stream, file["size"], start, start + split_bytes)
                rows = (metadata | record._asdict() for record in records)
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    return scan_splits


def _drop_nested_records(records_df: DataFrame) -> DataFrame:
    """Drop records that start inside a record from an earlier split, e.g. in a nested archive."""
    split_keys = ["replica", "file", "split"]
    file_window = Window.partitionBy("replica", "file").orderBy("split")
    overlaps_df = (
        records_df.groupBy(split_keys)
        .agg(
            F.min("offset").alias("start"),
            F.max(F.col("offset") + F.col("length")).alias("end"),
        )
        .withColumn(
            "taken",
            F.max("end").over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("start < taken")
        .select(F.struct(*split_keys).alias("key"), "taken")
    )
    joined_df = join_findings(records_df, F.struct(*split_keys), overlaps_df)
    return joined_df.filter(F.col("offset") >= F.zeroifnull("taken")).drop(
        "split", "taken"
    )


def _all_replicas_match(n_replicas: int) -> Column:
    return (F.count("*") == n_replicas) & (F.min("digest") == F.max("digest"))


def _filter_by_parents(parents_df: DataFrame, children_df: DataFrame) -> DataFrame:
    parent_keys_df = parents_df.select(F.struct(*_NODE_KEYS).alias("key"))
    return join_findings(
        children_df,
        F.struct("file", F.col("parent").alias("node")),
        parent_keys_df,
        "left_semi",
    )


def compare_roots(forest: MerkleForest) -> DataFrame:
    """Return ``is_intact`` and the maximum ``length`` and ``n_records`` for each ``file``."""
    return (
        forest.levels[0]
        .groupBy("file")
        .agg(
            _all_replicas_match(forest.n_replicas).alias("is_intact"),
            *(F.max(name).alias(name) for name in ("length", "n_records")),
        )
    )


def find_suspect_records(forest: MerkleForest) -> DataFrame:
    """Traverse down from mismatched roots and return the records under mismatched leaves."""
    mismatched_df = None
    for level_df in forest.levels:
        visited_df = (
            level_df
            if mismatched_df is None
            else _filter_by_parents(mismatched_df, level_df)
        )
        compared_df = visited_df.groupBy(_NODE_KEYS).agg(
            _all_replicas_match(forest.n_replicas).alias("agree")
        )
        mismatched_df = compared_df.filter(~F.col("agree"))
    return materialize(_filter_by_parents(mismatched_df, forest.records), "suspects")


def locate_damage(forest: MerkleForest) -> DataFrame:
    """Return one row for each damaged or missing record in each ``replica``.

    A record is *trusted* if it is valid (``is_sound``) and no other valid record at its offset
    appears in more replicas; ties go to the lowest replica index. Each row has the record's
    ``file``, ``offset``, ``length``, ``record_id`` and ``uri``, the replica to ``repair_from``,
    and a ``status``:

    - ``corrupt``: the replica has unreadable bytes at that offset.
    - ``altered``: the replica has a different valid record at that offset.
    - ``missing``: no record starts at that offset, e.g. in a truncated or missing file.
    - ``shifted``: the replica has the record at a different offset.

    Unreadable bytes where no trusted record starts are also reported as ``corrupt``, with a null
    ``repair_from``. Identical damage in all replicas produces equal roots and is not detected.
    """
    suspects_df = find_suspect_records(forest)
    versions_df = (
        suspects_df.filter("is_sound")
        .groupBy("file", "offset", "length", "digest", "record_id", "uri")
        .agg(F.sort_array(F.collect_list("replica")).alias("holders"))
    )
    for partition_col in ("digest", "offset"):
        rank_window = Window.partitionBy("file", partition_col).orderBy(
            F.size("holders").desc(), "holders"
        )
        versions_df = versions_df.withColumn("rank", F.rank().over(rank_window)).filter(
            "rank = 1"
        )
    all_replicas = F.sequence(F.lit(0), F.lit(forest.n_replicas - 1))
    expected_df = versions_df.withColumn(
        "replica", F.explode(F.array_except(all_replicas, "holders"))
    )

    join_keys = ["replica", "file", "offset"]
    digests_df = suspects_df.select(
        "replica", "file", "digest", F.lit(True).alias("is_held")
    ).distinct()
    actual_df = suspects_df.select(
        *join_keys, "is_sound", F.col("length").alias("found_length")
    )
    status = (
        F.when(F.col("is_held"), "shifted")
        .when(F.col("is_sound"), "altered")
        .when(~F.col("is_sound"), "corrupt")
        .otherwise("missing")
    )
    return (
        expected_df.join(digests_df, ["replica", "file", "digest"], "left")
        .join(actual_df, join_keys, "full")
        .filter(F.col("digest").isNotNull() | ~F.col("is_sound"))
        .select(
            *join_keys,
            F.coalesce("length", "found_length").alias("length"),
            status.alias("status"),
            "record_id",
            "uri",
            F.get("holders", 0).alias("repair_from"),
        )
    )


def audit_replicas(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Return the ``locate_damage`` rows plus one row with status ``intact`` per undamaged file.

    Directories without archives produce no rows. Records are hashed in full regardless of length,
    and records without an id or URI are still audited.
    """
    forest = build_forest(spark, replicas)
    intact_df = compare_roots(forest).filter("is_intact").select("file", "length")
    intact_df = intact_df.withColumns({"offset": F.lit(0), "status": F.lit("intact")})
    return locate_damage(forest).unionByName(intact_df, allowMissingColumns=True)
