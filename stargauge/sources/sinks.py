"""Text sinks and the output directory that lets a job reuse its results across runs."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.formats import join_fields
from stargauge.operators.relational import union_all, union_labelled
from stargauge.session import run_concurrently
from stargauge.sources.files import Paths, get_distinct_paths
from stargauge.sources.filesystem import Location

FINISHED_MARKER = "_FINISHED"
SUPERSEDED_FOLDER = "_superseded"

Writer = Callable[[str], None]


def write_delimited(rows: DataFrame, path: str, separator: str) -> None:
    """Write rows as unquoted lines without a header, preserving any sort order across files."""
    rows.select(join_fields(separator, *map(F.col, rows.columns))).write.text(path)


def read_outputs(spark: SparkSession, output_dir: str, *names: str) -> DataFrame:
    """Read the named text outputs in ``output_dir`` as ``(report, line)``."""
    dfs_by_name = {
        name: spark.read.text(f"{output_dir}/{name}", lineSep="\n") for name in names
    }
    return union_labelled(dfs_by_name, "report").withColumnRenamed("value", "line")


def input_signature(spark: SparkSession, *inputs: Paths, **options: object) -> str:
    """Return a fingerprint of the options and the input files' metadata.

    It changes when an option changes or a file is added, removed or rewritten. Inputs are
    identified by position, so swapping two of them also changes it.
    """

    def hash_file_metadata(input_index: int, paths: Paths) -> DataFrame:
        metadata_hash = F.xxhash64(
            F.lit(input_index), "path", "length", "modificationTime"
        )
        files_df = spark.read.format("binaryFile").load(get_distinct_paths(paths))
        return files_df.select(metadata_hash.cast("decimal(20,0)").alias("stamp"))

    hashes_df = union_all(
        hash_file_metadata(input_index, paths)
        for input_index, paths in enumerate(inputs)
    )
    return f"files={hashes_df.agg(F.sum('stamp')).first()[0]} options={sorted(options.items())}"


class OutputFolder:
    """The named outputs of one job, each in its own subdirectory.

    An output is complete once it has a marker file containing the job's signature, and later
    runs reuse it. Partial output from an interrupted run, or stale output from different input,
    is moved to ``_superseded`` before the output is rewritten. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, signature: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._signature = signature

    def path(self, name: str) -> str:
        return str(self._root / name)

    def is_finished(self, name: str) -> bool:
        """Return whether a run with the same input and options has completed the output."""
        marker = self._root / name / FINISHED_MARKER
        return marker.exists() and marker.read_text() == self._signature

    def produce(self, name: str, writer: Writer) -> None:
        """Call ``writer`` with the output's path, unless the output is already complete."""
        if self.is_finished(name):
            return
        output_dir = self._root / name
        if output_dir.exists():
            output_dir.move_to(
                self._root / SUPERSEDED_FOLDER / f"{name}-{uuid.uuid4().hex}"
            )
        writer(str(output_dir))
        (output_dir / FINISHED_MARKER).create_text(self._signature)

    def produce_all(self, writers: Mapping[str, Writer]) -> None:
        """Produce independent outputs concurrently. A failure does not cancel the other writes."""
        run_concurrently(
            self._spark,
            *(partial(self.produce, name, writer) for name, writer in writers.items()),
        )
