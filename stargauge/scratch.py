"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stargauge.session import run_concurrently
from stargauge.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_scratch_dirs: dict[str, str] = {}


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_process_scratch_dir(spark: SparkSession) -> str:
    """Return this process's scratch directory, created on first use and deleted on exit."""
    shared_dir = get_shared_scratch_dir(spark)
    if shared_dir not in _process_scratch_dirs:
        process_dir = Location(spark, shared_dir) / f"stargauge-{uuid.uuid4().hex}"
        process_dir.create_until_exit()
        _process_scratch_dirs[shared_dir] = str(process_dir)
    return _process_scratch_dirs[shared_dir]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is valid until the application exits."""
    return f"{_get_process_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage once and return a DataFrame that reads the result.

    Besides truncating the lineage, this gives the planner accurate size statistics, so
    downstream joins broadcast the table only if it really is small.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, label))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that keeps only the latest iteration on disk."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration. DataFrames from earlier calls can no longer be read."""
        path = scratch_path(rows.sparkSession, self._label)
        checkpoint_df = _write_and_reload(rows, path)
        if self._latest:
            self._latest.remove()
        self._latest = Location(rows.sparkSession, path)
        return checkpoint_df


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently and return them under the same names."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    actions = (partial(materialize, df, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *actions), strict=True))
