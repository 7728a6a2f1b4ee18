"""Size estimation for broadcast and partitioning decisions."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.scratch import materialize

# Below this many bytes per core, file splits alone leave most cores idle.
SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Rows take tens of times more space in a hash table than in a compressed file.
_GROUPING_TASKS_PER_SPLIT = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file sizes and triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def with_reliable_size(aggregated: DataFrame) -> DataFrame:
    """Return the aggregate with a size estimate that is reliable for join planning.

    The planner assumes an aggregate is about as large as its input. Unless that is already small
    enough to broadcast, the aggregate is materialized, which often avoids shuffling the other side.
    """
    return (
        aggregated if fits_broadcast(aggregated) else materialize(aggregated, "summary")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def repartition_for_aggregation(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` for an aggregation with nearly as many groups as rows.

    By default, Spark partially aggregates a whole file split in one hash table, which barely
    reduces the shuffle. Scaling the partition count with the size of the source tables bounds the
    groups per task. Streams and tables that fit in one task are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if input_bytes >= sql_conf.defaultSizeInBytes():
        return rows.repartition(get_shuffle_partitions(spark), *keys)
    n_tasks = (
        input_bytes * _GROUPING_TASKS_PER_SPLIT / sql_conf.filesMaxPartitionBytes()
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        rows
        if n_tasks <= 1
        else rows.repartition(math.ceil(n_tasks / cores) * cores, *keys)
    )


@contextmanager
def partitions_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily cap the session's shuffle partitions based on the size of ``table``.

    Intended for streaming queries, where every state partition adds overhead to every micro-batch
    because Spark does not coalesce small ones. The cap is at least one partition per core.
    """
    spark = table.sparkSession
    original_partitions = get_shuffle_partitions(spark)
    partitions_by_size = estimate_size_bytes(table) // SMALL_INPUT_BYTES_PER_CORE
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    if target_partitions >= original_partitions:
        yield
        return
    spark.conf.set(_PARTITIONS_SETTING, target_partitions)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS_SETTING, original_partitions)


def repartition_if_small(table: DataFrame, rows_per_run: int = 128) -> DataFrame:
    """Repartition a small Parquet table across all cores before expensive per-row work.

    Rows are distributed in contiguous runs so that adjacent rows, which often share a key, can
    still be combined before the next shuffle. A large table has enough splits and is not shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(table) >= cores * SMALL_INPUT_BYTES_PER_CORE:
        return table
    run_id = F.floor(F.col("_metadata.row_index") / rows_per_run) + F.hash(
        "_metadata.file_size"
    )
    return table.repartitionById(cores, F.pmod(run_id, F.lit(cores)).cast("int"))
