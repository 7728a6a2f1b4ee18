"""Shard a table by Hilbert curve order over several metadata dimensions.

Rows that are close on the curve are close in every dimension. Each shard, file and row group
therefore covers a narrow range of each dimension, enabling data skipping on any of them.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.documents import temp_column_name
from stargauge.operators.ranking import running_sums
from stargauge.scratch import materialize
from stargauge.session import run_concurrently

# Number of low bits that ``monotonically_increasing_id`` uses for the row number in a partition.
_ROW_BITS = 33


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point in ``coordinates``, shaped (dimensions, points).

    Uses the algorithm from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros((2, axes.shape[1]), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def quantise(df: DataFrame, dimension: Column, bits: int) -> Column:
    """Map each value to a quantile bucket, from 0 to ``2**bits - 1``, based on its midrank.

    Ranking keeps bucket sizes similar even for skewed values. Nulls map to bucket 0. Ranks are
    exact, and only each bucket's minimum value is collected to the driver.
    """
    values = df.select(dimension.alias("value")).filter(F.col("value").isNotNull())
    ranked = running_sums(
        values.groupBy("value").count(), ["value"], rank=F.col("count")
    )
    quantile = (F.col("rank") - F.col("count") / 2) / ranked.agg(
        F.sum("count")
    ).scalar()
    bucketed = ranked.select("value", F.floor(quantile * 2**bits).alias("cell"))
    bucket_edges = sorted(bucketed.groupBy("cell").agg(F.min("value")).collect())

    def build_binary_search(edges: list) -> Column:
        if len(edges) == 1:
            return F.lit(edges[0][0])
        lower = edges[: len(edges) // 2]
        upper = edges[len(edges) // 2 :]
        return F.when(
            dimension >= F.lit(upper[0][1]), build_binary_search(upper)
        ).otherwise(build_binary_search(lower))

    return build_binary_search([(0, None), *bucket_edges])


def shard_by_hilbert_curve(
    docs: DataFrame, dimensions: Sequence[Column | str], n_shards: int, bits: int = 6
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (zero-based position in the shard) to ``docs``.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. Dimensions
    may be of any orderable type. Ties are broken by text hash and then by ``doc_id``, so identical
    texts with the same curve index are adjacent. Rows with a skewed curve index are split across
    as many tasks as needed.

    Every row gets a unique slot, including duplicates, very long rows and rows with nulls.
    Overwrites existing columns with the same names. Empty input returns no rows.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("the dimensions must take from 1 to 63 bits together")
    spark = docs.sparkSession
    columns = [F.col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    coordinates = run_concurrently(
        spark,
        *(lambda column=column: quantise(docs, column, bits) for column in columns),
    )

    def compute_curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([axis.to_numpy() for axis in axes]), bits)
        )

    source_partition_col = temp_column_name()
    row_id_col = temp_column_name()
    sorted_docs = materialize(
        docs.withColumn(
            "curve_index", F.arrow_udf(compute_curve_index, "long")(*coordinates)
        )
        .withColumn(source_partition_col, F.spark_partition_id())
        .orderBy("curve_index", F.xxhash64("text"), "doc_id", source_partition_col)
        .withColumn(row_id_col, F.monotonically_increasing_id())
        .drop(source_partition_col),
        "ordered",
    )

    # Only one count per sorted partition is collected, regardless of the number of rows.
    partition_id = F.shiftright(row_id_col, _ROW_BITS)
    partition_sizes = dict(sorted_docs.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    rank = F.get(F.lit(np.array(offsets)), partition_id.cast("int")) + F.col(
        row_id_col
    ) % (1 << _ROW_BITS)
    total_rows = F.lit(max(offsets[-1], 1)).cast("long")
    shard = F.call_function("div", rank * n_shards, total_rows)
    first_rank = F.call_function(
        "div", shard * total_rows + (n_shards - 1), F.lit(n_shards)
    )
    return sorted_docs.withColumns(
        {"shard": shard.cast("int"), "slot": rank - first_rank}
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files in Hilbert curve order."""
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def file_ranges(table: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each dimension's min and max per ``file`` of a stored table, for file pruning."""
    ranges = (
        F.struct(F.min(dim).alias("min"), F.max(dim).alias("max")).alias(dim)
        for dim in dimensions
    )
    return table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*ranges)
