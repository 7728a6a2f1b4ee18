"""Top-k selections, ranks and running sums that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``. Each task emits only its local top ``k``."""
    return rows.orderBy(*order).limit(k)


def top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``; ties never add extra rows.

    Spark also applies the limit before the shuffle, so even a very large group contributes only
    ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def running_sums(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = (), **counts: Column
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``counts``.

    A running sum of 1 gives the rank. ``order`` must have no ties within a group. The rows are
    range-partitioned evenly; each partition is summed independently and then offset by the
    group's total from the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*by) if by else F.lit(0),
                **{name: value.cast("long") for name, value in counts.items()},
            }
        ),
        "slices",
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        f"_carried_{name}": F.sum(name).over(preceding_window) for name in counts
    }
    # Only a partition's first group can start in an earlier one, so each yields at most one row.
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumns(offset_cols)
        .drop(*counts)
        .dropna(subset=list(offset_cols))
    )
    window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(name).over(window) + F.zeroifnull(f"_carried_{name}")
        for name in counts
    }
    return (
        partitioned.join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(sums)
        .select(*rows.columns, *counts)
    )
