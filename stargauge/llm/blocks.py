"""Helpers for running vectorized kernels on size-bounded blocks of text.

A kernel takes one block and returns its output columns by name. Texts are never split: a text
that exceeds the block size gets its own block.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.llm.arrays import is_run_start

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several copies of its batch outside the JVM heap. Spark reads the setting at
    execution time, so it must remain set on the session. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def iter_blocks(
    batch: pa.RecordBatch, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` that each hold about ``block_bytes`` of the ``text`` column."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    block_starts = np.flatnonzero(
        is_run_start(np.cumsum(sizes, dtype=np.int64) // block_bytes)
    )
    for start, end in pairwise([*block_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over the blocks of ``df``, which must have a ``text`` column."""
    limit_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                yield to_batch(kernel(block), schema)

    return df.mapInArrow(apply_kernel, ddl)


def block_column(
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
    **inputs: Column,
) -> Column:
    """Return a struct column computed by ``kernel`` from ``inputs``, which must include ``text``."""
    limit_batch_size(SparkSession.active())
    schema, names = arrow_schema(ddl), list(inputs)

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        blocks = iter_blocks(pa.record_batch(list(arrays), names), block_bytes)
        return pa.concat_arrays(
            [to_batch(kernel(b), schema).to_struct_array() for b in blocks]
        )

    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and runs it twice.
    return F.arrow_udf(apply_kernel, StructType.fromDDL(ddl)).asNondeterministic()(
        *inputs.values()
    )
