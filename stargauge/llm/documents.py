"""Document keys and helpers for joining findings back to documents."""

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    StringType,
    StructType,
)

from stargauge.operators.joins import lookup
from stargauge.scratch import materialize

KEY_TYPE = "struct<is_unnamed: boolean, doc_id: long, text_hash: long>"
# Findings up to this in-memory size are broadcast to avoid shuffling the document text.
BROADCAST_BYTES = 48 << 20


def document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null ids.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same
    id and text are treated as one document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size in a Spark row, returning a plain int for fixed-size types."""
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
    if not isinstance(kind, ArrayType):
        return 8
    element_bytes = (
        1
        if kind.elementType == ByteType()
        else _estimate_value_bytes(value[0], kind.elementType)
    )
    if isinstance(element_bytes, Column):
        raise TypeError(f"the items of {kind.simpleString()} have no fixed size")
    return 32 + (element_bytes + 1 / 8) * F.zeroifnull(F.array_size(value))


def materialize_with_size_check(rows: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it is small enough to broadcast.

    Parquet can compress repeated values by an arbitrary factor, so the in-memory size is estimated
    during the write instead of being taken from the file size.
    """
    row_bytes = F.lit(_estimate_value_bytes(F.struct(*rows.columns), rows.schema))
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(row_bytes).alias("size")), label
    )
    return materialized_df, (observation.get["size"] or 0) <= BROADCAST_BYTES


def join_findings(
    docs: DataFrame, key: Column, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``findings``, which must have one row per key, to ``docs`` on ``key``.

    The findings are materialized and their size is estimated. If they are too large to broadcast,
    a shuffle join with salted hot keys is used. The columns of ``docs`` are wrapped in a struct to
    avoid name collisions during the join.
    """
    materialized_df, can_broadcast = materialize_with_size_check(findings, "findings")
    wrapped_df = docs.select(key.alias("key"), F.struct("*").alias("_document"))
    if can_broadcast:
        joined_df = wrapped_df.join(F.broadcast(materialized_df), "key", how)
    else:
        joined_df = lookup(wrapped_df, materialized_df, ["key"], how)
    added_cols = [name for name in joined_df.columns if name not in wrapped_df.columns]
    if not added_cols:
        return joined_df.select("_document.*")
    temp_col = temp_column_name()
    unwrapped_df = joined_df.select(
        "_document.*", F.struct(*added_cols).alias(temp_col)
    )
    return with_fields(unwrapped_df, F.col(temp_col)).drop(temp_col)
