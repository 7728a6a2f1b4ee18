"""Row filters, projections and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, in a form that allows predicate pushdown."""
    return reduce(lambda df, name: df.filter(F.col(name).isNotNull()), columns, rows)


def drop_blank_values(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or empty."""
    return rows.filter(F.col(column) != "")


def filter_by_label(rows: DataFrame, column: str, *labels: str) -> DataFrame:
    """Keep rows where ``column`` is in ``labels``. Matching is case- and whitespace-sensitive."""
    return rows.filter(F.col(column).isin(*labels))


def project_columns(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, which maps old names to new names."""
    return rows.select(*(F.col(old).alias(new) for old, new in column_mapping.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(F.lit(label).alias(column), "*") for label, df in dfs.items()
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    The optimizer pushes a filter through a projection by inlining the projected expression
    at every reference. It does not push such a filter through a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
