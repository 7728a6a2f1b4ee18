"""Persistence for DataFrame-backed models, which do not need to fit on a single machine."""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from stargauge.session import run_concurrently


@dataclass(frozen=True)
class TableModel:
    """Base class for models whose fields are all DataFrames."""

    def save(self, path: str) -> Self:
        """Write each table to a new ``<path>/<field>`` directory and return the reloaded model."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(iter(tables.values())).sparkSession
        writes = (
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )
