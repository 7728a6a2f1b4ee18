"""Deterministic sampling."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**32


def sample_parquet_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table with probability ``fraction``, without a shuffle.

    Selection hashes the row index and the file path relative to the table root, so duplicate
    rows are sampled independently. Unlike ``DataFrame.sample``, it does not depend on how the files
    are split into tasks, so the sample is the same on a cluster of any size.
    """
    files = df.inputFiles()
    root = os.path.commonprefix(files).rpartition("/")[0]
    depth = max((file.count("/") - root.count("/") for file in files), default=1)
    relative_path = F.substring_index("_metadata.file_path", "/", -depth)
    row_hash = F.xxhash64(F.lit(seed), relative_path, "_metadata.row_index")
    return df.filter(F.pmod(row_hash, F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE)
