"""Track the files a table has ingested so that ingestion is idempotent.

Files are identified by full path, so identical files from two feeds are both ingested. A file
whose size and modification time match the ledger is skipped without being read. Otherwise its
checksum is compared: an unchanged file is skipped, and one changed since ingestion is rejected.

The ledger is a table that is joined with the input listing. Neither is collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup
from stargauge.scratch import materialize
from stargauge.sources.files import Paths, get_distinct_paths
from stargauge.sources.lines import read_lines
from stargauge.sources.versioned import VersionedTable

_SCHEMA = "file_name string, size long, modified long, content string"
_FILE_METADATA_COLUMNS = ["file_name", "size", "modified"]

# Takes a session, paths and ``only``, a file metadata predicate. Returns rows with ``file_name``.
Reader = Callable[..., DataFrame]


class ChangedFileError(ValueError):
    """Raised when an input file's content has changed since it was ingested."""


@dataclass(frozen=True)
class NewFiles:
    """The files in ``offered`` that have not been ingested yet. Falsy when empty."""

    offered: Paths
    files: DataFrame
    n_files: int
    oldest: int

    @classmethod
    def of(cls, offered: Paths, files_df: DataFrame) -> "NewFiles":
        n_files, min_modified = files_df.agg(F.count("*"), F.min("modified")).first()
        return cls(offered, files_df, n_files, min_modified or 0)

    def __len__(self) -> int:
        return self.n_files

    def read(self, reader: Reader) -> DataFrame:
        """Read only these files, even if others have arrived since. Older files are not opened."""
        is_recent = F.unix_millis("_metadata.file_modification_time") >= self.oldest
        return self.own(reader(self.files.sparkSession, self.offered, only=is_recent))

    def own(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``file_name`` is one of these files."""
        return lookup(df, self.files.select("file_name"), ["file_name"], "left_semi")

    def missing_from(self, table: VersionedTable) -> "NewFiles":
        """Return the subset of these files that another ``table`` has not ingested."""
        if not table.exists():
            return self
        ingested_df = table.applied_files(_SCHEMA)
        return NewFiles.of(
            self.offered, self.files.join(ingested_df, "file_name", "left_anti")
        )


def new_files(table: VersionedTable, offered: Paths) -> NewFiles:
    """Return the text files in ``offered`` that ``table`` has not ingested."""
    ingested_df = table.applied_files(_SCHEMA)
    listing_df = table.spark.read.load(
        get_distinct_paths(offered), "binaryFile"
    ).select("_metadata.file_path", "length", F.unix_millis("modificationTime"))
    unmatched_df = listing_df.toDF(*_FILE_METADATA_COLUMNS).join(
        ingested_df, _FILE_METADATA_COLUMNS, "left_anti"
    )
    unmatched_df = materialize(
        unmatched_df.groupBy(_FILE_METADATA_COLUMNS).count(), "offered-files"
    )
    if duplicate := unmatched_df.filter(F.col("count") > 1).first():
        raise ValueError(f"{duplicate.file_name} is offered through more than one path")

    # The checksum is a sum of line hashes, so a file's splits can be hashed in parallel.
    checksum = (
        F.sum(F.xxhash64("line").cast("decimal(20,0)")).cast("string").alias("content")
    )
    checksums_df = (
        NewFiles.of(offered, unmatched_df)
        .read(read_lines)
        .groupBy("file_name")
        .agg(checksum)
    )
    recorded_df = ingested_df.select("file_name", F.col("content").alias("recorded"))
    compared_df = unmatched_df.join(checksums_df, "file_name").join(
        recorded_df, "file_name", "left"
    )
    compared_df = materialize(compared_df, "compared-files")
    if changed := compared_df.filter(F.col("content") != F.col("recorded")).first():
        raise ChangedFileError(f"{changed.file_name} has changed since it was taken in")
    return NewFiles.of(
        offered,
        compared_df.filter(F.isnull("recorded")).select(
            *_FILE_METADATA_COLUMNS, "content"
        ),
    )
