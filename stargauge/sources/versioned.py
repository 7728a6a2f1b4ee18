"""A versioned Parquet table with atomic commits, so an interrupted job leaves no partial update.

Every commit writes a new directory under ``data`` and then adds a numbered manifest under
``versions`` that lists the table's data directories. Until that manifest exists, readers see the
previous version. Concurrent writers are not supported.

A keyed table is hash-bucketed on its first key column, with the bucket count determined by the
table size. An upsert reads and rewrites only the buckets that contain its keys.
"""

import dataclasses
import json
import math
import uuid
from collections import Counter
from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.operators.aggregates import max_row_by_key
from stargauge.operators.joins import filter_by_keys, keep_matching
from stargauge.operators.sizing import estimate_size_bytes, fits_broadcast
from stargauge.sources.filesystem import Location

# Optional boolean tombstone column for rows passed to ``upsert``; true deletes the row's key.
DELETED = "_deleted"
MAX_CHANGE_FOLDERS = 16
BUCKET_BYTES = 1 << 30
_BUCKET = "_bucket"


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    keys: Sequence[str] = ()
    n_buckets: int = 1
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    ledger: Sequence[str] = ()
    note: dict | None = None

    def but(self, **fields: object) -> "_Version":
        return dataclasses.replace(self, **fields)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.n_buckets))

    def only(self, bucket_ids: Container[int]) -> "_Version":
        return self.but(
            base=[
                folder for folder in self.base if _parse_bucket_id(folder) in bucket_ids
            ],
            changes=[
                folder
                for folder in self.changes
                if _parse_bucket_id(folder) in bucket_ids
            ],
        )


class VersionedTable:
    """A table snapshot taken when it is opened, plus any commits made through this instance.

    A commit can include ``note`` metadata, such as a streaming batch ID, and a DataFrame of the
    source ``files`` it ingests. Both are committed atomically with the data, so a restarted job
    can tell what it has already processed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        versions = [
            int(name) for name in (self._root / "versions").names() if name.isdigit()
        ]
        self._head = self._load(max(versions)) if versions else _Version()

    def exists(self) -> bool:
        return self._head.number > 0

    def signature(self) -> str:
        """Return a snapshot identifier that changes with every commit."""
        return f"table={self._root.qualified()} version={self._head.number}"

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        return self._head.note or {}

    def applied_files(self, schema: str) -> DataFrame:
        """Read the ``files`` recorded by all commits so far, using the DDL ``schema``."""
        return self._scan(schema, self._head.ledger)

    def read(
        self, keys_df: DataFrame | None = None, or_more: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys_df``.

        ``keys_df`` must have distinct rows and the first key column; other keys are optional.

        ``or_more`` allows a superset of those keys. It requires a table with unique keys and is
        meant for callers that join or group on them anyway. Other keys are then filtered out only
        where that needs no shuffle, and each file is scanned once.
        """
        snapshot = self._head
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self._root}")
        if keys_df is not None and snapshot.n_buckets > 1:
            matched_buckets = keys_df.select(snapshot.bucket()).distinct().collect()
            snapshot = snapshot.only({bucket for (bucket,) in matched_buckets})
        if or_more and keys_df is not None and not fits_broadcast(keys_df):
            keys_df = None
        return self._rows(snapshot, keys_df, by_key=or_more)

    def read_if_exists(
        self, keys_df: DataFrame | None = None, or_more: bool = False
    ) -> DataFrame | None:
        """Like ``read``, but return ``None`` if the table has no commits yet."""
        return self.read(keys_df, or_more) if self.exists() else None

    def replace(
        self, rows: DataFrame, note: dict | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current snapshot.

        Pass ``keys`` if the table will later be updated with ``upsert``.
        """
        self._commit(self._with_only(rows, keys), note)

    def append(self, rows: DataFrame, files: DataFrame | None = None) -> None:
        """Append ``rows`` without reading the existing data."""
        if self._head.keys:
            raise ValueError(f"{self._root} is kept by key; use upsert")
        base = [*self._head.base, *self._write(rows)]
        self._commit(
            self._head.but(schema=rows.schema.jsonValue(), base=base), files=files
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        note: dict | None = None,
        files: DataFrame | None = None,
    ) -> None:
        """Insert, update or delete one row per key, using null-safe key matching.

        This is merge-on-read: only ``rows`` is written, and ``read`` merges it with existing data.
        A bucket is compacted once it has more than ``MAX_CHANGE_FOLDERS`` change directories.
        """
        if not self.exists():
            self._commit(self._with_only(_drop_tombstones(rows), keys), note, files)
            return
        if self._head.keys and list(self._head.keys) != list(keys):
            raise ValueError(
                f"{self._root} is kept by {self._head.keys}, not by {keys}"
            )
        staged = self._head.but(keys=keys)
        staged = staged.but(changes=[*staged.changes, *self._write(rows, staged)])
        n_changes = Counter(map(_parse_bucket_id, staged.changes))
        if to_compact := {
            bucket for bucket, n in n_changes.items() if n > MAX_CHANGE_FOLDERS
        }:
            compacted = self._write(self._rows(staged.only(to_compact)), staged)
            remaining = staged.only(set(range(staged.n_buckets)) - to_compact)
            staged = self._in_enough_buckets(
                remaining.but(base=[*remaining.base, *compacted])
            )
        self._commit(staged, note, files)

    def compact(self) -> None:
        """Compact the data and file ledger, preserving commit metadata so a stream can resume."""
        staged = self._with_only(self.read(), self._head.keys)
        files = (
            self.spark.read.parquet(*self._paths(staged.ledger))
            if staged.ledger
            else None
        )
        self._commit(staged.but(ledger=()), self.last_note(), files)

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by this version, for a retention job to delete."""
        referenced = {*self._head.base, *self._head.changes, *self._head.ledger}
        bucketed = {folder.partition("/")[0] for folder in referenced} - referenced
        data_dir = self._root / "data"
        top_level = [name for name in data_dir.names() if name not in bucketed]
        buckets = [
            bucket for name in sorted(bucketed) for bucket in self._buckets_in(name)
        ]
        return self._paths(
            [folder for folder in top_level + buckets if folder not in referenced]
        )

    def _rows(
        self, version: _Version, keys_df: DataFrame | None = None, by_key: bool = False
    ) -> DataFrame:
        """Merge changes into the base with an anti join, or one shuffle of both if ``by_key``."""

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            return rows if keys_df is None else keep_matching(rows, keys_df)

        schema = StructType.fromJson(version.schema)
        base = apply_key_filter(self._scan(schema, version.base))
        if not version.changes:
            return base
        change_schema = StructType.fromJson(version.schema).add(DELETED, "boolean")
        number = F.regexp_extract("_metadata.file_path", r".*/(\d{8})-", 1)
        changes = apply_key_filter(
            self._scan(change_schema, version.changes).withColumn("_order", number)
        )
        value_cols = [name for name in change_schema.names if name not in version.keys]
        if by_key:
            # Duplicate keys are rare, so map-side aggregation would only add a sort.
            combined = base.unionByName(changes, allowMissingColumns=True).repartition(
                *version.keys
            )
            latest = max_row_by_key(combined, version.keys, ["_order", *value_cols])
            return _drop_tombstones(latest).select(*schema.names)
        unchanged = filter_by_keys(base, changes, version.keys, "left_anti")
        if len(version.changes) > len(set(map(_parse_bucket_id, version.changes))):
            changes = max_row_by_key(changes, version.keys, ["_order", *value_cols])
        return unchanged.unionByName(_drop_tombstones(changes).select(*schema.names))

    def _with_only(self, rows: DataFrame, keys: Sequence[str]) -> _Version:
        schema = rows.schema.jsonValue()
        base = self._write(rows)
        staged = self._head.but(
            schema=schema, keys=keys, n_buckets=1, base=base, changes=()
        )
        return self._in_enough_buckets(staged) if keys else staged

    def _in_enough_buckets(self, staged: _Version) -> _Version:
        """Rebucket the table if its average bucket exceeds twice the target size."""
        size_bytes = estimate_size_bytes(
            self._scan(StructType.fromJson(staged.schema), staged.base)
        )
        if size_bytes <= 2 * BUCKET_BYTES * staged.n_buckets:
            return staged
        rebucketed = staged.but(n_buckets=math.ceil(size_bytes / BUCKET_BYTES))
        return rebucketed.but(
            base=self._write(self._rows(staged), rebucketed), changes=()
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [str(self._root / "data" / folder) for folder in folders]

    def _scan(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _write(self, rows: DataFrame, layout: _Version = _Version()) -> list[str]:
        folder = f"{self._head.number + 1:08d}-{uuid.uuid4().hex}"
        [path] = self._paths([folder])
        if layout.n_buckets == 1:
            rows.write.parquet(path)
            return [folder]
        bucketed = rows.withColumn(_BUCKET, layout.bucket()).hint("rebalance", _BUCKET)
        bucketed.write.partitionBy(_BUCKET).parquet(path)
        return self._buckets_in(folder)

    def _buckets_in(self, folder: str) -> list[str]:
        names = (self._root / "data" / folder).names()
        return [f"{folder}/{name}" for name in names if name.startswith(f"{_BUCKET}=")]

    def _version_file(self, number: int) -> Location:
        return self._root / "versions" / f"{number:08d}"

    def _load(self, number: int) -> _Version:
        return _Version(**json.loads(self._version_file(number).read_text()))

    def _commit(
        self, staged: _Version, note: dict | None = None, files: DataFrame | None = None
    ) -> None:
        ledger = (
            staged.ledger if files is None else [*staged.ledger, *self._write(files)]
        )
        version = staged.but(number=self._head.number + 1, note=note, ledger=ledger)
        self._version_file(version.number).create_text(
            json.dumps(dataclasses.asdict(version))
        )
        self._head = version


def _parse_bucket_id(folder: str) -> int:
    return int(folder.partition("=")[2] or 0)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    if DELETED not in rows.columns:
        return rows
    return rows.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)
