"""Write pages to WARC 1.1 files with one gzip member per record, and scan their records.

Tasks access files through Arrow filesystems, which support local, HDFS, S3 and GCS paths.
"""

import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.blocks import arrow_schema, iter_blocks, limit_batch_size
from stargauge.scratch import materialize

_GZIP, _GZIP_START = 31, b"\x1f\x8b\x08"
_READ_BYTES = 1 << 13
_ENTRIES_PER_BATCH = 4096
_MAX_HEADER_BYTES = 1 << 16
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d\r\n(?:[^\r\n]+\r\n)+\r\n")
_INDEX_SCHEMA = "file string, offset long, length long, page_id long, record_id string"


class Record(NamedTuple):
    """A WARC record or a corrupt byte range. The latter has ``is_sound=False`` and no id or URI."""

    offset: int
    length: int
    digest: bytes
    is_sound: bool
    record_id: str | None
    uri: str | None


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to a filesystem and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def encode_record(
    record_id: str, url: str | None, html: bytes | None, date: datetime
) -> bytes:
    """Encode a gzipped ``resource`` record.

    A null URL is written as ``about:blank``, and null HTML as an empty payload.
    """
    payload = html or b""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + payload + b"\r\n\r\n", 3, _GZIP
    )


def write_warc(
    pages: DataFrame, folders: Sequence[str], date: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write identical WARC files to each of ``folders`` and return an index of page locations.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. There is no shuffle: each task
    writes its own partition, rolling over to a new file after ``file_bytes`` of HTML. Each file is
    committed atomically, and a retried task writes identical bytes.

    Every row becomes one record with a unique id, including duplicates, very large rows and rows
    with nulls. Other columns are ignored regardless of name, and empty input produces no files.
    """
    limit_batch_size(pages.sparkSession)
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in iter_blocks(batch)
            for row in block.to_pylist()
        )
        for name, file_pages in groupby(
            _with_file_names(rows, file_bytes), itemgetter("file")
        ):
            with _open_replica_streams(folders, name) as streams:
                entries = (_append_record(streams, page, date) for page in file_pages)
                while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(entry_batch, schema)

    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.col("html").cast("binary").alias("text"),
    )
    return materialize(
        df.sortWithinPartitions(df.columns).mapInArrow(write_partition, _INDEX_SCHEMA),
        "index",
    )


def _with_file_names(pages: Iterator[dict], file_bytes: int) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    total_bytes = 0
    for page in pages:
        yield {
            **page,
            "file": f"pages-{partition_id:06}-{total_bytes // file_bytes:04}.warc.gz",
        }
        total_bytes += len(page["text"] or b"")


@contextmanager
def _open_replica_streams(
    folders: Sequence[str], name: str
) -> Iterator[list[BinaryIO]]:
    """Open a temporary file in each folder, and rename them to ``name`` once all are complete."""
    temp_name = f"_{uuid.uuid4().hex}"
    locations = [resolve_filesystem(folder) for folder in folders]
    with ExitStack() as stack:
        streams = []
        for fs, folder in locations:
            fs.create_dir(folder)
            streams.append(
                stack.enter_context(fs.open_output_stream(f"{folder}/{temp_name}"))
            )
        yield streams
    for fs, folder in locations:
        fs.move(f"{folder}/{temp_name}", f"{folder}/{name}")


def _append_record(streams: Sequence[BinaryIO], page: dict, date: datetime) -> dict:
    location = {
        "page_id": page["page_id"],
        "file": page["file"],
        "offset": streams[0].tell(),
    }
    record_key = " ".join(map(str, [page["url"], date, *location.values()]))
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    record = encode_record(record_id, page["url"], page["text"], date)
    for stream in streams:
        stream.write(record)
    return {**location, "length": len(record), "record_id": record_id}


def scan_records(
    stream: BinaryIO, size: int, start: int = 0, end: float = math.inf
) -> Iterator[Record]:
    """Yield records covering every byte of a file, buffering only a few kilobytes at a time.

    Digests are the SHA-256 of the stored bytes. After corruption, the scan resumes at the next
    valid record and reports the skipped bytes as one corrupt entry. The split from ``start`` to
    ``end`` contains the valid records that begin in it, plus any corrupt bytes following each.
    """
    offset = (
        _find_next_valid_offset(stream, start, min(end, size), size) if start else 0
    )
    while offset < size:
        record = _read_record(stream, offset) or _read_corrupt_record(
            stream, offset, size
        )
        if record.is_sound and offset >= end:
            return
        yield record
        offset += record.length


def _iter_chunks(
    stream: BinaryIO, start: int, end: float = math.inf
) -> Iterator[bytes]:
    stream.seek(start)
    while chunk := stream.read(min(_READ_BYTES, end - stream.tell())):
        yield chunk


def _read_record(stream: BinaryIO, offset: int) -> Record | None:
    """Return the record at ``offset``, or None if its checksum, header or length is invalid."""
    decompressor = zlib.decompressobj(_GZIP)
    digest = hashlib.sha256()
    head, length, decompressed_size = b"", 0, 0
    for chunk in _iter_chunks(stream, offset):
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        consumed = len(chunk) - len(decompressor.unused_data)
        digest.update(chunk[:consumed])
        head += decompressed[: _MAX_HEADER_BYTES - len(head)]
        length = length + consumed
        decompressed_size = decompressed_size + len(decompressed)
        if decompressor.eof:
            break
    if not (decompressor.eof and (header := _HEADER_PATTERN.match(head))):
        return None
    lines = (
        line.partition(":") for line in header[0].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if fields.get("content-length") != str(
        decompressed_size - header.end() - len(b"\r\n\r\n")
    ):
        return None
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return Record(offset, length, digest.digest(), True, *identifiers)


def _read_corrupt_record(stream: BinaryIO, offset: int, size: int) -> Record:
    end = _find_next_valid_offset(stream, offset + 1, size, size)
    digest = hashlib.sha256()
    for chunk in _iter_chunks(stream, offset, end):
        digest.update(chunk)
    return Record(offset, end - offset, digest.digest(), False, None, None)


def _find_next_valid_offset(stream: BinaryIO, start: int, end: int, size: int) -> int:
    """Return the offset of the first valid record in ``[start, end)``, or ``size`` if none."""
    for offset in range(start, end, _READ_BYTES):
        stream.seek(offset)
        overlapping_chunk = stream.read(
            min(_READ_BYTES, end - offset) + len(_GZIP_START) - 1
        )
        for match in re.finditer(_GZIP_START, overlapping_chunk):
            if _read_record(stream, offset + match.start()):
                return offset + match.start()
    return size
