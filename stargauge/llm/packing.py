"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open
sequences by remaining capacity and places each piece to minimise the sum of the squared counts.
This keeps many gap sizes available, so later pieces tend to fill one exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.blocks import (
    BATCH_BYTES,
    arrow_schema,
    iter_blocks,
    limit_batch_size,
    to_batch,
)
from stargauge.llm.tokenizing import Encoder, read_vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
# A batch includes the row that reaches the size limit, so it can slightly exceed that limit.
_TOKENIZER_BLOCK_BYTES = 2 * BATCH_BYTES
_PIECES_PER_BATCH = 1024
_SEQUENCES_PER_POOL = 1 << 36


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to sequences of at most ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_open = np.zeros(capacity + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset.

        A new sequence is opened only if the piece fits in no other. Ties go to the smallest gap.
        """
        gaps = np.flatnonzero(self._n_open[length:]) + length
        if len(gaps):
            old_gap_delta = 1 - 2 * self._n_open[gaps]
            new_gap_delta = np.where(
                gaps > length, 2 * self._n_open[gaps - length] + 1, 0
            )
            gap = int(gaps[np.argmin(old_gap_delta + new_gap_delta)])
            sequence = self._open[gap].pop()
            self._n_open[gap] -= 1
        else:
            gap, sequence = self._capacity, self.n_sequences
            self.n_sequences += 1
        if gap > length:
            self._open[gap - length].append(sequence)
            self._n_open[gap - length] += 1
        return sequence, self._capacity - gap


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its sequence and offset.

    Each document is encoded as its token ids plus ``eos_id``, so a null or empty text yields just
    that id. Only documents longer than ``capacity`` are split: the first piece holds the remainder
    and the rest are full length. The output columns are ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset``. Rows with null or duplicate ids are packed too. Other columns
    are ignored regardless of name, and empty input returns no rows.

    Pieces are hash-partitioned into pools, each covering about ``pool_bytes`` of text. One task
    packs each pool in descending order of length, breaking ties by id.
    """
    limit_batch_size(docs.sparkSession)
    driver_encoder = Encoder(read_vocabulary(tokenizer_file))
    shuffle_dtype = "<u2" if max(driver_encoder.highest_id, eos_id) < 1 << 16 else "<u4"
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(driver_encoder)
    )
    piece_schema = arrow_schema(_PIECE_SCHEMA)
    packed_schema = arrow_schema(_PACKED_SCHEMA)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, pieces = None, []
        for block in (
            b for batch in batches for b in iter_blocks(batch, _TOKENIZER_BLOCK_BYTES)
        ):
            encoder = encoder or cloudpickle.loads(encoder_broadcast.value)
            encoded = encoder.encode(block["text"])
            for doc_id, ids in zip(block["doc_id"].to_pylist(), encoded, strict=True):
                pieces += _split_document(
                    doc_id, np.append(ids, eos_id).astype(shuffle_dtype), capacity
                )
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pieces, piece_schema)
                    pieces = []
        yield pa.RecordBatch.from_pylist(pieces, piece_schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            sequences, offsets = np.array(
                [packer.place(n) for n in batch["length"].to_pylist()]
            ).T
            ids = (
                np.frombuffer(buffer, shuffle_dtype)
                for buffer in batch["ids"].to_pylist()
            )
            columns = {
                **dict(zip(batch.schema.names, batch.columns, strict=True)),
                "ids": [piece_ids.astype("<u4").tobytes() for piece_ids in ids],
                "sequence_id": batch["first_sequence"].to_numpy() + sequences,
                "offset": offsets,
            }
            yield to_batch(columns, packed_schema)

    doc_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    n_pools = math.ceil((docs.agg(F.sum(doc_bytes)).first()[0] or 1) / pool_bytes)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Salt with the partition id to spread duplicate rows; it is stable across task retries.
    pool = F.pmod(
        F.xxhash64("doc_id", "piece", "length", F.spark_partition_id()), F.lit(n_pools)
    )
    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("pool", pool.cast("int"))
        .repartitionById(n_pools, "pool")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids")
        .withColumn("first_sequence", F.col("pool") * F.lit(_SEQUENCES_PER_POOL))
        .mapInArrow(pack_partition, _PACKED_SCHEMA)
    )


def _split_document(
    doc_id: int | None, ids: np.ndarray, capacity: int
) -> Iterator[dict]:
    first_length = (len(ids) - 1) % capacity + 1
    for piece, end in enumerate(range(first_length, len(ids) + 1, capacity)):
        start = max(end - capacity, 0)
        yield {
            "doc_id": doc_id,
            "piece": piece,
            "start": start,
            "length": end - start,
            "ids": ids[start:end].tobytes(),
        }


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into ``ids``, ``doc_ids`` and ``offsets`` per sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
