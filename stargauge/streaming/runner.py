"""Apply micro-batches to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stargauge.sources.versioned import VersionedTable

RESULT_TABLE = "current"


class TableUpdate(NamedTuple):
    """Specifies how a micro-batch updates one target table.

    ``rows`` is called with the batch and the table, which does not exist before the first batch.
    If ``keys`` is set, the result is upserted; otherwise it overwrites the table.
    """

    table: str
    rows: Callable[[DataFrame, VersionedTable], DataFrame]
    keys: Sequence[str] = ()


class StreamJob:
    """Manages a streaming query's checkpoint, output tables and trigger.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available
    input and stops. When restarted on the same directory, it resumes from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, interval: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = output_dir
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._query: StreamingQuery | None = None

    def table(self, name: str = RESULT_TABLE) -> VersionedTable:
        """Open the latest version of one of the job's tables."""
        return VersionedTable(self._spark, f"{self._folder}/{name}")

    def start(
        self,
        stream_df: DataFrame,
        updates: Sequence[TableUpdate],
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Start a query that runs ``transform`` on each batch, then applies ``updates`` in order.

        Each table commits the batch ID atomically with that batch's rows. When Spark replays a
        batch after a restart, tables that have already committed it are skipped.
        """
        tables = {update.table: self.table(update.table) for update in updates}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            transformed_df = transform(batch_df).persist()
            try:
                # A stateful query commits its state only if the whole batch is evaluated.
                transformed_df.count()
                for update in updates:
                    _apply_update_idempotently(
                        update, tables[update.table], transformed_df, batch_id
                    )
            finally:
                transformed_df.unpersist()

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/tables"
        )
        self._query = writer.trigger(**self._trigger).start()

    def wait(self) -> None:
        """Block until the query terminates, and raise if it failed."""
        try:
            self._query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the query. An interrupted batch is replayed on restart."""
        if self._query:
            self._query.stop()


def _apply_update_idempotently(
    update: TableUpdate, table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    last_batch_id = table.last_note().get("batch", -1)
    if last_batch_id == batch_id:
        return
    if last_batch_id != batch_id - 1:
        raise RuntimeError(
            f"table {update.table!r} ends with batch {last_batch_id} but the checkpoint is at {batch_id}"
        )
    rows = update.rows(batch_df, table)
    if update.keys:
        table.upsert(rows, update.keys, {"batch": batch_id})
    else:
        table.replace(rows, {"batch": batch_id})
