"""Streaming query execution: checkpoint location, trigger interval and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Table

# Called with a micro-batch and its label, an idempotency key that stays the same when a failed batch is retried.
# Passing it to ``Table.append`` or ``KeyedTable.upsert`` applies the batch exactly once.
BatchHandler = Callable[[DataFrame, str], object]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as ``"5 seconds"`` the query keeps running; without one it stops once caught up.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on every micro-batch. An exception in the handler fails the batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a query with a new checkpoint cannot reuse old labels.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()

    def each_update(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a stateful query in update mode, passing the rows changed by each micro-batch to ``handler``."""

        def evaluate_and_handle(updates: DataFrame, label: str) -> None:
            # Force evaluation: Spark only commits state when the batch is computed, and ``handler`` skips batches
            # it has already processed.
            with cached(updates):
                updates.count()
                handler(updates, label)

        return self.each_batch(aggregated_df, evaluate_and_handle, output_mode="update")

    def append_each(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        table: Table,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each micro-batch and appends the result to ``table``.

        Unlike a stream-static join, ``transform`` can prefilter a large table by the keys in the batch.
        """

        def append_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                table.append(transform(batch_df), label)

        return self.each_batch(stream, append_batch)

    def has_progress(self, spark: SparkSession) -> bool:
        """Return whether a query has started a batch under this checkpoint."""
        return bool(Folder(spark, f"{self.checkpoint}/offsets").names())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries first started in this block, so state can exceed the executor heap."""
    previous_provider = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_SETTING, previous_provider)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
