"""Merge the partitions of a topic into a single ordered, replayable feed for screening.

A record's merge time is the running max of the broker timestamp in its partition, so it never decreases with offset.
The feed is ordered by merge time, partition and offset. A partition cannot deliver a record that sorts before its own
latest one, so the slowest partition's latest record is a low watermark: records up to and including it are final, and
the rest are buffered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.slices import Slices
from tillwatch.sources.messages import MESSAGE_SCHEMA
from tillwatch.sources.tables import Table
from tillwatch.streaming.schedule import Schedule
from tillwatch.workspace import materialize, release

FEED_SCHEMA = (
    f"{MESSAGE_SCHEMA}, partition_no int, record_offset bigint, merge_time timestamp"
)
_MERGE_ORDER = ("merge_time", "partition_no", "record_offset")


class TopicMerger:
    """Appends each record of a topic to ``feed`` exactly once, with a sequential ``msg_id`` starting at 0.

    ``partitions`` is the topic's partition count. An idle partition blocks the feed, since it cannot be distinguished
    from a lagging one.
    """

    def __init__(self, spark: SparkSession, location: str, partitions: int) -> None:
        self.partitions = partitions
        self.feed = Table(spark, location, FEED_SCHEMA, merge_parts=False)
        # Holds the buffered records, which have no ``msg_id`` yet, and the last record emitted from each partition.
        self._state = Table(spark, f"{location}/_merging", FEED_SCHEMA)

    def start(self, records: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start merging broker records, which may be delayed or duplicated but are ordered within a partition."""
        renamed_df = records.select(
            col("partition").alias("partition_no"),
            col("offset").alias("record_offset"),
            col("timestamp").alias("received_at"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )
        return schedule.each_batch(renamed_df, self.add)

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Buffer a micro-batch and emit the finalized records. State is written last, so retries are idempotent."""
        state_df = self._state.read()
        end_offsets = state_df.groupBy("partition_no").agg(
            F.max("record_offset").alias("end"), F.max("merge_time").alias("clock")
        )
        # Broadcast the end offsets, which have one row per partition regardless of the buffer size.
        # A shuffle join would put a whole topic partition in one task.
        new_df = materialize(
            batch_df.join(broadcast(end_offsets), "partition_no", "left")
            .filter(col("end").isNull() | (col("record_offset") > col("end")))
            .dropDuplicates(["partition_no", "record_offset"])
            .select(
                *batch_df.columns, greatest("received_at", "clock").alias("merge_time")
            ),
            "records",
        )
        timestamped_df = Slices.plan(
            new_df, ["partition_no"], ["record_offset"]
        ).running(new_df, {"merge_time": F.max})
        buffer_df = materialize(
            state_df.unionByName(timestamped_df, allowMissingColumns=True), "records"
        )
        latest_positions = buffer_df.groupBy("partition_no").agg(
            F.max(struct(*_MERGE_ORDER)).alias("place")
        )
        watermark = latest_positions.agg(
            when(count("*") >= self.partitions, F.min("place"))
        ).scalar()
        self._release(
            buffer_df.withColumn(
                "final", coalesce(struct(*_MERGE_ORDER) <= watermark, lit(False))
            ),
            label,
        )
        release(new_df, buffer_df)

    def finish(self) -> None:
        """Flush all buffered records. Only call this once the topic has ended and has been fully consumed."""
        self._release(
            self._state.read().withColumn("final", lit(True)),
            f"finish-{self._state.edition()}",
        )

    def _release(self, buffer_df: DataFrame, label: str) -> None:
        emitted_df = buffer_df.filter(col("msg_id").isNotNull())
        pending_df = buffer_df.filter(col("msg_id").isNull())
        ready_df = pending_df.filter("final").withColumn("msg_id", lit(1))
        last_id = coalesce(emitted_df.agg(F.max("msg_id")).scalar(), lit(-1))
        numbered_df = Slices.plan(ready_df, [], _MERGE_ORDER).running(
            ready_df, {"msg_id": F.sum}
        )
        appended_df = self.feed.append(
            numbered_df.withColumn("msg_id", col("msg_id") + last_id), label
        )
        last_emitted_df = top_n_per_key(
            appended_df.unionByName(emitted_df.drop("final")),
            ["partition_no"],
            [desc("msg_id")],
            1,
        )
        self._state.replace(
            last_emitted_df.unionByName(pending_df.filter(~col("final")).drop("final")),
            label=label,
        )
