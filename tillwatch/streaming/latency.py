"""Latency from message arrival to stored verdict when screening runs continuously."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import Table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import ScreeningJob
from tillwatch.workspace import generate_unique_path

# Start each micro-batch as soon as the previous one finishes.
ZERO_TRIGGER_INTERVAL = "0 seconds"
DELIVERIES = 8


class DecisionLog:
    """A ``ScreeningJob`` sink that logs a timestamp once each verdict is stored and its card's state is updated."""

    SCHEMA = "msg_id bigint, status string, received_at timestamp, stored_at timestamp"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location, self.SCHEMA)

    def __call__(self, verdicts: DataFrame, label: str) -> None:
        self.table.append(
            verdicts.withColumn("stored_at", lit(datetime.now(UTC))), label
        )


def with_latency(decisions: DataFrame, arrival_col: str = "received_at") -> DataFrame:
    """Add ``delay_ms``, the latency in milliseconds from ``arrival_col`` to ``stored_at``."""
    return decisions.withColumn(
        "delay_ms", unix_millis("stored_at") - unix_millis(arrival_col)
    )


def stream_decision_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed without restarts and return each message's verdict and wall-clock latency until it was stored.

    The archived ``received_at`` is historical, so latency is measured from when a message is delivered to the stream.
    """
    dataset = Dataset(spark, data_dir)
    decision_log = DecisionLog(spark, generate_unique_path(spark, "decisions"))
    replay = Replay(dataset.feed, segments=DELIVERIES)
    arrivals = [
        dataset.feed.limit(0).select("msg_id", col("received_at").alias("arrived_at"))
    ]
    job = ScreeningJob.from_dataset(dataset, outputs=[decision_log])
    query = job.start(replay.stream, Schedule(replay.checkpoint, ZERO_TRIGGER_INTERVAL))
    try:
        for segment in replay.deliveries():
            arrivals.append(segment.select("msg_id", "arrived_at"))
            query.processAllAvailable()
    finally:
        query.stop()
    decisions = decision_log.table.read().join(
        reduce(DataFrame.union, arrivals), "msg_id"
    )
    return with_latency(decisions, "arrived_at").select(
        "msg_id", "status", "arrived_at", "stored_at", "delay_ms"
    )
