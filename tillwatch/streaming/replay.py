"""Run a streaming job over an archived feed, to reprocess it or to test a change."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, size
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.joins import estimate_size_bytes
from tillwatch.sources.folders import Folder
from tillwatch.streaming.feed import open_feed
from tillwatch.streaming.schedule import Schedule
from tillwatch.workspace import generate_unique_path

SEGMENTS_SETTING = "spark.tillwatch.replaySegments"
MIN_SEGMENTS = 2
# Limit the segment size per core, because each micro-batch is cached in memory while it is processed.
SEGMENT_BYTES_PER_CORE = 32 * 2**20
ARCHIVE_BYTES_PER_PARTITION = 16 * 2**20
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class Replay:
    """Splits an archive into segments by ``msg_id`` range and delivers them to a file source stream one at a time.

    Each segment is written by all tasks in parallel and needs no sorting: jobs order the rows within a micro-batch.
    """

    def __init__(self, archive: DataFrame, segments: int | None = None) -> None:
        self._spark = archive.sparkSession
        self._folder = Folder(self._spark, generate_unique_path(self._spark, "replay"))
        required_segments = math.ceil(
            estimate_size_bytes(archive)
            / SEGMENT_BYTES_PER_CORE
            / self._spark.sparkContext.defaultParallelism
        )
        segments = max(
            required_segments,
            segments or int(self._spark.conf.get(SEGMENTS_SETTING, str(MIN_SEGMENTS))),
        )
        msg_id = col("msg_id").cast("double")
        probabilities = [i / segments for i in range(1, segments)]
        bounds = (
            archive.select(msg_id.alias("place")).approxQuantile(
                "place", probabilities, 0.02 / segments
            )
            if probabilities
            else []
        )
        segment_index = size(
            F.filter(lit(bounds).cast("array<double>"), lambda bound: msg_id > bound)
        )
        segmented_df = archive.withColumn(
            "segment", lpad(segment_index.cast("string"), 6, "0")
        )
        segmented_df.write.partitionBy("segment").parquet(self._folder / "waiting")
        Folder(self._spark, self._folder / "arrived").create()
        self.stream = open_feed(_get_replay_session(archive), self._folder / "arrived")
        self.checkpoint = self._folder / "checkpoint"

    def deliveries(self) -> Iterator[DataFrame]:
        """Publish each segment to ``stream`` and yield its messages, with ``arrived_at`` taken just before publishing."""
        for name in Folder(self._spark, self._folder / "waiting").names():
            if name.startswith("segment="):
                arrived_at = lit(datetime.now(UTC))
                self._folder.rename(f"waiting/{name}", f"arrived/{name}")
                messages = self._spark.read.schema(self.stream.schema).parquet(
                    self._folder / f"arrived/{name}"
                )
                yield messages.withColumn("arrived_at", arrived_at)

    def run(self, start: Callable[[DataFrame, Schedule], StreamingQuery]) -> None:
        """Run the job until it catches up after each segment, restarting from its checkpoint every time."""
        for _ in self.deliveries():
            start(self.stream, Schedule(self.checkpoint)).awaitTermination()


def _get_replay_session(archive: DataFrame) -> SparkSession:
    """Return the archive's session, or a copy with fewer shuffle partitions if the archive is too small to fill them.

    Spark cannot coalesce the partitions of a stateful stream, and each one writes several files per micro-batch.
    """
    spark = archive.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(archive) // ARCHIVE_BYTES_PER_PARTITION,
    )
    if num_partitions >= int(spark.conf.get(_PARTITIONS_SETTING)):
        return spark
    replay_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - replay_session.conf.getAll.items():
        replay_session.conf.set(key, value)
    replay_session.conf.set(_PARTITIONS_SETTING, str(num_partitions))
    return replay_session
