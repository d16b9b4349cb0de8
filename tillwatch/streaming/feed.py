"""Kafka and file sources for raw messages. Both produce ``msg_id``, ``received_at`` and ``payload``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft

from tillwatch.sources.messages import MESSAGE_SCHEMA

# A message id packs the Kafka partition number into this many low bits, with the offset above them.
PARTITION_BITS = 16
# The subset of Kafka record columns that is used.
RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"
_SERVER = r"(?:[\w.-]+|\[[0-9A-Fa-f:]+\]):[0-9]+"
_BROKER_ADDRESS = re.compile(
    rf"kafka://({_SERVER}(?:,{_SERVER})*)/([\w.-]{{1,249}})", re.ASCII
)


def open_feed(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from ``kafka://host:port,host:port/topic`` or from a folder of incoming Parquet files.

    ``options`` are passed to the stream reader, e.g. ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``. A card's
    messages are ordered only if they share a topic partition or their files arrive in order; otherwise see ``topic``.
    """
    if _is_broker(source):
        return from_broker_records(open_records(spark, source, options))
    return _open_folder(spark, source, MESSAGE_SCHEMA, options)


def open_records(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream Kafka records from a topic or a folder of stored records. Fail fast on a malformed Kafka URL."""
    if not _is_broker(source):
        return _open_folder(spark, source, RECORD_SCHEMA, options)
    url_match = _BROKER_ADDRESS.fullmatch(source)
    if not url_match or any(
        int(server.rpartition(":")[2]) not in range(1, 2**16)
        for server in url_match[1].split(",")
    ):
        raise ValueError(
            f"Expected kafka://host:port[,host:port]/topic, not {source!r}"
        )
    kafka_options = {
        **(options or {}),
        "kafka.bootstrap.servers": url_match[1],
        "subscribe": url_match[2],
    }
    return spark.readStream.format("kafka").options(**kafka_options).load()


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` is deterministic and increases within a topic partition."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def _is_broker(source: str) -> bool:
    return source.startswith("kafka:")


def _open_folder(
    spark: SparkSession, folder: str, schema: str, options: Mapping[str, str] | None
) -> DataFrame:
    return (
        spark.readStream.options(**(options or {}))
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )
