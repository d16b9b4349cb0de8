"""Feed monitoring and cleanup: volume and lag metrics, deduplication, and heavy-hitter detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import HOUR, seconds_between, utc_hour
from tillwatch.functions.rules import all_not_null
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.messages import FIELDS, TRANSACTION_SCHEMA, decode, is_complete
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule, cached, state_on_disk
from tillwatch.workspace import generate_unique_path

LATE_SECONDS = HOUR
HEALTH_SCHEMA = "hour_start timestamp, messages bigint, incomplete bigint, late bigint, ahead bigint, max_lag_seconds bigint"
FIRST_MESSAGE_SCHEMA = f"msg_id bigint, received_at timestamp, {TRANSACTION_SCHEMA}"

# Counters per kind. A count is underestimated by at most 1 / MAX_COUNTERS of that kind's messages.
MAX_COUNTERS = 1000
ITEM_COLUMNS = {"card": "card_id", "terminal": "pos_id", "postcode": "postcode"}
COUNTER_SCHEMA = "kind string, item string, messages bigint, kind_total bigint"


def health_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of feed health metrics, keyed by arrival hour."""
    return KeyedTable(spark, location, HEALTH_SCHEMA, ["hour_start"])


def start_feed_health(
    feed: DataFrame, schedule: Schedule, health: KeyedTable
) -> StreamingQuery:
    """Upsert hourly metrics into ``health``. State is one row per hour, so it needs no watermark and drops no late data."""
    lag = seconds_between("transaction_dt", "received_at")
    hourly_metrics = (
        decode(feed)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(~is_complete()).alias("incomplete"),
            count_if(lag > LATE_SECONDS).alias("late"),
            count_if(lag < 0).alias("ahead"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
    return schedule.each_update(hourly_metrics, health.upsert)


def first_message_table(spark: SparkSession, location: str) -> Table:
    """Return the table of deduplicated messages."""
    return Table(spark, location, FIRST_MESSAGE_SCHEMA)


def start_dropping_resends(
    feed: DataFrame, schedule: Schedule, first_messages: Table
) -> StreamingQuery:
    """Append each transaction's first message to ``first_messages``, dropping duplicates however late they arrive.

    This uses an aggregation because ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle bursts
    of duplicates without partial aggregation. The state holds every transaction, so it is kept on disk.
    """
    transactions = (
        decode(feed)
        .filter(is_complete())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*FIELDS)
        .agg(
            F.min("msg_id").alias("msg_id"),
            min_by("received_at", "msg_id").alias("received_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    with state_on_disk(feed.sparkSession):
        return schedule.each_update(
            transactions.filter("is_new"), first_messages.append
        )


def counter_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the frequent-items summary table, with at most ``MAX_COUNTERS`` rows per kind."""
    return KeyedTable(spark, location, COUNTER_SCHEMA, ["kind"])


def start_counting_items(
    feed: DataFrame, schedule: Schedule, counters: KeyedTable
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of the feed's cards, terminals and postcodes in ``counters``.

    Each batch's counts are added to the summary, and the count at rank ``MAX_COUNTERS`` is subtracted from all
    retained counters (Agarwal et al., "Mergeable summaries", 2012).
    """
    wide_df = decode(feed).select(
        *(
            col(column).cast("string").alias(kind)
            for kind, column in ITEM_COLUMNS.items()
        )
    )
    items = wide_df.unpivot([], list(ITEM_COLUMNS), "kind", "item").filter(
        all_not_null("item")
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        with cached(
            batch.groupBy("kind", "item").agg(count("*").alias("messages"))
        ) as batch_counts:
            counters.upsert(_merge_summary(counters.read(), batch_counts), label)

    return schedule.each_batch(items, merge_batch)


def _merge_summary(summary: DataFrame, batch_counts: DataFrame) -> DataFrame:
    previous_totals = summary.select(
        "kind", col("kind_total").alias("messages")
    ).distinct()
    totals = _sum_message_counts(
        batch_counts, previous_totals, "kind"
    ).withColumnRenamed("messages", "kind_total")
    merged_counts = _sum_message_counts(batch_counts, summary, "kind", "item")
    top_items = top_n_per_key(
        merged_counts, ["kind"], [desc("messages"), "item"], MAX_COUNTERS, rank="rank"
    )
    decrement = F.max(
        when(col("rank") == MAX_COUNTERS, col("messages")).otherwise(0)
    ).over(Window.partitionBy("kind"))
    return top_items.withColumn("messages", col("messages") - decrement).join(
        totals, "kind"
    )


def _sum_message_counts(
    new_counts: DataFrame, previous_counts: DataFrame, *keys: str
) -> DataFrame:
    combined = new_counts.select(*keys, "messages").union(
        previous_counts.select(*keys, "messages")
    )
    return combined.groupBy(*keys).agg(F.sum("messages").alias("messages"))


def find_heavy_hitters(summary: DataFrame) -> DataFrame:
    """Return all items with at least ``2 / MAX_COUNTERS`` of their kind's messages, and none below ``1 / MAX_COUNTERS``."""
    return summary.filter(col("messages") * MAX_COUNTERS >= col("kind_total"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, incomplete, late and future-dated message counts and the maximum lag per arrival hour."""
    health = health_table(spark, generate_unique_path(spark, "feed-health"))
    Replay(Dataset(spark, data_dir).feed).run(partial(start_feed_health, health=health))
    return health.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's complete messages, deduplicated by transaction."""
    first_messages = first_message_table(
        spark, generate_unique_path(spark, "first-messages")
    )
    Replay(Dataset(spark, data_dir).feed).run(
        partial(start_dropping_resends, first_messages=first_messages)
    )
    return first_messages.read()


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's most frequent cards, terminals and postcodes in bounded space."""
    counters = counter_table(spark, generate_unique_path(spark, "item-counters"))
    Replay(Dataset(spark, data_dir).feed).run(
        partial(start_counting_items, counters=counters)
    )
    return find_heavy_hitters(counters.read())
