"""Streaming detection of card activity patterns: transaction bursts, spending sessions and card testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    last,
    lit,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    periods_since_epoch,
    seconds_between,
)
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import with_profile
from tillwatch.operators.slices import Slices
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.messages import FIELDS, TRANSACTION_SCHEMA, decode, is_complete
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule, cached
from tillwatch.workspace import generate_unique_path

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_TXNS = 3
# Messages whose event time and receive time differ by more than this are too late or misdated to count in a burst.
MAX_CLOCK_GAP_SECONDS = HOUR
BURST_SCHEMA = (
    "card_id string, window_start timestamp, txns bigint, total_amount bigint"
)

SESSION_GAP_SECONDS = 30 * MINUTE
SESSION_COLUMNS = (
    "card_id",
    "started_at",
    "ended_at",
    "messages",
    "total_amount",
    "max_amount",
)
SESSION_SCHEMA = (
    "card_id string, started_at timestamp, ended_at timestamp, messages bigint, total_amount bigint, "
    "max_amount bigint, absorbed boolean"
)

MAX_PROBE_AMOUNT = 100
PROBE_GAP_SECONDS = 30 * MINUTE
PROBE_SCHEMA = "card_id string, msg_id bigint, amount bigint, transaction_dt timestamp"
PROBED_SPEND_SCHEMA = "msg_id bigint, card_id string, amount bigint, probe_msg_id bigint, probe_amount bigint, gap_seconds bigint"


def burst_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of windows in which a card had at least ``BURST_TXNS`` transactions."""
    return KeyedTable(spark, location, BURST_SCHEMA, ["card_id", "window_start"])


class BurstDetector:
    """Upserts a window into ``bursts`` once it has ``BURST_TXNS`` distinct transactions, and on every later update.

    A watermark would drop messages from a lagging partition. Instead, the deduplication state and window totals are
    stored in tables under ``state_location``, so a message is counted regardless of when it is processed.
    """

    def __init__(self, bursts: KeyedTable, state_location: str) -> None:
        self.bursts = bursts
        self.seen = Table(
            bursts.spark, f"{state_location}/transactions", TRANSACTION_SCHEMA
        )
        self.windows = burst_table(bursts.spark, f"{state_location}/windows")

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start burst detection on a stream of raw messages."""
        time_diff_micros = F.abs(
            unix_micros("received_at") - unix_micros("transaction_dt")
        )
        valid_df = decode(feed).filter(
            is_complete()
            & (time_diff_micros <= MAX_CLOCK_GAP_SECONDS * MICROS_PER_SECOND)
        )
        return schedule.each_batch(valid_df.select(*FIELDS), self.add)

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate a micro-batch against earlier transactions and add the new ones to their window totals."""
        with cached(batch_df):
            seen_df = self.seen.lookup(batch_df.select("card_id", "transaction_dt"))
            new_df = self.seen.append(batch_df.distinct().subtract(seen_df), label)
        window_start = window("transaction_dt", BURST_WINDOW, BURST_SLIDE)["start"]
        deltas = new_df.select("card_id", window_start, lit(1), "amount").toDF(
            *self.windows.schema.names
        )
        combined_df = deltas.union(
            self.windows.lookup(deltas.select(*self.windows.key))
        )
        totals = combined_df.groupBy(*self.windows.key).agg(
            F.sum("txns").alias("txns"), F.sum("total_amount").alias("total_amount")
        )
        updates = self.windows.upsert(
            totals.join(deltas.select(*self.windows.key).distinct(), self.windows.key),
            label,
        )
        self.bursts.upsert(updates.filter(col("txns") >= BURST_TXNS), label)


class Sessionizer:
    """Incrementally maintains a table of spending sessions per card.

    ``session_window`` needs a watermark and would drop late messages. Here an arbitrarily late message can extend or
    merge stored sessions; a session merged into an earlier one is soft-deleted with the ``absorbed`` flag.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(
            spark, location, SESSION_SCHEMA, ["card_id", "started_at"]
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including open ones."""
        return self.table.read().filter(~col("absorbed")).select(*SESSION_COLUMNS)

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start sessionizing a stream of raw messages."""
        messages = (
            decode(feed)
            .filter(is_complete())
            .select("card_id", "amount", "transaction_dt")
        )
        return schedule.each_batch(messages, self.add)

    def add(self, messages: DataFrame, label: str) -> None:
        """Merge a micro-batch into the stored sessions.

        Messages are pre-aggregated into time buckets as long as the session gap, since messages in the same bucket
        always share a session. Even a hot card then has at most two rows per bucket.
        """
        buckets = (
            messages.groupBy(
                "card_id",
                periods_since_epoch("transaction_dt", SESSION_GAP_SECONDS).alias(
                    "period"
                ),
            )
            .agg(
                F.min("transaction_dt"),
                F.max("transaction_dt"),
                count("*"),
                F.sum("amount"),
                F.max("amount"),
            )
            .drop("period")
            .toDF(*SESSION_COLUMNS)
        )
        with cached(buckets):
            stored_df = (
                self.table.lookup(buckets.select("card_id"))
                .filter(~col("absorbed"))
                .select(*SESSION_COLUMNS)
            )
            intervals = buckets.withColumn("is_new", lit(True)).union(
                stored_df.withColumn("is_new", lit(False))
            )
            self.table.upsert(_changed_sessions(intervals), label)


def _changed_sessions(intervals: DataFrame) -> DataFrame:
    """Return the sessions containing new data, plus an ``absorbed`` tombstone for each superseded session start."""
    card_window = Window.partitionBy("card_id").orderBy("started_at", "is_new")
    gap = seconds_between(
        F.max("ended_at").over(card_window.rowsBetween(Window.unboundedPreceding, -1)),
        "started_at",
    )
    start_times = array_union(array("started_at"), "stored_starts")
    return (
        intervals.withColumn("opens", gap > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("opens").over(card_window))
        .groupBy("card_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
            F.max("is_new").alias("changed"),
            collect_list(when(~col("is_new"), col("started_at"))).alias(
                "stored_starts"
            ),
        )
        .filter("changed")
        .withColumn("start", explode(start_times))
        .withColumns(
            {"absorbed": col("start") != col("started_at"), "started_at": col("start")}
        )
    )


class ProbeDetector:
    """Detects card testing: a payment above the card's limit soon after its latest low-value payment (a probe)."""

    def __init__(self, location: str, profiles: DataFrame) -> None:
        spark = profiles.sparkSession
        self.profiles = profiles
        self.spends = Table(spark, f"{location}/spends", PROBED_SPEND_SCHEMA)
        self.last_probes = KeyedTable(
            spark, f"{location}/last-probes", PROBE_SCHEMA, ["card_id"]
        )

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start card testing detection on a stream of raw messages."""
        return schedule.each_batch(
            decode(feed).filter(is_complete()).select(*self.last_probes.schema.names),
            self.add,
        )

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Match over-limit payments to preceding probes, then store each card's latest probe for later batches."""
        with cached(batch_df) as messages:
            self.spends.append(self._probed_spends(messages), label)
            self.last_probes.upsert(
                top_n_per_key(
                    messages.filter(_is_probe()), ["card_id"], [desc("msg_id")], 1
                ),
                label,
            )

    def _probed_spends(self, messages: DataFrame) -> DataFrame:
        card_ids = messages.select("card_id")
        slices = Slices.plan(messages, ["card_id"], ["msg_id"])
        is_over_limit = (col("amount") > MAX_PROBE_AMOUNT) & (
            col("amount") > col("ucl")
        )
        candidates = with_profile(
            messages, prefilter_by_keys(self.profiles, card_ids), slices
        ).filter(_is_probe() | is_over_limit)
        events = candidates.select(*messages.columns).unionByName(
            self.last_probes.lookup(card_ids)
        )
        last_probe = last(
            when(_is_probe(), struct(*messages.columns)), ignorenulls=True
        ).over(slices.earlier_rows)
        paired_df = slices.look_back(
            events, [(_is_probe(), 1)], lambda df: df.withColumn("probe", last_probe)
        )
        probe_cols = {
            "probe_msg_id": col("probe.msg_id"),
            "probe_amount": col("probe.amount"),
            "gap_seconds": seconds_between("probe.transaction_dt", "transaction_dt"),
        }
        return paired_df.withColumns(probe_cols).filter(
            ~_is_probe() & col("gap_seconds").between(0, PROBE_GAP_SECONDS)
        )


def _is_probe() -> Column:
    return col("amount").between(1, MAX_PROBE_AMOUNT)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding ten-minute windows in which a card had three or more transactions."""
    bursts = burst_table(spark, generate_unique_path(spark, "bursts"))
    Replay(Dataset(spark, data_dir).feed).run(
        BurstDetector(bursts, generate_unique_path(spark, "burst-state")).start
    )
    return bursts.read()


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's streamed transactions, splitting on more than 30 minutes of inactivity."""
    sessionizer = Sessionizer(spark, generate_unique_path(spark, "sessions"))
    Replay(Dataset(spark, data_dir).feed).run(sessionizer.start)
    return sessionizer.read()


def stream_probe_then_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed their card's limit within 30 minutes after a low-value probe."""
    dataset = Dataset(spark, data_dir)
    detector = ProbeDetector(generate_unique_path(spark, "probes"), dataset.profiles)
    Replay(dataset.feed).run(detector.start)
    return detector.spends.read()
