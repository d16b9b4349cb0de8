"""Screen the live feed, using the profile table as per-card state.

Each micro-batch uses the same ordered screening as a static table, so even within a batch a hot card is spread
over many tasks; a state store would pin it to one. The state never expires and can be read by any other job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    format_string,
    lit,
    raise_error,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import seconds_between, utc_hour
from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    is_fraud,
    is_genuine,
    is_judged,
    total_amount,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import screen_in_order
from tillwatch.plans.ledger.upkeep import create_ledger_table
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import with_area
from tillwatch.sources.ledger import ledger_table, build_stream_entries
from tillwatch.sources.messages import FIELDS, decode
from tillwatch.sources.profiles import PROFILE_FIELDS, profile_table, with_null_lineage
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.sources.warehouse import Warehouse, verdict_table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import BatchHandler, Schedule, cached
from tillwatch.workspace import materialize, generate_unique_path


class LostCheckpointError(RuntimeError):
    """Raised when screening starts with an empty checkpoint on tables written by an earlier query."""


@dataclass(kw_only=True)
class ScreeningJob:
    """Screens messages, stores the verdicts, and uses them to update the ledger, the profiles and the ``outputs``.

    A query without its checkpoint would reprocess old messages, so it fails to start if verdicts already exist, unless
    ``skip_judged`` is set. A message earlier in the feed than the one that last updated its card's state would make
    verdicts depend on batch boundaries, so it fails the batch, unless ``allow_disorder`` is set.
    """

    profiles: KeyedTable
    places: DataFrame
    verdicts: Table
    ledger: Table | None = None
    outputs: Sequence[BatchHandler] = ()
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    skip_judged: bool = False
    allow_disorder: bool = False

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse, **options: object) -> Self:
        """Create a job on a warehouse's tables. Its places and profiles must already be loaded."""
        tables = {
            "profiles": warehouse.profiles,
            "verdicts": warehouse.verdicts,
            "ledger": warehouse.ledger,
        }
        return cls(places=warehouse.places.require(), **tables, **options)

    @classmethod
    def from_dataset(cls, dataset: Dataset, **options: object) -> Self:
        """Create a job on new tables, seeded with the dataset's profiles and places."""
        profiles = profile_table(
            dataset.spark, generate_unique_path(dataset.spark, "profiles")
        )
        profiles.create_if_missing(with_null_lineage(dataset.profiles))
        verdicts = verdict_table(
            dataset.spark, generate_unique_path(dataset.spark, "verdicts")
        )
        return cls(
            profiles=profiles,
            places=materialize(dataset.places, "places"),
            verdicts=verdicts,
            **options,
        )

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start screening a stream of raw messages."""
        if (
            self.verdicts.exists()
            and not self.skip_judged
            and not schedule.has_progress(feed.sparkSession)
        ):
            raise LostCheckpointError(
                f"{self.verdicts.location} holds verdicts, but {schedule.checkpoint} knows nothing of them. "
                "Restore the checkpoint, or start with the option to skip judged messages."
            )
        return schedule.each_batch(decode(feed).drop("payload"), self.process)

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch of decoded messages. Idempotent, so it can be retried after a failure at any step.

        Verdicts are stored before the state is updated, and every later step reads the stored verdicts. A retried
        batch is therefore never screened against its own state updates.
        """
        # Fail the query if the profile table is missing, rather than treating every card as unknown.
        self.profiles.check_exists()
        if self.skip_judged:
            batch_df = batch_df.join(
                self.verdicts.lookup(batch_df.select("msg_id")), "msg_id", "left_anti"
            )
        with cached(batch_df) as messages:
            screened_df = self.judge(messages)
            verdicts = self.verdicts.append(
                screened_df if self.allow_disorder else _check_feed_order(screened_df),
                label,
            )
        if self.ledger:
            self.ledger.append(build_stream_entries(verdicts), label)
        self.move_state(verdicts, label)
        for sink in self.outputs:
            sink(verdicts, label)

    def judge(self, messages: DataFrame) -> DataFrame:
        """Compute the verdicts for a micro-batch, starting from the stored state."""
        profiles = self.profiles.lookup(messages.select("card_id"))
        return screen_in_order(
            messages, profiles, self.places, thresholds=self.thresholds
        )

    def move_state(self, verdicts: DataFrame, label: str) -> None:
        """Upsert the postcode and timestamp of each card's latest genuine message into its profile."""
        self.profiles.upsert(moved_profiles(verdicts), label)


def _check_feed_order(verdicts: DataFrame) -> DataFrame:
    error_msg = format_string(
        "Message %d arrived out of order, after message %d of its card",
        "msg_id",
        "last_msg_id",
    )
    status = when(
        col("msg_id") <= col("last_msg_id"), raise_error(error_msg)
    ).otherwise(col("status"))
    return verdicts.withColumn("status", status)


def moved_profiles(verdicts: DataFrame) -> DataFrame:
    """Return each card's profile as updated by its latest genuine verdict."""
    return apply_verdicts_to_profiles(
        top_n_per_key(verdicts.filter(is_genuine()), ["card_id"], [desc("msg_id")], 1)
    )


def apply_verdicts_to_profiles(verdicts: DataFrame) -> DataFrame:
    """Update the profile's last postcode, timestamp and message ID on each row with a genuine verdict."""
    column_mapping = {
        "last_postcode": "postcode",
        "last_ts": "transaction_dt",
        "last_msg_id": "msg_id",
    }
    updates = {
        dst: when(is_genuine(), col(src)).otherwise(col(dst))
        for dst, src in column_mapping.items()
    }
    return verdicts.withColumns(updates)


def print_verdicts(verdicts: DataFrame, label: str) -> None:
    """Print a micro-batch's verdicts as CSV in ``msg_id`` order, fetching one partition at a time."""
    print(f"Batch {label}")
    print(*FIELDS, "status", sep=",")
    lines = verdicts.orderBy("msg_id").select(
        to_csv(struct(*FIELDS, "status"), {"timeZone": "UTC"})
    )
    for (line,) in lines.toLocalIterator():
        print(line)


class HourlyTotals:
    """Sink that maintains verdict counts and fraud amounts per transaction hour and area."""

    KEY = ("hour_start", "area")
    SUMS = ("genuine_txns", "fraud_txns", "fraud_amount")
    SCHEMA = (
        "hour_start timestamp, area string, "
        "genuine_txns bigint, fraud_txns bigint, fraud_amount bigint, fraud_rate double"
    )

    def __init__(self, location: str, places: DataFrame) -> None:
        self.table = KeyedTable(places.sparkSession, location, self.SCHEMA, self.KEY)
        self.places = places

    def __call__(self, verdicts: DataFrame, label: str) -> None:
        batch_totals = (
            with_area(verdicts.filter(is_judged()), self.places)
            .groupBy(utc_hour("transaction_dt").alias("hour_start"), "area")
            .agg(count_if(is_genuine()), count_if(is_fraud()), total_amount(is_fraud()))
            .toDF(*self.KEY, *self.SUMS)
        )
        stored_totals = self.table.read().select(
            *self.KEY, struct(*self.SUMS).alias("before")
        )
        totals = batch_totals.join(stored_totals, list(self.KEY), "left").withColumns(
            {
                name: col(name) + coalesce(col("before")[name], lit(0))
                for name in self.SUMS
            }
        )
        fraud_rate = col("fraud_txns") / (col("fraud_txns") + col("genuine_txns"))
        self.table.upsert(totals.withColumn("fraud_rate", fraud_rate), label)


def find_late_arrivals(verdicts: DataFrame) -> DataFrame:
    """Return screened messages older than their card's state. The genuine ones moved ``last_ts`` backwards."""
    return verdicts.filter(
        is_judged() & (col("transaction_dt") < col("last_ts"))
    ).select(
        "msg_id",
        "card_id",
        "transaction_dt",
        col("last_ts").alias("state_ts"),
        seconds_between("transaction_dt", "last_ts").alias("behind_seconds"),
        "speed_kmh",
        "status",
    )


def _run_screening_job(dataset: Dataset, **options: object) -> ScreeningJob:
    job = ScreeningJob.from_dataset(dataset, **options)
    Replay(dataset.feed).run(job.start)
    return job


def screen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every message, with each genuine one updating its card's last postcode and timestamp."""
    job = _run_screening_job(
        Dataset(spark, data_dir),
        ledger=ledger_table(spark, generate_unique_path(spark, "ledger")),
    )
    return job.verdicts.read().select("msg_id", *FIELDS, "status")


def screen_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after screening: the historical rows, plus every screened message exactly once."""
    dataset = Dataset(spark, data_dir)
    ledger = _run_screening_job(dataset, ledger=create_ledger_table(dataset)).ledger
    return ledger.read().select("origin", "source_id", "row_key", *FIELDS, "status")


def screen_stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles after screening, with the postcode and timestamp of each card's latest genuine message."""
    return (
        _run_screening_job(Dataset(spark, data_dir))
        .profiles.read()
        .select("card_id", *PROFILE_FIELDS, "last_msg_id")
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that were older than their card's state on arrival, with their verdicts."""
    return find_late_arrivals(
        _run_screening_job(Dataset(spark, data_dir)).verdicts.read()
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict counts and fraud amounts per hour and area after replaying the whole feed."""
    dataset = Dataset(spark, data_dir)
    job = ScreeningJob.from_dataset(dataset)
    totals = HourlyTotals(generate_unique_path(spark, "hourly-verdicts"), job.places)
    job.outputs = [totals]
    Replay(dataset.feed).run(job.start)
    return totals.table.read()
