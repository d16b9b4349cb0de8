"""A dead-letter queue for messages that cannot be screened, with replay once their card profiles are fixed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import ERROR, DEFAULT_THRESHOLDS, Thresholds, is_judged
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.operators.screening import (
    has_invalid_inputs,
    screen_in_order,
    with_profile,
)
from tillwatch.plans.profiles.loads import build_profile_store
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.ledger import ledger_table, build_stream_entries
from tillwatch.sources.messages import FIELDS, decode
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.sources.warehouse import verdict_table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import moved_profiles
from tillwatch.workspace import materialize, generate_unique_path

DEAD_LETTER_SCHEMA = "msg_id bigint, received_at timestamp, card_id string, reason string, payload string"


class DeadLetters:
    """Stores messages that cannot be screened, with their failure reason and raw payload, plus verdicts from replays."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location, DEAD_LETTER_SCHEMA)
        self.verdicts = verdict_table(spark, f"{location}/replayed")

    def start(
        self, feed: DataFrame, schedule: Schedule, profiles: DataFrame
    ) -> StreamingQuery:
        """Start collecting dead letters from a stream of raw messages, validating against static profiles."""
        bad_profiles = materialize(profiles.filter("bad_profile"), "bad-profiles")

        def get_dead_letters(messages: DataFrame) -> DataFrame:
            enriched = with_profile(
                messages, prefilter_by_keys(bad_profiles, messages.select("card_id"))
            )
            return enriched.filter(has_invalid_inputs()).withColumn(
                "reason", _failure_reason()
            )

        return schedule.append_each(decode(feed), get_dead_letters, self.table)

    def replay(
        self,
        profiles: KeyedTable,
        ledger: Table,
        places: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        """Reprocess the dead letters in order and remove those that get a verdict. The streams must be stopped.

        Resolved messages are appended to the ledger, and genuine ones update their card's state. Verdicts are stored
        first and dead letters removed last, so the next replay completes an interrupted one. If no message gets a
        verdict, nothing is written.
        """
        label = f"replay-{self.table.edition()}"
        dead_letters = self.table.read()
        verdicts = screen_in_order(
            _decode_dead_letters(dead_letters),
            profiles.require(),
            places,
            thresholds=thresholds,
        )
        if not self.verdicts.has_label(label):
            verdicts = materialize(verdicts.filter(is_judged()), "replayed-letters")
            if verdicts.isEmpty():
                return
        verdicts = self.verdicts.append(verdicts, label)
        entries = build_stream_entries(verdicts)
        existing_entries = ledger.lookup(entries.select("source_id", "origin"))
        ledger.append(
            entries.join(existing_entries, ["source_id", "origin"], "left_anti")
        )
        profiles.upsert(_apply_state_updates(profiles, moved_profiles(verdicts)))
        self.table.replace(dead_letters.join(verdicts, "msg_id", "left_anti"))


def _decode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    return decode(dead_letters.drop("card_id")).drop("payload")


def _failure_reason() -> Column:
    return (
        when(
            coalesce(*(col(name).cast("string") for name in FIELDS)).isNull(),
            "no_fields",
        )
        .when(col("amount").isNull(), "bad_amount")
        .when(col("transaction_dt").isNull(), "bad_time")
        .otherwise("bad_profile")
    )


def _apply_state_updates(profiles: KeyedTable, updates: DataFrame) -> DataFrame:
    """Update only the ``last_*`` columns, to preserve any profile load between an interrupted replay and its retry."""
    state_cols = ("last_postcode", "last_ts", "last_msg_id")
    return (
        profiles.lookup(updates.select("card_id"))
        .drop(*state_cols)
        .join(updates.select("card_id", *state_cols), "card_id")
    )


def _build_dead_letter_queue(dataset: Dataset) -> DeadLetters:
    dlq = DeadLetters(
        dataset.spark, generate_unique_path(dataset.spark, "dead-letters")
    )
    Replay(dataset.feed).run(partial(dlq.start, profiles=dataset.profiles))
    return dlq


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return its dead letters."""
    return _build_dead_letter_queue(Dataset(spark, data_dir)).table.read()


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the feed's dead letters after applying the profile loads, and return each message's outcome."""
    dataset = Dataset(spark, data_dir)
    dlq = _build_dead_letter_queue(dataset)
    original_df = _decode_dead_letters(dlq.table.read()).withColumnRenamed(
        "reason", "old_reason"
    )
    dlq.replay(
        build_profile_store(dataset).current,
        ledger_table(spark, generate_unique_path(spark, "ledger")),
        dataset.places,
    )
    unresolved = dlq.table.read().select("msg_id", lit(ERROR).alias("status"), "reason")
    outcomes = unresolved.unionByName(
        dlq.verdicts.read().select("msg_id", "status"), allowMissingColumns=True
    )
    return original_df.select(
        "msg_id", "card_id", "amount", "transaction_dt", "old_reason"
    ).join(outcomes, "msg_id")
