"""Screening while new profile files are being loaded."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, unix_micros

from tillwatch.functions.rules import is_genuine
from tillwatch.operators.asof import as_of_join
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import judge_in_order, with_profile_defaults
from tillwatch.operators.slices import Slices
from tillwatch.plans.profiles.loads import parse_or_quarantine_lines
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.profile_store import ProfileStore, filter_newer_than_profile
from tillwatch.sources.profiles import PROFILE_FIELDS, LOAD_ORDER
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import ScreeningJob, apply_verdicts_to_profiles
from tillwatch.workspace import generate_unique_path


@dataclass(kw_only=True)
class ReloadingJob(ScreeningJob):
    """Screening job in which a loaded row replaces its card's profile for messages received from ``loaded_at`` on.

    The loader only appends to the store's ``loads``, and must do so before the row's ``loaded_at`` so that verdicts do
    not depend on which micro-batch first reads the load. Every genuine message is recorded as a profile version.
    """

    @cached_property
    def store(self) -> ProfileStore:
        """The profile store whose current table this job writes to."""
        return ProfileStore(self.profiles.spark, self.profiles.location)

    def judge(self, messages: DataFrame) -> DataFrame:
        """Screen messages in order per card and loaded profile version, since each load resets the card's state."""
        card_slices = Slices.plan(messages, ["card_id"], ["msg_id"])
        version_slices = replace(
            card_slices, keys=["card_id", "load_micros", "source_file", "line_id"]
        )
        enriched_df = self._with_profile_in_force(messages, card_slices).withColumn(
            "load_micros", unix_micros("loaded_at")
        )
        return judge_in_order(
            version_slices.assign(enriched_df),
            version_slices,
            self.places,
            self.thresholds,
        )

    def move_state(self, verdicts: DataFrame, label: str) -> None:
        """Upsert each card's latest load, updated by its genuine messages. Even a declined message applies a load."""
        newest_first = [*map(desc, LOAD_ORDER), is_genuine().desc(), desc("msg_id")]
        latest_verdicts = top_n_per_key(
            verdicts.filter("known_card"), ["card_id"], newest_first, 1
        )
        self.store.add_versions(
            apply_verdicts_to_profiles(
                verdicts.filter(is_genuine()).union(latest_verdicts)
            ),
            label,
        )
        self.profiles.upsert(apply_verdicts_to_profiles(latest_verdicts), label)

    def _with_profile_in_force(
        self, messages: DataFrame, card_slices: Slices
    ) -> DataFrame:
        card_ids = messages.select("card_id")
        profiles = self.profiles.lookup(card_ids)
        pending_loads = filter_newer_than_profile(
            self.store.loads.lookup(card_ids), profiles
        ).withColumn("since", col("loaded_at"))
        # Join on the running max of ``received_at`` so a load stays applied even if the broker's clock goes backwards.
        timestamped_df = card_slices.running(
            messages.withColumn("clock", col("received_at")), {"clock": F.max}
        )
        joined_df = as_of_join(
            timestamped_df,
            profiles.unionByName(pending_loads, allowMissingColumns=True),
            key="card_id",
            fact_time="clock",
            fact_id="msg_id",
            since="since",
            prefer=[desc(name) for name in LOAD_ORDER],
        )
        known_card = col("version").isNotNull().alias("known_card")
        return with_profile_defaults(
            joined_df.select(*messages.columns, "version.*", known_card)
        )


def _replay_with_profile_loads(dataset: Dataset) -> ReloadingJob:
    """Replay the feed, appending each profile row just before processing the segment that reaches its ``loaded_at``."""
    job = ReloadingJob.from_dataset(dataset)
    pending_loads = parse_or_quarantine_lines(
        dataset.table("profile_lines"),
        generate_unique_path(dataset.spark, "profile-quarantine"),
    )
    replay = Replay(dataset.feed)
    for segment_df in replay.deliveries():
        is_due = (
            unix_micros("loaded_at")
            <= segment_df.agg(F.max(unix_micros("received_at"))).first()[0]
        )
        job.store.loads.append(pending_loads.filter(is_due))
        pending_loads = pending_loads.filter(~is_due)
        job.start(replay.stream, Schedule(replay.checkpoint)).awaitTermination()
    job.store.loads.append(pending_loads)
    return job


def screen_stream_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for every message, applying profile files as the feed reaches their load times."""
    verdicts = _replay_with_profile_loads(Dataset(spark, data_dir)).verdicts.read()
    return verdicts.select(
        "msg_id", "card_id", "status", col("line_id").alias("profile_line_id")
    )


def live_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest profile versions per card, with loads and screening writing to the same store."""
    versions = _replay_with_profile_loads(Dataset(spark, data_dir)).store.history()
    return versions.select(
        "card_id", "version_no", "origin", "source_id", *PROFILE_FIELDS
    )
