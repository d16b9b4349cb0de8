"""Standalone queries for each stage of screening a batch of messages against a profile snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.screening import (
    FLAGS,
    screen_against_profiles,
    with_profile,
    with_travel_metrics,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.messages import FIELDS, is_complete
from tillwatch.sources.profiles import PROFILE_FIELDS


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message into a typed transaction and flag whether it is complete."""
    return Dataset(spark, data_dir).messages.select(
        "msg_id", *FIELDS, is_complete().alias("is_complete")
    )


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its card's stored profile, using defaults for unknown cards."""
    data = Dataset(spark, data_dir)
    return with_profile(data.messages, data.profiles).select(
        "msg_id", "card_id", "known_card", *PROFILE_FIELDS
    )


def travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's distance, elapsed time and speed since the last transaction in its card's profile."""
    data = Dataset(spark, data_dir)
    travel_metrics = with_travel_metrics(
        with_profile(data.messages, data.profiles), data.places
    )
    return travel_metrics.select("msg_id", "distance_km", "gap_hours", "speed_kmh")


def screen_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each message against the stored profiles and return its verdict and the rules that fired."""
    data = Dataset(spark, data_dir)
    verdicts = screen_against_profiles(data.messages, data.profiles, data.places)
    return verdicts.select("msg_id", *FIELDS, *FLAGS, "status")
