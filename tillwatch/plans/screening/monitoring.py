"""Monitoring reports for the feed: rule hits, coverage gaps and order-dependent verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    least,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions.clock import utc_date
from tillwatch.functions.rules import is_error, is_genuine, total_amount
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import (
    FLAGS,
    screen_against_profiles,
    screen_in_order,
    with_both_positions,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize

SAMPLE_SIZE = 50


def count_rule_hits(verdicts: DataFrame) -> DataFrame:
    """Count messages and cards and sum amounts per transaction date and combination of fired rules."""
    return (
        verdicts.filter(~is_error())
        .groupBy(utc_date("transaction_dt").alias("txn_date"), *FLAGS)
        .agg(
            count("*").alias("messages"),
            countDistinct("card_id").alias("cards"),
            total_amount().alias("total_amount"),
        )
    )


def count_unchecked_speeds(verdicts: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate message counts and accepted amounts by arrival date and reason, if any, for skipping the speed rule."""
    cause = (
        when(col("last_ts").isNull(), "no_last_time")
        .when(col("last_ts") == col("transaction_dt"), "same_second")
        .when(col("position").isNull(), "no_position")
        .when(col("last_position").isNull(), "no_last_position")
        .otherwise("checked")
    )
    return (
        with_both_positions(verdicts.filter(~is_error()), places)
        .groupBy(utc_date("received_at").alias("received_date"), cause.alias("cause"))
        .agg(
            count("*").alias("messages"),
            count_if(is_genuine()).alias("accepted"),
            total_amount(is_genuine()).alias("accepted_amount"),
        )
    )


def find_order_dependent_verdicts(
    messages: DataFrame, profiles: DataFrame, places: DataFrame
) -> DataFrame:
    """Return messages whose verdict differs between snapshot, arrival-order and event-time screening."""
    input_cols = ["msg_id", "card_id", "amount", "postcode", "transaction_dt"]
    status = col("status")
    snapshot_verdicts = screen_against_profiles(messages, profiles, places)
    # Errors and limit or score declines are order-independent and never update state, so they can be filtered out.
    candidates = snapshot_verdicts.filter(~col("over_limit") & ~col("low_score"))
    candidates = materialize(
        candidates.select(*input_cols, status.alias("snapshot_status")), "undecided"
    )
    by_arrival = screen_in_order(candidates, profiles, places, ["msg_id"])
    compared = materialize(
        by_arrival.select(*candidates.columns, status.alias("arrival_status")),
        "by-arrival",
    )
    by_event_time = screen_in_order(
        compared, profiles, places, ["transaction_dt", "msg_id"]
    )
    return by_event_time.filter(
        (status != col("snapshot_status")) | (status != col("arrival_status"))
    ).select(
        "msg_id",
        "card_id",
        "transaction_dt",
        "snapshot_status",
        "arrival_status",
        status.alias("event_status"),
    )


def sample_verdicts(
    verdicts: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` messages per arrival date and verdict, with sampling weights.

    The lowest message id hashes are selected, so the sample does not depend on row order or partitioning.
    """
    strata_cols = ["received_date", "status"]
    population = verdicts.filter(~is_error()).select(
        "msg_id", utc_date("received_at").alias("received_date"), "status"
    )
    population = materialize(population, "strata")
    sampled = top_n_per_key(
        population, strata_cols, [xxhash64(lit(seed), "msg_id"), "msg_id"], size
    )
    sizes = population.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sampled.join(sizes, strata_cols).select(
        "msg_id", *strata_cols, "stratum_size", weight.alias("weight")
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily hits in the feed for each combination of rules."""
    data = Dataset(spark, data_dir)
    return count_rule_hits(screen_in_order(data.messages, data.profiles, data.places))


def speed_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many feed messages the speed rule could not evaluate, by cause."""
    data = Dataset(spark, data_dir)
    return count_unchecked_speeds(
        screen_in_order(data.messages, data.profiles, data.places), data.places
    )


def screening_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's verdicts that depend on arrival order or on card state updates."""
    data = Dataset(spark, data_dir)
    return find_order_dependent_verdicts(data.messages, data.profiles, data.places)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic daily sample of declined and accepted messages for manual review."""
    data = Dataset(spark, data_dir)
    return sample_verdicts(
        screen_against_profiles(data.messages, data.profiles, data.places)
    )
