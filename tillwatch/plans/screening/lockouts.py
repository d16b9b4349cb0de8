"""Detect cards that the speed rule repeatedly declines because of one accepted transaction.

A decline does not update the card's state. Once a distant or misdated transaction has been accepted, every transaction
near home is compared with it and declined until enough time has passed. Either the accepted transaction was fraudulent
or a terminal sent the wrong location; in both cases the cardholder is locked out and should be contacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.rules import total_amount
from tillwatch.operators.screening import screen_in_order
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.messages import FIELDS

MIN_REFUSALS = 2


def find_lockouts(verdicts: DataFrame, min_refusals: int = MIN_REFUSALS) -> DataFrame:
    """Aggregate speed-only declines by card and state, keeping groups with at least ``min_refusals``.

    Resent messages are deduplicated: each transaction counts once, at its earliest arrival time.
    """
    return (
        verdicts.filter(col("too_fast") & ~col("over_limit") & ~col("low_score"))
        .groupBy(*FIELDS, "last_postcode", "last_ts")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(
            "card_id",
            col("last_postcode").alias("state_postcode"),
            col("last_ts").alias("state_ts"),
        )
        .agg(
            count("*").alias("refusals"),
            total_amount().alias("refused_amount"),
            F.min("received_at").alias("first_refused_at"),
            F.max("received_at").alias("last_refused_at"),
        )
        .filter(col("refusals") >= min_refusals)
    )


def speed_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card states that caused the speed rule to decline multiple otherwise valid messages in the feed."""
    data = Dataset(spark, data_dir)
    return find_lockouts(screen_in_order(data.messages, data.profiles, data.places))
