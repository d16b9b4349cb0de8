"""Replay the full ledger through the screening rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds, is_error
from tillwatch.operators.screening import FLAGS, screen_in_order
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import store
from tillwatch.workspace import generate_unique_path


def rescreen(
    ledger: DataFrame,
    profiles: DataFrame,
    places: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Screen historical transactions in event-time order, ignoring their recorded status.

    The stored last postcode and timestamp reflect the end of the history, so they start as null for every card.
    """
    transactions = ledger.select(
        "txn_id",
        "card_id",
        "amount",
        "postcode",
        "transaction_dt",
        col("status").alias("recorded_status"),
    )
    null_state = {
        "last_postcode": lit(None).cast("int"),
        "last_ts": lit(None).cast("timestamp"),
    }
    initial_profiles = profiles.withColumns(null_state)
    verdicts = screen_in_order(
        transactions, initial_profiles, places, ["transaction_dt", "txn_id"], thresholds
    )
    speed = when(~is_error(), col("speed_kmh")).alias("speed_kmh")
    return verdicts.select(
        "txn_id",
        "card_id",
        speed,
        *FLAGS,
        col("status").alias("verdict"),
        "recorded_status",
    )


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen the ledger and write the verdicts to a table, without modifying the ledger or the profiles."""
    data = Dataset(spark, data_dir)
    return store(
        rescreen(data.ledger, data.profiles, data.places),
        generate_unique_path(spark, "history-verdicts"),
    )
