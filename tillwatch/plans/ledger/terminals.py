"""Detect terminals that report a wrong location or time. The speed rule uses both, so errors cause false declines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from tillwatch.functions.clock import DAY, seconds_between
from tillwatch.functions.rules import all_not_null
from tillwatch.functions.travel import distance_km
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import located

OUTLIER_DISTANCE_KM = 100.0
# No message waits this long in a queue, so a greater lag means that the clock has been reset.
MAX_PLAUSIBLE_LAG_SECONDS = 30 * DAY


def find_outlier_postcodes(
    ledger: DataFrame, places: DataFrame, threshold_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Return each terminal's reported postcodes that are more than ``threshold_km`` from its most frequent one."""
    postcode_counts = located(
        ledger.filter(all_not_null("pos_id")).groupBy("pos_id", "postcode").count(),
        places,
    )
    most_frequent = top_n_per_key(
        postcode_counts, ["pos_id"], [desc("count"), "postcode"], 1
    )
    return (
        postcode_counts.join(
            most_frequent.select(
                "pos_id", struct("postcode", "count", "position").alias("usual")
            ),
            "pos_id",
        )
        .select(
            "pos_id",
            "postcode",
            col("count").alias("txns"),
            col("usual.postcode").alias("usual_postcode"),
            col("usual.count").alias("usual_txns"),
            distance_km(col("usual.position"), col("position")).alias("distance_km"),
        )
        .filter(col("distance_km") > threshold_km)
    )


def find_faulty_clocks(messages: DataFrame) -> DataFrame:
    """Return terminals that sent messages with an event time after the arrival time, or implausibly long before it."""
    lag_seconds = seconds_between("transaction_dt", "received_at")
    is_ahead = lag_seconds < 0
    is_reset = lag_seconds > MAX_PLAUSIBLE_LAG_SECONDS
    return (
        messages.filter(all_not_null("pos_id", "transaction_dt"))
        .groupBy("pos_id")
        .agg(
            count("*").alias("messages"),
            count_if(is_ahead).alias("ahead"),
            count_if(is_reset).alias("far_behind"),
            F.max(when(is_ahead, -lag_seconds)).alias("max_ahead_seconds"),
            F.max(when(is_ahead | is_reset, col("received_at"))).alias("last_fault_at"),
        )
        .filter(all_not_null("last_fault_at"))
    )


def terminal_stray_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals in the ledger that reported a postcode far from their most frequent one."""
    dataset = Dataset(spark, data_dir)
    return find_outlier_postcodes(dataset.ledger, dataset.places)


def terminal_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals in the feed whose clocks run fast or have been reset."""
    return find_faulty_clocks(Dataset(spark, data_dir).messages)
