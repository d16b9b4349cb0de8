"""Per-card ledger activity: latest transactions, travel metrics and velocity features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    unix_micros,
)

from tillwatch.functions.clock import DAY, HOUR, MICROS_PER_SECOND, periods_since_epoch
from tillwatch.functions.rules import DEFAULT_THRESHOLDS, holds, all_not_null
from tillwatch.operators.lookback import (
    LAST_GENUINE,
    TIME_ORDER,
    with_card_history,
    with_travel_since_last_genuine,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.slices import Slices
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import store
from tillwatch.workspace import generate_unique_path

RECENT_TRANSACTIONS = 10
VELOCITY_COLUMNS = ("txns_1h", "txns_24h", "amount_24h", "terminals_24h")


def get_latest_per_card(
    ledger: DataFrame, limit: int = RECENT_TRANSACTIONS
) -> DataFrame:
    """Return each card's count of timestamped rows, earliest timestamp and latest ``limit`` rows, newest first."""
    valid_txns = ledger.filter(all_not_null("card_id", "transaction_dt"))
    entry = struct("txn_id", "transaction_dt", "amount", "postcode", "pos_id", "status")
    sorted_entries = sort_array(collect_list(struct("recency", entry.alias("entry"))))
    recent_txns = (
        top_n_per_key(
            valid_txns,
            ["card_id"],
            [desc(name) for name in TIME_ORDER],
            limit,
            rank="recency",
        )
        .groupBy("card_id")
        .agg(sorted_entries["entry"].alias("recent"))
    )
    totals = valid_txns.groupBy("card_id").agg(
        count("*").alias("txns"), F.min("transaction_dt").alias("first_ts")
    )
    return totals.join(recent_txns, "card_id")


def compute_travel_metrics(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Return rows that have a card id and timestamp, with distance, time and speed since the last genuine row."""
    return with_travel_since_last_genuine(
        with_card_history(
            ledger.filter(all_not_null("card_id", "transaction_dt")), LAST_GENUINE
        ),
        places,
    )


def compute_velocities(ledger: DataFrame) -> DataFrame:
    """Compute the card's ``VELOCITY_COLUMNS`` over the hour and the day up to and including each transaction's time.

    A sliding window frame would be re-aggregated for every row, which is quadratic for a high-volume card. Instead
    each row is exploded into window entry and exit events, and a single running sum over those events is read at
    each transaction.
    """
    valid_txns = ledger.filter(all_not_null("card_id", "transaction_dt")).withColumn(
        "at", unix_micros("transaction_dt")
    )
    event_time = col("at")
    amount = coalesce("amount", lit(0))
    txn_events = array(
        _window_event(event_time, txns_1h=1, txns_24h=1, amount_24h=amount),
        _window_event(event_time, is_reading=True),
        _window_event(_window_expiry(event_time, HOUR), txns_1h=-1),
        _window_event(_window_expiry(event_time, DAY), txns_24h=-1, amount_24h=-amount),
    )
    events = valid_txns.select("card_id", "txn_id", inline(txn_events))
    slices = Slices.plan(events, ["card_id"], ["at", "is_reading", "txn_id"])
    totals = slices.running(
        events.unionByName(_terminal_window_events(valid_txns)),
        dict.fromkeys(VELOCITY_COLUMNS, F.sum),
    )
    return totals.filter("is_reading").select("txn_id", "card_id", *VELOCITY_COLUMNS)


def _terminal_window_events(valid_txns: DataFrame) -> DataFrame:
    """Build each terminal's entry and exit events for its card's 24-hour window.

    A terminal cannot exit and re-enter within one date, so one pair of events per day is enough.
    """
    daily_intervals = (
        valid_txns.filter(all_not_null("pos_id"))
        .groupBy(
            "card_id", "pos_id", periods_since_epoch("transaction_dt", DAY).alias("day")
        )
        .agg(
            F.min("at").alias("enters"),
            _window_expiry(F.max("at"), DAY).alias("leaves"),
            F.min("txn_id").alias("txn_id"),
        )
    )
    previous_expiry = lag("leaves").over(
        Window.partitionBy("card_id", "pos_id").orderBy("day")
    )
    events = array(
        _window_event(col("enters"), terminals_24h=1),
        _window_event(col("leaves"), terminals_24h=-1),
    )
    return daily_intervals.withColumn(
        "enters", greatest("enters", previous_expiry)
    ).select("card_id", "txn_id", inline(events))


def _window_event(
    event_time: Column, is_reading: bool = False, **deltas: Column | int
) -> Column:
    delta_columns = (
        lit(deltas.get(name, 0)).cast("bigint").alias(name) for name in VELOCITY_COLUMNS
    )
    return struct(
        event_time.alias("at"), lit(is_reading).alias("is_reading"), *delta_columns
    )


def _window_expiry(epoch_micros: Column, window_seconds: int) -> Column:
    return epoch_micros + (window_seconds * MICROS_PER_SECOND + 1)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each card's ten latest transactions, sorted by card so that a lookup skips most row groups."""
    latest = get_latest_per_card(Dataset(spark, data_dir).ledger)
    return store(
        latest.sortWithinPartitions("card_id"),
        generate_unique_path(spark, "recent-transactions"),
    )


def ledger_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger transaction's travel metrics since its card's previous genuine transaction."""
    dataset = Dataset(spark, data_dir)
    return compute_travel_metrics(dataset.ledger, dataset.places).select(
        "txn_id",
        "card_id",
        col("last_genuine.txn_id").alias("prev_txn_id"),
        "distance_km",
        "gap_hours",
        "speed_kmh",
        holds(col("speed_kmh") > DEFAULT_THRESHOLDS.max_speed_kmh).alias("too_fast"),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger transaction with its card's activity over the preceding hour and day."""
    return compute_velocities(Dataset(spark, data_dir).ledger)
