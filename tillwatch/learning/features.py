"""Transaction features for the models. To avoid label leakage, no feature reads a status at or after the cutoff."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lag,
    lit,
    log,
    log1p,
    pmod,
    xxhash64,
)

from tillwatch.functions import travel
from tillwatch.functions.clock import hour_of_day
from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    is_fraud,
    is_judged,
    all_not_null,
)
from tillwatch.operators.lookback import LookbackFeature
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.slices import Slices
from tillwatch.sources.gazetteer import located

# Models are trained on rows before this timestamp and tested on the rest.
TRAINING_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)

RECENT_ROWS = 10
SMALL_AMOUNT_THRESHOLD = 100
NIGHT_END_HOUR = 6
DISTANCE_THRESHOLD_KM = 200
BURST_HOURS = 0.1
# Cards are hashed into folds, and terminal risk is always computed out-of-fold.
NUM_FOLDS = 5
# Pseudo-count of transactions used to smooth a terminal's fraud rate towards the overall rate.
PRIOR_TXNS = 10


@dataclass(frozen=True)
class Feature:
    """A model input and the explanation shown to an investigator when it increases a score."""

    name: str
    reason: str
    value: Column


def before(cutoff: datetime) -> Column:
    """Return whether ``transaction_dt`` is before ``cutoff``."""
    return col("transaction_dt") < lit(cutoff)


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, so refunds count by their magnitude."""
    return log1p(F.abs(col("amount").cast("double")))


def terminal_risks(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute ``terminal_risks`` per terminal: for each fold, the log ratio of out-of-fold to overall fraud rate.

    Excluding the card's own fold keeps a training row's label, and those of its burst, from leaking into its features.
    """
    labelled_df = ledger.filter(before(cutoff) & is_judged())
    txn_count, fraud_count = labelled_df.agg(count("*"), count_if(is_fraud())).first()
    overall_rate = (fraud_count + 1) / (txn_count + 2)

    def compute_fold_risk(fold: int) -> Column:
        out_of_fold = col("fold") != fold
        smoothed_rate = (
            count_if(out_of_fold & is_fraud()) + PRIOR_TXNS * overall_rate
        ) / (count_if(out_of_fold) + PRIOR_TXNS)
        return log(smoothed_rate / overall_rate)

    with_fold_df = labelled_df.filter(all_not_null("pos_id")).withColumn(
        "fold", _fold_id()
    )
    return with_fold_df.groupBy("pos_id").agg(
        array(*map(compute_fold_risk, range(NUM_FOLDS))).alias("terminal_risks")
    )


def compute_card_baselines(
    ledger: DataFrame, places: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute each card's ``usual_log_amount`` and ``home`` (most frequent postcode's position) before ``cutoff``."""
    history = ledger.filter(before(cutoff) & all_not_null("card_id"))
    postcode_counts = located(history.groupBy("card_id", "postcode").count(), places)
    top_postcodes = top_n_per_key(
        postcode_counts, ["card_id"], [desc("count"), "postcode"], 1
    )
    home_positions = top_postcodes.select("card_id", col("position").alias("home"))
    return (
        history.groupBy("card_id")
        .agg(avg(log_amount()).alias("usual_log_amount"))
        .join(home_positions, "card_id", "left")
    )


def basic_features() -> list[Feature]:
    """Return the base features, which require ``usual_log_amount``, ``terminal_risks`` and ``score``."""
    deviation = log_amount() - col("usual_log_amount")
    terminal_risk = col("terminal_risks")[_fold_id()]
    return [
        Feature(
            "above_usual",
            "amount is well above the card's usual",
            greatest(deviation, lit(0.0)),
        ),
        Feature(
            "below_usual",
            "amount is well below the card's usual",
            greatest(-deviation, lit(0.0)),
        ),
        Feature(
            "tiny_amount",
            "tiny amount, as in card testing",
            col("amount").between(1, SMALL_AMOUNT_THRESHOLD),
        ),
        Feature("no_purchase", "refund or zero amount", col("amount") <= 0),
        Feature(
            "at_night", "made at night", hour_of_day("transaction_dt") < NIGHT_END_HOUR
        ),
        Feature(
            "risky_terminal",
            "other cards were defrauded at this terminal",
            greatest(terminal_risk, lit(0.0)),
        ),
        Feature(
            "safe_terminal",
            "terminal has an unusually clean record",
            greatest(-terminal_risk, lit(0.0)),
        ),
        Feature(
            "low_score", "low credit score", col("score") < DEFAULT_THRESHOLDS.min_score
        ),
    ]


def timeline_features() -> list[Feature]:
    """Return the card history features, which require ``position`` and the ``RECENT_ACTIVITY`` columns."""
    km = travel.distance_km(col("previous_position"), col("position"))
    hours = travel.gap_hours("previous_time", "transaction_dt")
    is_recent_postcode = array_contains("recent_postcodes", col("postcode"))
    lookback_hours = travel.gap_hours("recent_since", "transaction_dt")
    return [
        Feature(
            "far_from_previous",
            "far from the card's previous use",
            km > DISTANCE_THRESHOLD_KM,
        ),
        Feature(
            "too_fast",
            "impossibly fast travel",
            travel.speed_kmh(km, hours) > DEFAULT_THRESHOLDS.max_speed_kmh,
        ),
        Feature(
            "in_burst",
            "minutes after the card's previous use",
            exp(-hours / BURST_HOURS),
        ),
        Feature(
            "new_postcode", "postcode the card has not used lately", ~is_recent_postcode
        ),
        Feature("rarely_used", "card is otherwise rarely used", log1p(lookback_hours)),
    ]


def profile_features() -> list[Feature]:
    """Return the profile features, which require ``position``, the card's ``home`` and its stored ``ucl``."""
    km = travel.distance_km(col("home"), col("position"))
    return [
        Feature(
            "over_limit", "amount is above the card's limit", col("amount") > col("ucl")
        ),
        Feature(
            "far_from_home",
            "far from the card's usual postcode",
            km > DISTANCE_THRESHOLD_KM,
        ),
    ]


def _fold_id() -> Column:
    return pmod(xxhash64("card_id"), lit(NUM_FOLDS)).cast("int")


def _add_recent_activity(rows: DataFrame, slices: Slices) -> DataFrame:
    lookback_window = slices.window.rowsBetween(-RECENT_ROWS, -1)
    return rows.withColumn("log_amount", log_amount()).withColumns(
        {
            "usual_log_amount": avg("log_amount").over(lookback_window),
            "recent_since": F.min("transaction_dt").over(lookback_window),
            "recent_postcodes": collect_list("postcode").over(lookback_window),
            "previous_position": lag("position").over(slices.window),
            "previous_time": lag("transaction_dt").over(slices.window),
        }
    )


# Lookback columns over each card's most recent transactions, regardless of status.
RECENT_ACTIVITY = LookbackFeature(lambda: lit(True), RECENT_ROWS, _add_recent_activity)
