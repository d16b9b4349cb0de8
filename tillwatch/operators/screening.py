"""Screen transactions against the control limit, credit score and travel speed rules.

``screen_against_profiles`` evaluates every transaction against the stored profile, and needs only joins.
``screen_in_order`` updates the card's last location and time after each genuine transaction, so a verdict depends on
the card's earlier verdicts. Batch tables and streaming micro-batches use the same functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from tillwatch.functions import travel
from tillwatch.functions.rules import (
    ERROR,
    FRAUD,
    GENUINE,
    DEFAULT_THRESHOLDS,
    Thresholds,
    holds,
)
from tillwatch.operators.card_state import LastGenuineLocation, LocationAndRecentAmounts
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.scan import scan
from tillwatch.operators.slices import SLICE, Slices
from tillwatch.sources.gazetteer import with_position

FLAGS = ("over_limit", "low_score", "too_fast")


def with_profile(
    transactions: DataFrame, profiles: DataFrame, slices: Slices | None = None
) -> DataFrame:
    """Add ``known_card`` and the card's profile. With ``slices``, also add the ``SLICE`` column."""
    known_profiles = profiles.withColumn("known_card", lit(True))
    joined = (
        slices.lookup(transactions, known_profiles)
        if slices
        else lookup_join(transactions, known_profiles, "card_id")
    )
    return with_profile_defaults(joined)


def with_profile_defaults(profiled_df: DataFrame) -> DataFrame:
    """Default the limit and score to 0 so that cards without a profile are declined. Existing profiles keep nulls."""
    is_known = holds(col("known_card"))
    zero_if_unknown = {
        name: when(is_known, col(name)).otherwise(0.0) for name in ("ucl", "score")
    }
    return profiled_df.withColumns(
        {
            "known_card": is_known,
            "bad_profile": holds(col("bad_profile")),
            **zero_if_unknown,
        }
    )


def with_travel_metrics(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``distance_km``, ``gap_hours`` and ``speed_kmh`` since ``last_postcode`` and ``last_ts``."""
    travel_columns = {
        "distance_km": travel.distance_km(col("last_position"), col("position")),
        "gap_hours": travel.gap_hours("last_ts", "transaction_dt"),
    }
    speed = travel.speed_kmh(col("distance_km"), col("gap_hours"))
    return (
        with_both_positions(df, places)
        .withColumns(travel_columns)
        .withColumn("speed_kmh", speed)
    )


def with_both_positions(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``position`` and ``last_position``."""
    return with_position(
        with_position(df, places), places, "last_postcode", "last_position"
    )


def with_verdict(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the ``FLAGS`` and ``status``. Rows with invalid inputs get the error status and null flags."""
    too_fast = holds(col("speed_kmh") > thresholds.max_speed_kmh)
    rules = (_over_limit(), _low_score(thresholds), too_fast)
    is_valid = ~has_invalid_inputs()
    flagged = df.withColumns(
        {name: when(is_valid, rule) for name, rule in zip(FLAGS, rules)}
    )
    is_declined = col("over_limit") | col("low_score") | col("too_fast")
    return flagged.withColumn(
        "status", when(~is_valid, ERROR).when(is_declined, FRAUD).otherwise(GENUINE)
    )


def has_invalid_inputs() -> Column:
    """Whether a row is missing its amount or timestamp, or its card's limit or score is malformed."""
    return col("amount").isNull() | col("transaction_dt").isNull() | col("bad_profile")


def screen_against_profiles(
    transactions: DataFrame,
    profiles: DataFrame,
    places: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Screen every transaction against its card's stored profile, independently of transaction order."""
    return with_verdict(
        with_travel_metrics(with_profile(transactions, profiles), places), thresholds
    )


def screen_in_order(
    transactions: DataFrame,
    profiles: DataFrame,
    places: DataFrame,
    order: Sequence[str] = ("msg_id",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    adaptive_limits: bool = False,
) -> DataFrame:
    """Screen each card's transactions in ``order``, with its profile as the initial state; see ``judge_in_order``."""
    slices = Slices.plan(transactions, ["card_id"], order)
    return judge_in_order(
        with_profile(transactions, profiles, slices),
        slices,
        places,
        thresholds,
        adaptive_limits,
    )


def judge_in_order(
    profiled_df: DataFrame,
    slices: Slices,
    places: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    adaptive_limits: bool = False,
) -> DataFrame:
    """Screen sliced rows already joined to their initial profile, updating the card's state at every genuine row.

    In the result, ``last_postcode`` and ``last_ts`` are the card's state just before the row. A genuine row
    overwrites both, even if it is older or has no usable postcode. With ``adaptive_limits`` the profile must also
    include ``recent_amounts``, oldest first, and ``ucl`` becomes the limit that applied to the row.
    """
    is_candidate = ~has_invalid_inputs() & ~_low_score(thresholds)
    fold = (LocationAndRecentAmounts if adaptive_limits else LastGenuineLocation)(
        thresholds.max_speed_kmh
    )
    fold_inputs = {
        "_candidate": (
            is_candidate if adaptive_limits else is_candidate & ~_over_limit()
        ),
        "_seconds": unix_seconds("transaction_dt"),
        "_lat": col("position.lat"),
        "_lon": col("position.lon"),
        "_last_seconds": unix_seconds("last_ts"),
        "_last_lat": col("last_position.lat"),
        "_last_lon": col("last_position.lon"),
    }
    input_df = (
        with_both_positions(profiled_df, places)
        .withColumns(fold_inputs)
        .drop("position", "last_position")
    )
    previous_state = {
        "last_postcode": col("_from_postcode"),
        "last_ts": timestamp_seconds("_from_seconds"),
        "ucl": col("_limit" if adaptive_limits else "ucl"),
    }
    scanned_df = scan(input_df, slices, fold, spent=list(fold_inputs)).withColumns(
        previous_state
    )
    return with_verdict(
        scanned_df.select(*profiled_df.drop(SLICE).columns, "speed_kmh"), thresholds
    )


def _over_limit() -> Column:
    return holds(col("amount") > col("ucl"))


def _low_score(thresholds: Thresholds) -> Column:
    return holds(col("score") < thresholds.min_score)
