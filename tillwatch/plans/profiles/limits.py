"""Upper control limits (UCL): the largest amount considered normal for each card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc

from tillwatch.functions import moments
from tillwatch.functions.rules import holds, is_genuine, all_not_null
from tillwatch.operators.lookback import (
    RECENT_GENUINE_AMOUNTS,
    TIME_ORDER,
    with_card_history,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset


def get_latest_genuine(
    ledger: DataFrame, count: int = moments.RECENT_AMOUNT_COUNT
) -> DataFrame:
    """Return the latest ``count`` genuine transactions used for each card's limit, ranked from 1 in ``recency``."""
    genuine_txns = ledger.filter(
        is_genuine() & all_not_null("card_id", "amount", "transaction_dt")
    )
    return top_n_per_key(
        genuine_txns,
        ["card_id"],
        [desc(name) for name in TIME_ORDER],
        count,
        rank="recency",
    )


def compute_current_limits(
    ledger: DataFrame,
    count: int = moments.RECENT_AMOUNT_COUNT,
    sigmas: float = moments.SIGMAS,
) -> DataFrame:
    """Compute each card's limit: the mean plus ``sigmas`` standard deviations of its last ``count`` genuine amounts."""
    recent_amounts = (
        get_latest_genuine(ledger, count)
        .groupBy("card_id")
        .agg(collect_list("amount").alias("amounts"))
    )
    return moments.with_moments(recent_amounts, "amounts").select(
        "card_id", *_limit_columns(sigmas)
    )


def compute_point_in_time_limits(ledger: DataFrame) -> DataFrame:
    """Compute each transaction's limit from its card's earlier genuine amounts, and flag whether it was exceeded."""
    txns_with_history = with_card_history(
        ledger.filter(all_not_null("card_id", "amount", "transaction_dt")),
        RECENT_GENUINE_AMOUNTS,
    )
    limits = moments.with_moments(txns_with_history, "recent_amounts").select(
        "txn_id", "card_id", "amount", *_limit_columns()
    )
    return limits.withColumn("over_limit", holds(col("amount") > col("ucl"))).drop(
        "amount"
    )


def _limit_columns(sigmas: float = moments.SIGMAS) -> list[Column]:
    return [
        col("n").alias("n_amounts"),
        moments.mean().alias("mean_amount"),
        moments.population_stddev().alias("sd_amount"),
        moments.upper_control_limit(sigmas).alias("ucl"),
    ]


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's upper control limit from its last ten genuine amounts."""
    return compute_current_limits(Dataset(spark, data_dir).ledger)


def rolling_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control limit in effect at each ledger transaction."""
    return compute_point_in_time_limits(Dataset(spark, data_dir).ledger)
