"""Unsupervised anomaly scoring of transactions against each card's history.

Each card has a small model: a Student's t-distribution over its log amounts, and its transaction frequencies by area
and quarter of the day. All three are smoothed towards a population prior, which matters most for short histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    when,
)

from tillwatch.functions.clock import hour_of_day
from tillwatch.functions.rules import all_not_null
from tillwatch.learning.features import log_amount
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import UNKNOWN_AREA, with_area
from tillwatch.workspace import materialize

# Weight of the population prior, as a pseudo-count of transactions.
PRIOR_TXNS = 3
QUARTERS_PER_DAY = 4
# Variance floor for log amounts, so that a small change is not anomalous on a card that always pays the same amount.
MIN_VARIANCE = 0.05
# Degrees of freedom of the t-distribution. Its heavy tails keep an outlier amount from dominating location and time.
TAIL_DEGREES_OF_FREEDOM = 4


def compute_anomaly_scores(transactions: DataFrame, places: DataFrame) -> DataFrame:
    """Score each transaction by its leave-one-out negative log-likelihood under its card's model."""
    features_df = with_area(
        transactions.filter(all_not_null("card_id", "amount", "transaction_dt")), places
    ).select(
        "txn_id",
        "card_id",
        "area",
        # Decimal sums do not depend on row order, which keeps the scores deterministic.
        log_amount().cast("decimal(6,4)").alias("size"),
        floor(hour_of_day("transaction_dt") * QUARTERS_PER_DAY / 24)
        .cast("int")
        .alias("quarter"),
    )
    agg_exprs = {
        f"quarter_{quarter}": count_if(col("quarter") == quarter)
        for quarter in range(QUARTERS_PER_DAY)
    }
    agg_exprs.update(
        txns=count("*"), total=F.sum("size"), squares=F.sum(col("size") * col("size"))
    )
    aggregated_df = features_df.groupBy("card_id", "area").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    card_area_stats = materialize(aggregated_df, "habits")
    area_stats = card_area_stats.groupBy("area").agg(
        *(F.sum(name).alias(name) for name in agg_exprs)
    )
    joined_df = lookup_join(
        features_df,
        card_area_stats.groupBy("card_id").agg(_aggregate_model().alias("card")),
        "card_id",
    )
    joined_df = joined_df.withColumn(
        "everyone", area_stats.agg(_aggregate_model()).scalar()
    )
    area_surprisal = when(col("area") == UNKNOWN_AREA, 0.0).otherwise(
        _frequency_surprisal("areas", "area")
    )
    score = (
        _amount_surprisal()
        + area_surprisal
        + _frequency_surprisal("quarters", "quarter")
    )
    return joined_df.select("txn_id", "card_id", score.alias("anomaly_score"))


def _aggregate_model() -> Column:
    """Aggregate one row per area into a model struct. Its size is bounded by the number of gazetteer areas."""
    return struct(
        *(
            F.sum(name).cast("double").alias(name)
            for name in ("txns", "total", "squares")
        ),
        map_from_entries(collect_list(struct("area", "txns"))).alias("areas"),
        array(
            *(F.sum(f"quarter_{quarter}") for quarter in range(QUARTERS_PER_DAY))
        ).alias("quarters"),
    )


def _frequency_surprisal(counts_field: str, category_col: str) -> Column:
    card_count, population_count = (
        col(model_col)[counts_field][col(category_col)]
        for model_col in ("card", "everyone")
    )
    smoothed_count = (
        card_count - 1 + PRIOR_TXNS * population_count / col("everyone.txns")
    )
    return -log(smoothed_count / (col("card.txns") - 1 + PRIOR_TXNS))


def _amount_surprisal() -> Column:
    """Compute the amount's surprisal, replacing the row's contribution to its card's sums with the population mean."""
    log_value = col("size").cast("double")
    mean, mean_square = (
        (
            col("card")[name]
            - contribution
            + col("everyone")[name] / col("everyone.txns")
        )
        / col("card.txns")
        for name, contribution in (
            ("total", log_value),
            ("squares", log_value * log_value),
        )
    )
    variance = greatest(mean_square - mean * mean, lit(MIN_VARIANCE))
    return (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(F.pow(log_value - mean, 2) / variance / TAIL_DEGREES_OF_FREEDOM)
    )


def learn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ledger transaction is for its card by amount, location and time of day."""
    dataset = Dataset(spark, data_dir)
    return compute_anomaly_scores(dataset.ledger.drop("status"), dataset.places)
