"""Tune rule parameters on the ledger: the three thresholds and a per-card spending limit."""

from __future__ import annotations

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tillwatch.functions.moments import SIGMAS
from tillwatch.functions.rules import DEFAULT_THRESHOLDS, is_genuine, all_not_null
from tillwatch.learning.features import TRAINING_CUTOFF, before
from tillwatch.plans.screening.backtest import (
    ThresholdGrid,
    rule_inputs,
    sweep_thresholds,
)
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize

# Grid search candidates. They include the current thresholds and every combination in the threshold sweep.
SEARCH_GRID = ThresholdGrid(
    sigmas=(2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0, 20.0),
    min_score=(0.0, 100.0, 150.0, 200.0, 250.0, 300.0),
    max_speed_kmh=(
        100.0,
        200.0,
        300.0,
        600.0,
        900.0,
        1200.0,
        5_000.0,
        50_000.0,
        1_000_000.0,
    ),
)

COVERAGE = 0.95
# Prior weight of the pooled variance, as an equivalent number of purchases on the card.
VARIANCE_PRIOR = 8
# Fallback and floor (log scale) for when the ledger is too small to estimate a variance.
DEFAULT_VARIANCE = 1.0
MIN_VARIANCE = 0.01


def find_best_thresholds(
    inputs: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
    grid: ThresholdGrid = SEARCH_GRID,
) -> DataFrame:
    """Return the thresholds with the best F1 before ``cutoff``, with test F1 for these and the current thresholds."""
    twice_true_pos = 2 * col("true_pos")
    f1 = try_divide(
        twice_true_pos, twice_true_pos + col("false_pos") + col("false_neg")
    )

    def get_split_f1(in_split: Column) -> Column:
        return coalesce(F.max(when(in_split, f1)), lit(0.0))

    param_names = list(vars(grid))
    grid_scores = (
        sweep_thresholds(
            inputs.withColumn("is_training", before(cutoff)), grid, by=["is_training"]
        )
        .groupBy(*param_names)
        .agg(
            get_split_f1(col("is_training")).alias("train_f1"),
            get_split_f1(~col("is_training")).alias("test_f1"),
        )
    )
    is_current = array(*param_names) == lit(
        [float(SIGMAS), DEFAULT_THRESHOLDS.min_score, DEFAULT_THRESHOLDS.max_speed_kmh]
    )
    return grid_scores.agg(
        max_by(struct(*grid_scores.columns), struct("train_f1", *param_names)).alias(
            "best"
        ),
        F.max(when(is_current, col("test_f1"))).alias("present_test_f1"),
    ).select("best.*", "present_test_f1")


def estimate_spending_limits(
    ledger: DataFrame,
    cards: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Estimate a limit for each of ``cards``: the ``coverage`` quantile of its genuine amounts from ``cutoff`` on.

    Amounts are modelled as log-normal with a per-card mean. Empirical Bayes shrinks each card's mean and variance
    towards the pooled estimates, more strongly for cards with less history, and the limit widens with the uncertainty.
    """
    log_amount = log(when(col("amount") > 0, col("amount")))
    training_df = ledger.filter(
        is_genuine() & all_not_null("card_id", "amount") & before(cutoff)
    )
    card_stats = training_df.groupBy("card_id").agg(
        count("*").alias("n_train"),
        count(log_amount).alias("n"),
        avg(log_amount).alias("level"),
        var_samp(log_amount).alias("variance"),
    )
    card_stats = materialize(card_stats, "spending")
    prior_mean, between_var, within_var = card_stats.agg(
        avg("level"), var_samp("level"), avg("variance")
    ).first()
    between_var, within_var = (
        DEFAULT_VARIANCE if var is None else max(var, MIN_VARIANCE)
        for var in (between_var, within_var)
    )

    n = col("n")
    dof = greatest(col("n") - 1, lit(0))
    variance = (dof * col("variance") + VARIANCE_PRIOR * within_var) / (
        dof + VARIANCE_PRIOR
    )
    posterior_var = 1 / (1 / between_var + n / variance)
    posterior_mean = posterior_var * (
        (prior_mean or 0.0) / between_var + n * col("level") / variance
    )
    limit = exp(
        posterior_mean + NormalDist().inv_cdf(coverage) * sqrt(variance + posterior_var)
    )
    cards_with_stats = (
        cards.select("card_id").distinct().join(card_stats, "card_id", "left").fillna(0)
    )
    return cards_with_stats.select("card_id", "n_train", limit.alias("spend_limit"))


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune thresholds on the training period and compare them with the current thresholds on the test period."""
    data = Dataset(spark, data_dir)
    return find_best_thresholds(
        rule_inputs(data.ledger, data.table("member_scores"), data.places)
    )


def learn_spending_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a limit covering 95% of future genuine amounts for every issued card, even those with no history."""
    data = Dataset(spark, data_dir)
    return estimate_spending_limits(data.ledger, data.table("card_members"))
