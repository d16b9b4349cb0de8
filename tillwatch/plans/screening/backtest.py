"""Backtest the rules against recorded outcomes, using point-in-time inputs for each transaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions import moments
from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    holds,
    is_fraud,
    is_genuine,
    is_judged,
    all_not_null,
    total_amount,
)
from tillwatch.operators.lookback import (
    LAST_GENUINE,
    RECENT_GENUINE_AMOUNTS,
    with_card_history,
    with_travel_since_last_genuine,
)
from tillwatch.plans.profiles.members import with_point_in_time_score
from tillwatch.sources.dataset import Dataset


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for a grid search over the three thresholds."""

    sigmas: Sequence[float] = (2, 3, 4, 5)
    min_score: Sequence[float] = (150, 200, 250, 300)
    max_speed_kmh: Sequence[float] = (300, 600, 900, 1200)


def rule_inputs(
    ledger: DataFrame, member_scores: DataFrame, places: DataFrame
) -> DataFrame:
    """Return labelled transactions with their card's point-in-time moments, ``score`` and ``speed_kmh``."""
    labelled = ledger.filter(
        all_not_null("card_id", "transaction_dt") & is_judged()
    ).drop("pos_id")
    scored = (
        with_point_in_time_score(labelled, member_scores)
        .drop("member_id", "scored_at")
        .fillna({"score": 0.0})
    )
    enriched = with_card_history(
        scored, LAST_GENUINE, RECENT_GENUINE_AMOUNTS, derived_from=labelled
    )
    return with_travel_since_last_genuine(
        moments.with_moments(enriched.filter(all_not_null("amount")), "recent_amounts"),
        places,
    )


def evaluate_rules(
    inputs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and amounts for each rule and for all three combined."""
    rules = {
        "limit": holds(col("amount") > moments.upper_control_limit()),
        "score": col("score") < thresholds.min_score,
        "speed": holds(col("speed_kmh") > thresholds.max_speed_kmh),
    }
    flagged = inputs.select(
        "status", "amount", *(rule.alias(name) for name, rule in rules.items())
    )
    flagged = flagged.withColumn("any", col("limit") | col("score") | col("speed"))
    true_pos = col("true_pos")
    metrics = flagged.agg(
        array(*map(_confusion_matrix, [*rules, "any"])).alias("rules")
    ).select(inline("rules"))
    return metrics.select(
        "rule_name",
        "true_pos",
        "false_pos",
        "false_neg",
        "true_neg",
        try_divide(true_pos, true_pos + col("false_pos")).alias("precision_rate"),
        try_divide(true_pos, true_pos + col("false_neg")).alias("recall_rate"),
        "caught_amount",
        "refused_amount",
    )


def _confusion_matrix(rule: str) -> Column:
    fired = col(rule)
    return struct(
        lit(rule).alias("rule_name"),
        count_if(fired & is_fraud()).alias("true_pos"),
        count_if(fired & is_genuine()).alias("false_pos"),
        count_if(~fired & is_fraud()).alias("false_neg"),
        count_if(~fired & is_genuine()).alias("true_neg"),
        total_amount(fired & is_fraud()).alias("caught_amount"),
        total_amount(fired & is_genuine()).alias("refused_amount"),
    )


def sweep_thresholds(
    inputs: DataFrame, grid: ThresholdGrid = ThresholdGrid(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix for every threshold combination in ``grid``, grouped by the ``by`` columns.

    Transactions are pre-aggregated by the most permissive value of each threshold that still flags them. Only that
    histogram, whose size is bounded by the grid, is then exploded across the combinations.
    """
    limit_hits = [
        when(col("amount") > moments.upper_control_limit(value), value)
        for value in sorted(grid.sigmas, reverse=True)
    ]
    score_hits = [when(col("score") < value, value) for value in sorted(grid.min_score)]
    speed_hits = [
        when(col("speed_kmh") > value, value)
        for value in sorted(grid.max_speed_kmh, reverse=True)
    ]
    bin_cols = [
        coalesce(*limit_hits).alias("over"),
        coalesce(*score_hits).alias("under"),
        coalesce(*speed_hits).alias("faster"),
    ]
    histogram = inputs.groupBy(*by, "status", *bin_cols).count()
    # Add a zero-count row in the null group so that every combination appears even when the input is empty.
    histogram = histogram.unionByName(
        inputs.sparkSession.range(1).toDF("count"), allowMissingColumns=True
    )
    for name, values in vars(grid).items():
        histogram = histogram.withColumn(name, explode(lit(list(values))))
    flagged = holds(
        (col("sigmas") <= col("over"))
        | (col("min_score") >= col("under"))
        | (col("max_speed_kmh") <= col("faster"))
    )
    outcomes = {
        "true_pos": flagged & is_fraud(),
        "false_pos": flagged & is_genuine(),
        "false_neg": ~flagged & is_fraud(),
        "true_neg": ~flagged & is_genuine(),
    }
    counts = (
        F.sum(when(outcome, col("count")).otherwise(0)).alias(name)
        for name, outcome in outcomes.items()
    )
    return histogram.groupBy(*by, *vars(grid)).agg(*counts)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule against the ledger, reporting detected fraud and false declines."""
    data = Dataset(spark, data_dir)
    return evaluate_rules(
        rule_inputs(data.ledger, data.table("member_scores"), data.places)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 64 threshold combinations against the ledger, reporting detected fraud and false declines."""
    data = Dataset(spark, data_dir)
    return sweep_thresholds(
        rule_inputs(data.ledger, data.table("member_scores"), data.places)
    )
