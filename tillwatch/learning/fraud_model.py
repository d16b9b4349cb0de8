"""Train a fraud model on ledger rows before a cutoff, score the later rows, and explain the high scores."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, posexplode, sort_array, struct

from tillwatch.functions.rules import all_not_null
from tillwatch.learning import classifier
from tillwatch.learning.features import (
    TRAINING_CUTOFF,
    RECENT_ACTIVITY,
    Feature,
    basic_features,
    before,
    terminal_risks,
    timeline_features,
)
from tillwatch.operators.lookback import with_card_history
from tillwatch.operators.slices import Slices
from tillwatch.plans.profiles.members import with_point_in_time_score
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import with_position
from tillwatch.sources.tables import store
from tillwatch.workspace import materialize, generate_unique_path

_log = logging.getLogger(__name__)

HIGH_PROBABILITY = 0.25
REASONS_PER_SCORE = 3
# Rows with card history are wide, so split a terminal as a skewed key once it reaches this share of an average partition.
BUSY_TERMINAL_SHARE = 0.25


def build_ledger_features(
    ledger: DataFrame,
    member_scores: DataFrame,
    places: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Build features for each transaction from its card's history and the labels before ``cutoff``."""
    valid_df = ledger.filter(all_not_null("card_id", "amount", "transaction_dt"))
    geocoded_df = with_position(
        with_point_in_time_score(valid_df, member_scores).drop(
            "member_id", "scored_at"
        ),
        places,
    )
    enriched_df = with_card_history(geocoded_df, RECENT_ACTIVITY, derived_from=valid_df)
    risks_df = materialize(terminal_risks(ledger, cutoff), "terminal-risks")
    enriched_df = Slices.plan(
        valid_df, ["pos_id"], ["txn_id"], BUSY_TERMINAL_SHARE, bounded=True
    ).lookup(enriched_df, risks_df)
    features_df = classifier.build_feature_table(
        enriched_df, _features(), "txn_id", "card_id", "transaction_dt", "status"
    )
    return materialize(features_df, "features")


def train(features_df: DataFrame, cutoff: datetime = TRAINING_CUTOFF) -> PipelineModel:
    """Fit the model to the rows from ``build_ledger_features`` that are dated before ``cutoff``."""
    return classifier.fit(features_df.filter(before(cutoff)), _features())


def train_and_score(
    features_df: DataFrame, output_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train, score rows at or after ``cutoff``, and save the ``model`` and its holdout ``quality`` to a new directory."""
    model = train(features_df, cutoff)
    model.save(f"{output_dir}/model")
    scored_df = classifier.with_probability(model, features_df.filter(~before(cutoff)))
    report = store(classifier.quality(scored_df), f"{output_dir}/quality")
    _log.info(
        "Saved the model in %s. On the later rows: %s",
        output_dir,
        report.first().asDict(),
    )
    return scored_df.select("txn_id", "card_id", "fraud_probability")


def get_top_reasons(
    model: PipelineModel, features_df: DataFrame, threshold: float = HIGH_PROBABILITY
) -> DataFrame:
    """Return the top positive feature contributions for each row scored at or above ``threshold``, largest first.

    ``log_odds`` is the feature's exact contribution to the score, relative to a transaction with neutral features.
    ``odds_factor`` expresses the same contribution as a multiplier on the odds of fraud.
    """
    weights = classifier.weights(model)
    contributions = (
        struct(
            (col(feature.name) * weights[feature.name]).alias("log_odds"),
            lit(feature.name).alias("feature"),
            col(feature.name).alias("feature_value"),
            lit(feature.reason).alias("reason"),
        )
        for feature in _features()
    )
    top_contributions = F.slice(
        sort_array(array(*contributions), asc=False), 1, REASONS_PER_SCORE
    )
    return (
        classifier.with_probability(model, features_df)
        .filter(col("fraud_probability") >= threshold)
        .select(
            "txn_id",
            "card_id",
            "fraud_probability",
            posexplode(top_contributions).alias("place", "term"),
        )
        .filter(col("term.log_odds") > 0)
        .select(
            "txn_id",
            "card_id",
            "fraud_probability",
            (col("place") + 1).alias("reason_rank"),
            "term.feature",
            "term.feature_value",
            "term.reason",
            "term.log_odds",
            exp("term.log_odds").alias("odds_factor"),
        )
    )


def _features() -> list[Feature]:
    return [*basic_features(), *timeline_features()]


def learn_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of each holdout ledger transaction, using a model trained only on earlier labels."""
    dataset = Dataset(spark, data_dir)
    features_df = build_ledger_features(
        dataset.ledger, dataset.table("member_scores"), dataset.places
    )
    return train_and_score(features_df, generate_unique_path(spark, "fraud-model"))


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three human-readable reasons for each holdout transaction with a high fraud probability."""
    dataset = Dataset(spark, data_dir)
    features_df = build_ledger_features(
        dataset.ledger, dataset.table("member_scores"), dataset.places
    )
    return get_top_reasons(
        train(features_df), features_df.filter(~before(TRAINING_CUTOFF))
    )
