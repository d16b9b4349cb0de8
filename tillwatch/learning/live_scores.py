"""Fraud model for the live feed. Scoring is stateless: it uses only the message and saved lookup tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.learning import classifier
from tillwatch.learning.features import (
    TRAINING_CUTOFF,
    Feature,
    basic_features,
    before,
    compute_card_baselines,
    profile_features,
    terminal_risks,
)
from tillwatch.operators.joins import lookup_join, prefilter_by_keys
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import get_postcode_positions
from tillwatch.sources.messages import decode, is_complete
from tillwatch.sources.tables import Table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.workspace import generate_unique_path

# Join key for each lookup table saved alongside the model.
CONTEXT_KEYS = {"cards": "card_id", "terminals": "pos_id", "postcodes": "postcode"}


def train_live_model(
    ledger: DataFrame,
    profiles: DataFrame,
    places: DataFrame,
    location: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> None:
    """Train on transactions before ``cutoff`` and save the model and its lookup tables to a new directory."""
    limits_and_scores = profiles.select("card_id", "ucl", "score")
    lookups = {
        "cards": compute_card_baselines(ledger, places, cutoff).join(
            limits_and_scores, "card_id", "full"
        ),
        "terminals": terminal_risks(ledger, cutoff),
        "postcodes": get_postcode_positions(places),
    }
    for name, lookup_df in lookups.items():
        lookup_df.write.parquet(f"{location}/{name}")
    saved_lookups = _load_context(ledger.sparkSession, location)
    training_df = _build_feature_table(
        ledger.filter(before(cutoff) & is_complete()), saved_lookups, "status"
    )
    classifier.fit(training_df, _features()).save(f"{location}/model")


class LiveScores:
    """Predicts the fraud probability of each complete message using the model saved at ``model_location``."""

    def __init__(self, spark: SparkSession, location: str, model_location: str) -> None:
        self.table = Table(
            spark, location, "msg_id bigint, card_id string, fraud_probability double"
        )
        self.model = PipelineModel.load(f"{model_location}/model")
        self.context = _load_context(spark, model_location)

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that decodes and scores raw messages."""
        return schedule.append_each(
            decode(feed).drop("payload").filter(is_complete()), self.scores, self.table
        )

    def scores(self, messages: DataFrame) -> DataFrame:
        """Score a table or micro-batch of decoded, complete messages."""
        lookups = {
            key: prefilter_by_keys(lookup_df, messages.select(key))
            for key, lookup_df in self.context.items()
        }
        features_df = _build_feature_table(messages, lookups, "msg_id", "card_id")
        return classifier.with_probability(self.model, features_df).select(
            *self.table.schema.names
        )


def _load_context(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {
        key: spark.read.parquet(f"{location}/{name}")
        for name, key in CONTEXT_KEYS.items()
    }


def _build_feature_table(
    transactions: DataFrame, lookups: dict[str, DataFrame], *passthrough_cols: str
) -> DataFrame:
    for key, lookup_df in lookups.items():
        transactions = lookup_join(transactions, lookup_df, key)
    return classifier.build_feature_table(transactions, _features(), *passthrough_cols)


def _features() -> list[Feature]:
    return [*basic_features(), *profile_features()]


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the ledger, replay the feed and return each complete message's stored fraud probability."""
    data = Dataset(spark, data_dir)
    location = generate_unique_path(spark, "live-model")
    train_live_model(data.ledger, data.profiles, data.places, location)
    scorer = LiveScores(spark, generate_unique_path(spark, "model-scores"), location)
    Replay(data.feed).run(scorer.start)
    return scorer.table.read()
