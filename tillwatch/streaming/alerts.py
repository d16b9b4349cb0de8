"""Streaming alerts for declined transactions, including the cardholder to notify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds, is_fraud
from tillwatch.operators.joins import lookup_join, prefilter_by_keys
from tillwatch.operators.screening import (
    FLAGS,
    with_profile_defaults,
    with_travel_metrics,
    with_verdict,
)
from tillwatch.plans.profiles.members import get_current_holders
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.messages import decode
from tillwatch.sources.tables import Table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.workspace import materialize, generate_unique_path

ALERT_SCHEMA = (
    "msg_id bigint, card_id string, holder_id bigint, amount bigint, transaction_dt timestamp, town string, "
    "reasons array<string>"
)


class RefusalAlerts:
    """Screens messages against static profiles and alerts on each decline with its reasons, town and member to notify."""

    def __init__(
        self,
        location: str,
        profiles: DataFrame,
        places: DataFrame,
        holders: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.table = Table(profiles.sparkSession, location, ALERT_SCHEMA)
        self.places = places
        self.thresholds = thresholds
        # Pre-join profiles and holders: joining the feed twice on the same key would prevent splitting skewed partitions.
        holder_ids = holders.select("card_id", col("member_id").alias("holder_id"))
        cards = profiles.withColumn("known_card", lit(True)).join(
            holder_ids, "card_id", "full"
        )
        self.cards = materialize(cards, "cards")

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the alert query on a stream of raw messages."""
        return schedule.append_each(
            decode(feed).drop("payload"), self.alerts, self.table
        )

    def alerts(self, messages: DataFrame) -> DataFrame:
        """Build the alerts for a table or micro-batch of decoded messages."""
        triggered_rules = array_compact(
            array(*(when(col(flag), flag) for flag in FLAGS))
        )
        reasons = when(col("known_card"), triggered_rules).otherwise(
            lit(["unknown_card"])
        )
        enriched = with_profile_defaults(
            lookup_join(
                messages,
                prefilter_by_keys(self.cards, messages.select("card_id")),
                "card_id",
            )
        )
        declined = with_verdict(
            with_travel_metrics(enriched, self.places), self.thresholds
        ).filter(is_fraud())
        declined_with_town = lookup_join(
            declined, self.places.select("postcode", "town"), "postcode"
        )
        return declined_with_town.withColumn("reasons", reasons).select(
            *self.table.schema.names
        )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the stored alerts for declined transactions."""
    dataset = Dataset(spark, data_dir)
    holders = get_current_holders(dataset.table("card_members"))
    places = materialize(dataset.places, "places")
    alerts = RefusalAlerts(
        generate_unique_path(spark, "alerts"), dataset.profiles, places, holders
    )
    Replay(dataset.feed).run(alerts.start)
    return alerts.table.read()
