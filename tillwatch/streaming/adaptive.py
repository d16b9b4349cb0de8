"""Screening with limits that adapt to each card's genuine spending without a profile reload."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    reverse,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.moments import RECENT_AMOUNT_COUNT
from tillwatch.functions.rules import is_genuine, is_judged
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import screen_in_order
from tillwatch.plans.profiles.limits import get_latest_genuine
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import KeyedTable
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.screening import ScreeningJob
from tillwatch.workspace import generate_unique_path


def recent_amount_table(location: str, ledger: DataFrame) -> KeyedTable:
    """Return the table of recent genuine amounts per card, oldest first, initializing it from ``ledger`` if missing."""
    table = KeyedTable(
        ledger.sparkSession,
        location,
        "card_id string, recent_amounts array<bigint>",
        ["card_id"],
    )
    table.create_if_missing(
        _collect_amounts_oldest_first(get_latest_genuine(ledger), "recent_amounts")
    )
    return table


@dataclass(kw_only=True)
class AdaptiveLimitJob(ScreeningJob):
    """A screening job that overrides a card's stored limit with a rolling control limit once it has ten genuine amounts."""

    amounts: KeyedTable

    def judge(self, messages: DataFrame) -> DataFrame:
        """Return the verdicts for a micro-batch, with ``ucl`` set to the limit applied to each message."""
        card_ids = messages.select("card_id")
        profiles = self.profiles.lookup(card_ids).join(
            self.amounts.lookup(card_ids), "card_id", "left"
        )
        return screen_in_order(
            messages,
            profiles,
            self.places,
            thresholds=self.thresholds,
            adaptive_limits=True,
        )

    def move_state(self, verdicts: DataFrame, label: str) -> None:
        """Update each card's last postcode, timestamp and recent amounts, leaving the stored limit unchanged."""
        genuine = top_n_per_key(
            verdicts.filter(is_genuine()),
            ["card_id"],
            [desc("msg_id")],
            RECENT_AMOUNT_COUNT,
            "recency",
        )
        card_ids = verdicts.select("card_id")
        stored_limits = self.profiles.lookup(card_ids).select("card_id", "ucl")
        super().move_state(genuine.drop("ucl").join(stored_limits, "card_id"), label)

        combined_amounts = concat(coalesce("recent_amounts", array()), "new_amounts")
        recent_amounts = reverse(
            F.slice(reverse(combined_amounts), 1, RECENT_AMOUNT_COUNT)
        )
        amounts_df = _collect_amounts_oldest_first(genuine, "new_amounts").join(
            self.amounts.lookup(card_ids), "card_id", "left"
        )
        self.amounts.upsert(
            amounts_df.withColumn("recent_amounts", recent_amounts), label
        )


def _collect_amounts_oldest_first(ranked_df: DataFrame, output_col: str) -> DataFrame:
    amounts = sort_array(collect_list(struct("recency", "amount")), asc=False)["amount"]
    return ranked_df.groupBy("card_id").agg(amounts.alias(output_col))


def stream_adaptive_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's verdict and applied limit, with limits based on the card's last ten genuine amounts."""
    dataset = Dataset(spark, data_dir)
    amounts = recent_amount_table(
        generate_unique_path(spark, "recent-amounts"), dataset.ledger
    )
    job = AdaptiveLimitJob.from_dataset(dataset, amounts=amounts)
    Replay(dataset.feed).run(job.start)
    applied_limit = when(is_judged(), col("ucl")).alias("ucl")
    return job.verdicts.read().select(
        "msg_id", "card_id", "amount", applied_limit, "status"
    )
