"""Periodic maintenance of the tables written by live screening. Screening is stopped for it and resumes afterwards.

Every step is atomic and idempotent, so a failed run leaves the tables readable and can simply be retried.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from tillwatch.plans.ledger.upkeep import backfill, compact, deduplicate_transactions
from tillwatch.plans.profiles.limits import compute_current_limits
from tillwatch.plans.profiles.loads import change_log_table, extend_change_log
from tillwatch.plans.profiles.members import get_holders_with_scores
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.ledger import as_transactions, build_history_entries
from tillwatch.sources.profiles import (
    PROFILE_FIELDS,
    with_updated_field,
    with_null_lineage,
)
from tillwatch.sources.tables import KeyedTable
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.screening import ScreeningJob
from tillwatch.workspace import materialize, generate_unique_path


def get_change_log(warehouse: Warehouse) -> KeyedTable:
    """Return the warehouse's change log of limits and scores."""
    return change_log_table(warehouse.spark, f"{warehouse.location}/profile-changes")


def run_maintenance(warehouse: Warehouse, holders: DataFrame) -> None:
    """Backfill and compact the ledger, then refresh the limits from it and the scores from ``holders``."""
    warehouse.ledger.check_exists()
    backfill(warehouse.ledger, warehouse.verdicts.read())
    _refresh_profiles(
        warehouse,
        ucl=compute_current_limits(as_transactions(compact(warehouse.ledger))),
        score=holders,
    )


def refresh_live_limits(warehouse: Warehouse) -> None:
    """Refresh only the limits, using the deduplicated ledger, which already includes the live verdicts."""
    _refresh_profiles(
        warehouse,
        ucl=compute_current_limits(
            deduplicate_transactions(as_transactions(warehouse.ledger.require()))
        ),
    )


def _refresh_profiles(warehouse: Warehouse, **updates: DataFrame) -> None:
    """Merge new field values into the profiles. The change log is written first, since it needs the old values."""
    now = datetime.now(UTC)
    warehouse.profile_store.settle(now)
    current_df = warehouse.profiles.require()
    updated_df = current_df.withColumn("old", struct(*updates))
    for field, values_df in updates.items():
        updated_df = with_updated_field(updated_df, values_df, field)
    changed_df = materialize(
        updated_df.filter(col("old") != struct(*updates)).select(*current_df.columns),
        "refreshed-profiles",
    )
    extend_change_log(
        get_change_log(warehouse),
        current_df.union(changed_df.withColumn("loaded_at", lit(now))),
    )
    warehouse.profiles.upsert(changed_df)


def warehouse_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles after screening and maintenance, with per-card counts of ledger rows and amounts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, generate_unique_path(spark, "warehouse"))
    warehouse.ledger.replace(build_history_entries(dataset.ledger))
    warehouse.profiles.replace(with_null_lineage(dataset.profiles))
    warehouse.places.replace(dataset.places)
    Replay(dataset.feed).run(ScreeningJob.in_warehouse(warehouse).start)
    run_maintenance(
        warehouse,
        get_holders_with_scores(
            dataset.table("card_members"), dataset.table("member_scores")
        ),
    )

    ledger = as_transactions(warehouse.ledger.read())
    txn_counts = ledger.groupBy("card_id").agg(count("*").alias("txns"))
    amount_counts = compute_current_limits(ledger).select("card_id", "n_amounts")
    report = (
        warehouse.profiles.read()
        .join(txn_counts, "card_id", "left")
        .join(amount_counts, "card_id", "left")
    )
    return report.fillna(0, ["txns", "n_amounts"]).select(
        "card_id", "txns", "n_amounts", *PROFILE_FIELDS
    )
