"""Current and point-in-time views of cardholders and their credit scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, desc, isnan, lit

from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    is_fraud,
    all_not_null,
    total_amount,
)
from tillwatch.operators.asof import as_of_join
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.members import SCHEMAS, read_member_table
from tillwatch.sources.tables import Table, store
from tillwatch.workspace import generate_unique_path


def get_current_holders(card_members: DataFrame) -> DataFrame:
    """Return each card's latest ``member_id``. Null timestamps count as oldest, and ties go to the highest ID."""
    latest_first = [desc("updated_at"), desc("member_id")]
    return top_n_per_key(card_members, ["card_id"], latest_first, 1).select(
        "card_id", "member_id"
    )


def get_current_scores(member_scores: DataFrame) -> DataFrame:
    """Return each member's latest valid score, breaking ties conservatively by taking the lowest."""
    return top_n_per_key(
        _filter_valid_scores(member_scores),
        ["member_id"],
        [desc("scored_at"), asc("score")],
        1,
    )


def get_holders_with_scores(
    card_members: DataFrame, member_scores: DataFrame
) -> DataFrame:
    """Return each card's current holder with that holder's current score."""
    scored_holders = lookup_join(
        get_current_holders(card_members),
        get_current_scores(member_scores),
        "member_id",
    )
    return scored_holders.select("card_id", "member_id", "score", "scored_at")


def holder_table(spark: SparkSession, target: str) -> Table:
    """Return the table of current holders and scores that ``ingest`` writes under ``target``."""
    return Table(
        spark,
        f"{target}/holders",
        "card_id string, member_id bigint, score double, scored_at timestamp",
    )


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy both member tables from a database or an export into ``target``, and write the ``holders`` table there."""
    ingested_tables = {
        name: store(read_member_table(spark, source, name, options), f"{target}/{name}")
        for name in SCHEMAS
    }
    return holder_table(spark, target).replace(
        get_holders_with_scores(**ingested_tables)
    )


def with_point_in_time_score(
    transactions: DataFrame, member_scores: DataFrame
) -> DataFrame:
    """Add the transacting member's ``score`` and ``scored_at`` as of each transaction's non-null timestamp."""
    joined_df = as_of_join(
        transactions,
        _filter_valid_scores(member_scores),
        key="member_id",
        fact_time="transaction_dt",
        fact_id="txn_id",
        since="scored_at",
        prefer=[asc("score")],
    )
    return joined_df.select(*transactions.columns, "version.score", "version.scored_at")


def find_owner_mismatches(ledger: DataFrame, card_members: DataFrame) -> DataFrame:
    """Return transactions whose ``member_id`` differs from the cardholder at transaction time."""
    joined_df = as_of_join(
        ledger.filter(all_not_null("card_id", "member_id", "transaction_dt")),
        card_members,
        key="card_id",
        fact_time="transaction_dt",
        fact_id="txn_id",
        since="updated_at",
        prefer=[desc("member_id")],
    )
    holder_id = col("version.member_id")
    return joined_df.filter(holder_id != col("member_id")).select(
        "txn_id",
        "card_id",
        "member_id",
        holder_id.alias("holder_id"),
        "transaction_dt",
        "status",
    )


def compute_member_exposure(
    card_members: DataFrame,
    member_scores: DataFrame,
    profiles: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Aggregate limits, activity and recorded fraud over each member's current cards, and add the member's score."""
    card_activity = ledger.groupBy("card_id").agg(
        count("*").alias("txns"),
        count_if(is_fraud()).alias("fraud_txns"),
        total_amount(is_fraud()).alias("fraud_amount"),
    )
    member_totals = (
        get_current_holders(card_members)
        .filter(all_not_null("member_id"))
        .join(profiles.select("card_id", "ucl"), "card_id", "left")
        .join(card_activity, "card_id", "left")
        .fillna(0, ["ucl", "txns", "fraud_txns", "fraud_amount"])
        .groupBy("member_id")
        .agg(
            count("*").alias("cards"),
            F.sum("ucl").alias("total_ucl"),
            *(
                F.sum(name).alias(name)
                for name in ("txns", "fraud_txns", "fraud_amount")
            ),
            count_if(col("fraud_txns") > 0).alias("defrauded_cards"),
        )
    )
    scored_members = member_totals.join(
        get_current_scores(member_scores), "member_id", "left"
    )
    return scored_members.select("member_id", "score", *member_totals.columns[1:])


def _filter_valid_scores(member_scores: DataFrame) -> DataFrame:
    return member_scores.filter(all_not_null("score") & ~isnan("score"))


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported member tables and return the stored table of current holders and scores."""
    return ingest(spark, str(data_dir), generate_unique_path(spark, "members"))


def score_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped transaction with its member's point-in-time score. A missing score counts as low."""
    dataset = Dataset(spark, data_dir)
    scored_txns = with_point_in_time_score(
        dataset.ledger.filter(all_not_null("transaction_dt")),
        dataset.table("member_scores"),
    )
    is_low_score = coalesce("score", lit(0.0)) < DEFAULT_THRESHOLDS.min_score
    return scored_txns.select(
        "txn_id", "member_id", "score", "scored_at", is_low_score.alias("low_score")
    )


def owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger transactions whose member did not hold the card at the time."""
    dataset = Dataset(spark, data_dir)
    return find_owner_mismatches(dataset.ledger, dataset.table("card_members"))


def member_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card count, total limit and recorded fraud per member."""
    dataset = Dataset(spark, data_dir)
    return compute_member_exposure(
        dataset.table("card_members"),
        dataset.table("member_scores"),
        dataset.profiles,
        dataset.ledger,
    )
