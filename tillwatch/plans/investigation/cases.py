"""Group fraudulent transactions into cases and identify potentially compromised terminals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    lag,
    min_by,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.rules import (
    is_fraud,
    is_genuine,
    is_judged,
    all_not_null,
    total_amount,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.lookback import (
    LAST_GENUINE,
    TIME_ORDER,
    LookbackFeature,
    with_card_history,
)
from tillwatch.operators.scan import RowByRowFold, scan
from tillwatch.operators.slices import Slices
from tillwatch.plans.ledger.upkeep import deduplicate_transactions
from tillwatch.plans.profiles.members import get_current_holders
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize

EXPOSURE_WINDOW = timedelta(days=14)
MIN_VICTIMS = 2


def _add_after_fraud(rows: DataFrame, slices: Slices) -> DataFrame:
    return rows.withColumn("after_fraud", lag(is_fraud()).over(slices.window))


def find_consecutive_frauds(ledger: DataFrame) -> DataFrame:
    """Return one row per run of a card's fraudulent transactions with no genuine one between them.

    The rows of a run, and the genuine row that ends it, are grouped by the previous genuine transaction they share.
    """
    screened = ledger.filter(all_not_null("card_id", "transaction_dt") & is_judged())
    fraud_time = when(is_fraud(), col("transaction_dt"))
    runs = (
        with_card_history(
            screened, LAST_GENUINE, LookbackFeature(is_judged, 1, _add_after_fraud)
        )
        .filter(is_fraud() | col("after_fraud"))
        .groupBy("card_id", col("last_genuine.txn_id").alias("opened_after"))
        .agg(
            min_by("txn_id", struct(*TIME_ORDER)).alias("first_txn_id"),
            F.min(fraud_time).alias("started_at"),
            F.max(fraud_time).alias("ended_at"),
            count(fraud_time).alias("txns"),
            countDistinct(when(is_fraud(), col("pos_id"))).alias("terminals"),
            total_amount(is_fraud()).alias("total_amount"),
            F.max(when(is_genuine(), col("transaction_dt"))).alias("next_genuine_at"),
        )
        .drop("opened_after")
    )
    return runs.select("first_txn_id", *runs.drop("first_txn_id").columns)


def suspect_terminals(
    ledger: DataFrame,
    exposure_window: timedelta = EXPOSURE_WINDOW,
    min_victims: int = MIN_VICTIMS,
) -> DataFrame:
    """Find terminals where several cards had genuine activity within ``exposure_window`` before their first fraud."""
    valid_txns = ledger.filter(all_not_null("card_id", "transaction_dt"))
    visits = valid_txns.filter(is_genuine() & all_not_null("pos_id"))
    first_frauds = (
        valid_txns.filter(is_fraud())
        .groupBy("card_id")
        .agg(F.min("transaction_dt").alias("first_fraud"))
    )
    micros_before_fraud = unix_micros("first_fraud") - unix_micros("transaction_dt")
    exposed_at = when(
        micros_before_fraud.between(1, exposure_window // timedelta(microseconds=1)),
        col("transaction_dt"),
    )
    return (
        Slices.plan(visits, ["card_id"], ["txn_id"])
        .lookup(visits, first_frauds)
        .groupBy("pos_id", "card_id")
        .agg(F.min(exposed_at).alias("first"), F.max(exposed_at).alias("last"))
        .groupBy("pos_id")
        .agg(
            count("first").alias("victims"),
            count("*").alias("visitors"),
            (count("first") / count("*")).alias("victim_share"),
            F.min("first").alias("first_exposure"),
            F.max("last").alias("last_exposure"),
        )
        .filter(col("victims") >= min_victims)
    )


def find_exposed_cards(
    ledger: DataFrame, terminals: DataFrame, holders: DataFrame
) -> DataFrame:
    """Find cards with no fraud so far that used one of the ``suspect_terminals`` during its exposure period."""
    valid_txns = ledger.filter(all_not_null("card_id", "transaction_dt"))
    visits = lookup_join(
        valid_txns.filter(is_genuine()),
        materialize(terminals, "suspect-terminals"),
        "pos_id",
        "inner",
    )
    riskiest_terminal = F.min(
        struct(-col("victim_share"), "pos_id", "victim_share")
    ).alias("worst")
    return (
        visits.filter(
            col("transaction_dt").between(col("first_exposure"), col("last_exposure"))
        )
        .groupBy("card_id", "pos_id", "victim_share")
        .agg(F.max("transaction_dt").alias("latest"))
        .groupBy("card_id")
        .agg(
            count("*").alias("terminals"),
            F.max("latest").alias("last_exposed_at"),
            riskiest_terminal,
        )
        .join(
            valid_txns.filter(is_fraud()).select("card_id").distinct(),
            "card_id",
            "left_anti",
        )
        .join(
            holders.select("card_id", col("member_id").alias("holder_id")),
            "card_id",
            "left",
        )
        .select(
            "card_id",
            "holder_id",
            "terminals",
            "last_exposed_at",
            "worst.pos_id",
            "worst.victim_share",
        )
        .withColumnRenamed("pos_id", "worst_pos_id")
    )


class _UncoveredRefundFold(RowByRowFold):
    """Track the total of paid-out refunds not covered by purchases, which ``balance`` incorrectly deducts.

    ``balance`` is a running sum of all earlier genuine amounts, so covered refunds leave the state unchanged.
    """

    inputs = ("balance", "amount", "paid_out")
    outputs = "net_paid bigint"
    only_grows = True

    def step(self, state: int | None, row: tuple) -> tuple[int | None, tuple]:
        uncovered_total, (balance, amount, paid_out) = state or 0, row
        net_paid = balance + uncovered_total
        return uncovered_total - amount if paid_out and -amount > net_paid else state, (
            net_paid,
        )


def find_excess_refunds(ledger: DataFrame) -> DataFrame:
    """Find refunds, of any status, that exceed ``net_paid``.

    ``net_paid`` is the sum of the card's earlier genuine purchases at the terminal, minus the genuine refunds they
    covered. Transactions are deduplicated first.
    """
    is_refund = col("amount") < 0
    genuine_amount = when(is_genuine(), col("amount")).otherwise(0)
    deduplicated = deduplicate_transactions(
        ledger.filter(all_not_null("card_id", "pos_id", "amount", "transaction_dt"))
    )
    fold_inputs = {"balance": genuine_amount, "paid_out": is_genuine()}
    payments = materialize(
        deduplicated.filter(is_refund | is_genuine()).withColumns(fold_inputs),
        "payments",
    )
    slices = Slices.plan(payments, ["card_id", "pos_id"], TIME_ORDER)
    balances = slices.running(payments, {"balance": F.sum}).withColumn(
        "balance", col("balance") - genuine_amount
    )
    refunds = scan(
        slices.assign(balances.filter(is_refund)), slices, _UncoveredRefundFold()
    )
    excess_refunds = refunds.filter(col("net_paid") + col("amount") < 0)
    return excess_refunds.select(
        "txn_id", "card_id", "pos_id", "amount", "transaction_dt", "status", "net_paid"
    )


def fraud_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's consecutive fraudulent transactions into cases."""
    return find_consecutive_frauds(Dataset(spark, data_dir).ledger)


def points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals where cards may have been skimmed."""
    return suspect_terminals(Dataset(spark, data_dir).ledger)


def cards_to_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards exposed at a point of compromise but not yet defrauded, with their holders."""
    dataset = Dataset(spark, data_dir)
    return find_exposed_cards(
        dataset.ledger,
        suspect_terminals(dataset.ledger),
        get_current_holders(dataset.table("card_members")),
    )


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds not covered by earlier purchases. Their negative amounts never trigger the limit rule."""
    return find_excess_refunds(Dataset(spark, data_dir).ledger)
