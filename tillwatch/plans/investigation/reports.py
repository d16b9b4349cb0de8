"""Reports of recorded fraud by day, area and terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    date_add,
    desc,
    try_divide,
    unix_date,
    when,
)

from tillwatch.functions import moments
from tillwatch.functions.clock import utc_date
from tillwatch.functions.rules import (
    is_fraud,
    is_genuine,
    is_judged,
    all_not_null,
    total_amount,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import with_area

TOP_TERMINALS = 10
# A day is a spike when it exceeds the control limit of this many preceding days and has at least this many rows.
SPIKE_BASELINE_DAYS = 14
SPIKE_MIN_TXNS = 5


def rollup_by_day_and_area(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate outcomes by date and area. A null date or area marks a subtotal; both null marks the grand total."""
    txns = with_area(ledger.filter(all_not_null("transaction_dt")), places).withColumn(
        "txn_date", utc_date("transaction_dt")
    )
    cube = txns.cube("txn_date", "area").agg(
        count("*").alias("txns"),
        count_if(is_fraud()).alias("fraud_txns"),
        count_if(is_genuine()).alias("genuine_txns"),
        countDistinct("card_id").alias("cards"),
        total_amount(is_fraud()).alias("fraud_amount"),
    )
    measures = cube.columns[2:]
    # A cube over empty input has no grand total, so union in a row of zeros.
    zero_row = ledger.sparkSession.range(1).select(
        *(col("id").alias(name) for name in measures)
    )
    return (
        cube.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("txn_date", "area")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "fraud_rate",
            try_divide("fraud_txns", col("fraud_txns") + col("genuine_txns")),
        )
    )


def rank_terminals_by_fraud(
    ledger: DataFrame, places: DataFrame, top_n: int = TOP_TERMINALS
) -> DataFrame:
    """Return the ``top_n`` terminals per area, ranked by number of defrauded cards, then by fraud amount."""
    terminals = (
        with_area(ledger.filter(all_not_null("pos_id") & is_judged()), places)
        .groupBy("area", "pos_id")
        .agg(
            count("*").alias("txns"),
            count_if(is_fraud()).alias("fraud_txns"),
            countDistinct(when(is_fraud(), col("card_id"))).alias("fraud_cards"),
            total_amount(is_fraud()).alias("fraud_amount"),
        )
        .filter(col("fraud_txns") > 0)
    )
    ranked = top_n_per_key(
        terminals,
        ["area"],
        [desc("fraud_cards"), desc("fraud_amount"), "pos_id"],
        top_n,
        "rank_no",
    )
    return ranked.select("area", "rank_no", *terminals.columns[1:])


def find_terminal_spikes(ledger: DataFrame) -> DataFrame:
    """Find days on which a terminal exceeded the control limit of its own daily counts. Inactive days count as 0."""
    valid_txns = ledger.filter(all_not_null("pos_id", "transaction_dt"))
    daily_counts = valid_txns.groupBy(
        "pos_id", utc_date("transaction_dt").alias("txn_date")
    ).agg(count("*").alias("txns"), count_if(is_fraud()).alias("fraud_txns"))
    baseline_window = (
        Window.partitionBy("pos_id")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    first_eligible_date = valid_txns.agg(
        date_add(utc_date(F.min("transaction_dt")), SPIKE_BASELINE_DAYS)
    ).scalar()
    candidates = daily_counts.withColumn(
        "basis", collect_list("txns").over(baseline_window)
    ).filter((col("txn_date") >= first_eligible_date) & (col("txns") >= SPIKE_MIN_TXNS))
    return (
        moments.with_moments(candidates, "basis", count=SPIKE_BASELINE_DAYS)
        .select(
            *daily_counts.columns,
            moments.mean().alias("mean_txns"),
            moments.upper_control_limit().alias("ucl"),
        )
        .filter(col("txns") > col("ucl"))
    )


def fraud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recorded fraud by day and area, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return rollup_by_day_and_area(dataset.ledger, dataset.places)


def terminal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terminals with the most defrauded cards in each area."""
    dataset = Dataset(spark, data_dir)
    return rank_terminals_by_fraud(dataset.ledger, dataset.places)


def terminal_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a terminal's transaction volume spiked relative to the previous two weeks."""
    return find_terminal_spikes(Dataset(spark, data_dir).ledger)
