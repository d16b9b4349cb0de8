"""Data quality checks on the inputs: malformed values, missing reference data and distribution drift."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    struct,
    trim,
    when,
)

from tillwatch.functions.rules import holds, is_judged, all_not_null, total_amount
from tillwatch.operators.slices import Slices
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import with_area
from tillwatch.sources.history import DATA, HEADER, HISTORY_FIELDS, SHORT, split_history
from tillwatch.sources.messages import with_typed_fields
from tillwatch.sources.tables import store
from tillwatch.workspace import generate_unique_path

_log = logging.getLogger(__name__)

DRIFT_BINS = 10
# Added to every bin count so that an empty bin does not make the PSI infinite.
DRIFT_SMOOTHING = 0.5


def history_report(lines: DataFrame) -> DataFrame:
    """Return one row with a history file's header, short and data line counts, and validity counts in ``fields``."""
    split_df = split_history(lines)
    typed_df = with_typed_fields(split_df.withColumn("text", struct(*HISTORY_FIELDS)))
    checks = {name: col(name).isNotNull() for name in HISTORY_FIELDS}
    checks.update(card_id=col("card_id").rlike(r"\A[0-9]+\z"), status=is_judged())
    line_counts = (
        count_if(col("kind") == kind).alias(f"{kind}_lines")
        for kind in (HEADER, SHORT, DATA)
    )
    return typed_df.agg(
        *line_counts,
        array(*(_field_counts(name, check) for name, check in checks.items())).alias(
            "fields"
        ),
    )


def _field_counts(name: str, is_valid: Column) -> Column:
    is_data = col("kind") == DATA
    n_valid = count_if(is_data & is_valid)
    n_empty = count_if(is_data & (trim(col("text")[name]) == ""))
    return struct(
        lit(name).alias("field_name"),
        n_valid.alias("n_valid"),
        n_empty.alias("n_empty"),
        (count_if(is_data) - n_valid - n_empty).alias("n_invalid"),
    )


def find_cards_without_profile(
    messages: DataFrame, profiles: DataFrame, card_members: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return cards in the feed that have no profile, with message statistics and whether they were issued or used."""
    card_stats = (
        messages.filter(all_not_null("card_id"))
        .groupBy("card_id")
        .agg(
            count("*").alias("messages"),
            total_amount().alias("total_amount"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    # Use left joins: Spark would push an anti join below the aggregation, where hot cards still cause skew.
    for flag_name, table in (
        ("has_profile", profiles),
        ("issued", card_members),
        ("has_history", ledger),
    ):
        card_flags = table.select("card_id").distinct().withColumn(flag_name, lit(True))
        card_stats = card_stats.join(card_flags, "card_id", "left").fillna(
            {flag_name: False}
        )
    return card_stats.filter(~col("has_profile")).drop("has_profile")


def find_unlocated_postcodes(
    ledger: DataFrame, messages: DataFrame, places: DataFrame
) -> DataFrame:
    """Return postcodes in use that have no valid coordinates, with the reason and usage counts."""
    postcode_usage = _union_ledger_and_messages(
        ledger, messages, "postcode", "card_id"
    ).filter(all_not_null("postcode"))
    reason = when(col("located").isNull(), "absent").otherwise("bad_coordinates")
    return (
        postcode_usage.groupBy("postcode", "card_id")
        .agg(
            count_if(~col("is_live")).alias("txns"),
            count_if("is_live").alias("messages"),
        )
        .groupBy("postcode")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("messages").alias("messages"),
            count("card_id").alias("cards"),
        )
        .join(places.select("postcode", "located"), "postcode", "left")
        .filter(~holds(col("located")))
        .select("postcode", reason.alias("reason"), "txns", "messages", "cards")
    )


def compute_drift_by_area(
    ledger: DataFrame, messages: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute each area's population stability index (PSI) of live vs. ledger amounts, binned by ledger deciles."""
    amounts = with_area(
        _union_ledger_and_messages(ledger, messages, "postcode", "amount").filter(
            all_not_null("amount")
        ),
        places,
    )
    bin_edges = _exact_quantiles(
        ledger.filter(all_not_null("amount")), "amount", DRIFT_BINS
    )
    bin_number = sum((col("amount") > lit(edge)).cast("int") for edge in bin_edges)
    bin_counts = amounts.groupBy("area", "is_live", bin_number.alias("bin")).count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def bin_proportion(source_filter: Column, bin_index: int) -> Column:
        rows_in_bin = count_where(source_filter & (col("bin") == bin_index))
        return (rows_in_bin + DRIFT_SMOOTHING) / (
            count_where(source_filter) + DRIFT_SMOOTHING * DRIFT_BINS
        )

    is_live = col("is_live")
    is_historical = ~col("is_live")
    proportions = [
        (bin_proportion(is_historical, i), bin_proportion(is_live, i))
        for i in range(DRIFT_BINS)
    ]
    psi = sum(
        (actual - expected) * log(actual / expected) for expected, actual in proportions
    )
    area_stats = bin_counts.groupBy("area").agg(
        count_where(is_historical).alias("txns"),
        count_where(is_live).alias("messages"),
        psi.alias("psi"),
    )
    return area_stats.filter((col("txns") > 0) & (col("messages") > 0))


def _exact_quantiles(df: DataFrame, column: str, num_bins: int) -> list:
    """Compute the column's ``num_bins - 1`` exact quantile boundaries from cumulative value counts."""
    counts = df.groupBy(column).count()
    total = df.count()
    cumulative_counts = Slices.plan(counts, [], [column]).running(
        counts, {"count": F.sum}
    )
    candidates = (
        when(col("count") * num_bins >= i * total, col(column))
        for i in range(1, num_bins)
    )
    return list(cumulative_counts.agg(*map(F.min, candidates)).first())


def _union_ledger_and_messages(
    ledger: DataFrame, messages: DataFrame, *columns: str
) -> DataFrame:
    return ledger.select(*columns, lit(False).alias("is_live")).union(
        messages.select(*columns, lit(True))
    )


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty and invalid values per field of the history file, and log its line counts by kind."""
    report = history_report(Dataset(spark, data_dir).table("history_lines"))
    stored_report = store(report, generate_unique_path(spark, "history-report"))
    _log.info("History file: %s", stored_report.drop("fields").first().asDict())
    return stored_report.select(inline("fields"))


def unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that are always declined because they have no profile, flagging whether each was ever issued."""
    dataset = Dataset(spark, data_dir)
    return find_cards_without_profile(
        dataset.messages,
        dataset.profiles,
        dataset.table("card_members"),
        dataset.ledger,
    )


def gazetteer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcodes without valid coordinates, whose transactions bypass the speed rule."""
    dataset = Dataset(spark, data_dir)
    return find_unlocated_postcodes(dataset.ledger, dataset.messages, dataset.places)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each area's drift between live amounts and the historical amounts used to compute the limits."""
    dataset = Dataset(spark, data_dir)
    return compute_drift_by_area(dataset.ledger, dataset.messages, dataset.places)
