"""Card history features for each ledger row, computed with a single sort of the card's timeline."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, count_if, last, struct, when

from tillwatch.functions import moments
from tillwatch.functions.rules import is_genuine, all_not_null
from tillwatch.operators.screening import with_travel_metrics
from tillwatch.operators.slices import Slices
from tillwatch.workspace import materialize

TIME_ORDER = ("transaction_dt", "txn_id")


@dataclass(frozen=True)
class LookbackFeature:
    """A feature that ``add`` computes over ``slices.window`` from the previous ``count`` rows matching ``of``."""

    of: Callable[[], Column]
    count: int
    add: Callable[[DataFrame, Slices], DataFrame]


def with_card_history(
    rows: DataFrame, *features: LookbackFeature, derived_from: DataFrame | None = None
) -> DataFrame:
    """Add the columns of ``features`` to ledger rows, processing each card's rows in ``TIME_ORDER``.

    If ``rows`` is expensive to compute, pass its source ledger rows as ``derived_from``. Hot cards are then detected
    from the source, so ``rows`` is evaluated only once.
    """
    slices = Slices.plan(
        rows if derived_from is None else derived_from,
        ["card_id"],
        TIME_ORDER,
        bounded=True,
    )
    if slices.any_hot and derived_from is not None:
        rows = materialize(rows, "timelines")

    def add_features(sliced: DataFrame) -> DataFrame:
        for feature in features:
            sliced = feature.add(sliced, slices)
        return sliced

    return slices.look_back(
        rows, [(feature.of(), feature.count) for feature in features], add_features
    )


def with_travel_since_last_genuine(
    rows: DataFrame, postcode_positions: DataFrame
) -> DataFrame:
    """Add the travel distance, elapsed time and speed since the transaction found by ``LAST_GENUINE``."""
    origin_columns = {
        "last_postcode": col("last_genuine.postcode"),
        "last_ts": col("last_genuine.transaction_dt"),
    }
    return with_travel_metrics(rows.withColumns(origin_columns), postcode_positions)


def _add_last_genuine(rows: DataFrame, slices: Slices) -> DataFrame:
    genuine_txn = when(is_genuine(), struct("txn_id", "postcode", "transaction_dt"))
    return rows.withColumn(
        "last_genuine", last(genuine_txn, ignorenulls=True).over(slices.earlier_rows)
    )


def _has_genuine_amount() -> Column:
    return is_genuine() & all_not_null("amount")


def _add_recent_amounts(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add the previous ten genuine amounts, using a range window over their running count."""
    with_running_count = rows.withColumn(
        "_amounts_before", count_if(_has_genuine_amount()).over(slices.earlier_rows)
    )
    recent_window = (
        Window.partitionBy(*slices.partition)
        .orderBy("_amounts_before")
        .rangeBetween(-moments.RECENT_AMOUNT_COUNT, -1)
    )
    amounts = collect_list(when(is_genuine(), col("amount"))).over(recent_window)
    return with_running_count.select(*rows.columns, amounts.alias("recent_amounts"))


# Adds the struct ``last_genuine``: the ID, postcode and timestamp of the previous genuine transaction.
LAST_GENUINE = LookbackFeature(is_genuine, 1, _add_last_genuine)
# Adds the array ``recent_amounts``: the most recent genuine amounts before the current row.
RECENT_GENUINE_AMOUNTS = LookbackFeature(
    _has_genuine_amount, moments.RECENT_AMOUNT_COUNT, _add_recent_amounts
)
