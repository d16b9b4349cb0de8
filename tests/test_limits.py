"""Tests for control limits at boundary values and with very large amounts."""

import random
import statistics

import pytest

from tests.support import at, create_df, collect_sorted_tuples
from tillwatch.plans.profiles.limits import (
    compute_current_limits,
    compute_point_in_time_limits,
)
from tillwatch.plans.profiles.trimming import compute_trimmed_limits


def create_ledger_df(spark, **amounts):
    pairs = [
        (card_id, amount) for card_id, values in amounts.items() for amount in values
    ]
    rows = [
        (txn_id, card_id, amount, at(minutes=txn_id), "GENUINE")
        for txn_id, (card_id, amount) in enumerate(pairs)
    ]
    return create_df(
        spark,
        rows,
        "txn_id bigint, card_id string, amount bigint, transaction_dt timestamp, status string",
    )


def reference_trim_outliers(amounts):
    retained, iterations = amounts, 0
    while True:
        n, total = len(retained), sum(retained)
        scaled_variance = n * sum(value**2 for value in retained) - total**2
        inliers = [
            value
            for value in retained
            if n * value <= total or (n * value - total) ** 2 <= 9 * scaled_variance
        ]
        if len(inliers) == n:
            return (
                n,
                len(amounts) - n,
                iterations,
                pytest.approx(
                    statistics.mean(retained) + 3 * statistics.pstdev(retained)
                ),
            )
        retained, iterations = inliers, iterations + 1


def test_limit_equals_constant_amount_at_any_magnitude(spark):
    ledger_df = create_ledger_df(
        spark, a=[5] + [3331] * 10, b=[8_589_934_597] * 7, c=[2**63 - 1] * 10
    )
    expected = [("a", 10, 0, 3331), ("b", 7, 0, 8_589_934_597), ("c", 10, 0, 2.0**63)]
    assert (
        collect_sorted_tuples(
            compute_current_limits(ledger_df),
            "card_id",
            "n_amounts",
            "sd_amount",
            "ucl",
        )
        == expected
    )


def test_window_size_and_sigmas_are_configurable(spark):
    assert collect_sorted_tuples(
        compute_current_limits(
            create_ledger_df(spark, a=[999, 10, 30]), count=2, sigmas=1.5
        )
    ) == [("a", 2, 20, 10, 35)]


def test_extreme_amounts_do_not_overflow(spark):
    amounts = [-(2**63), 2**63 - 1] * 5
    assert collect_sorted_tuples(
        compute_current_limits(create_ledger_df(spark, a=amounts)), "sd_amount"
    ) == [(pytest.approx(2.0**63),)]


@pytest.mark.parametrize(
    "usual, larger", [(1000, 1007), (3, 8_589_934_597), (10**12, 10**12 + 1)]
)
def test_amount_equal_to_limit_is_not_flagged(spark, usual, larger):
    history = [usual] * 4 + [larger] + [usual] * 5
    limits_df = compute_point_in_time_limits(
        create_ledger_df(spark, equal=[*history, larger], over=[*history, larger + 1])
    )
    latest_rows = collect_sorted_tuples(
        limits_df.filter("n_amounts = 10"), "card_id", "ucl", "over_limit"
    )
    assert latest_rows == [("equal", larger, False), ("over", larger, True)]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("page_size", [100_000, 25])
def test_single_pass_trimming_matches_iterative_trimming(spark, page_size):
    rng = random.Random(11)
    sizes = (1, 12, 60, 500)
    amounts_by_card = {
        f"random{size:04d}": [int(rng.lognormvariate(7, 1.5)) - 50 for _ in range(size)]
        for size in sizes
    }
    amounts_by_card.update(
        doubling=[1] * 30 + [2**power for power in range(1, 40)],
        huge=[5] * 40 + [2**63 - 1] * 3,
        tie=[100] * 18 + [107] * 2,
        tie_after_a_step=[100] * 18 + [107] * 2 + [10**10],
    )
    expected = [
        (card_id, *reference_trim_outliers(amounts))
        for card_id, amounts in sorted(amounts_by_card.items())
    ]
    assert (
        collect_sorted_tuples(
            compute_trimmed_limits(
                create_ledger_df(spark, **amounts_by_card), page_size
            )
        )
        == expected
    )
