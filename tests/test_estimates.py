"""Tests that compare approximate aggregates and samples with exact results."""

import itertools
import statistics
from collections import Counter

import pytest

from tests.support import records, run_sql, collect_sorted_tuples
from tillwatch.definitions import build_sql_statement
from tillwatch.operators.screening import screen_against_profiles
from tillwatch.plans.ledger import sketches
from tillwatch.plans.screening.monitoring import review_sample, sample_verdicts
from tillwatch.sources.dataset import Dataset
from tillwatch.streaming.health import approx_heavy_hitters


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values_within_rank_error(sorted_values, quantile, rank_error):
    n = len(sorted_values)
    return [
        value
        for rank, value in enumerate(sorted_values, 1)
        if abs(rank - quantile * n) <= rank_error * n + 1
    ]


def test_active_cards(spark, folder):
    exact = run_sql(
        folder,
        f"""
        WITH used AS (
          SELECT coalesce(area, 'unknown') AS area, transaction_dt::DATE AS day, card_id
          FROM card_transactions LEFT JOIN ({build_sql_statement("places")}) USING (postcode)
          WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL)
        SELECT d.area, d.day, count(*) FILTER (u.day = d.day) AS txns,
               count(DISTINCT card_id) FILTER (u.day = d.day) AS cards_day, count(DISTINCT card_id) AS cards_week
        FROM (SELECT DISTINCT area, day FROM used) d JOIN used u ON u.area = d.area AND d.day - u.day BETWEEN 0 AND 6
        GROUP BY d.area, d.day""",
    )
    estimates = {
        (row["area"], row["txn_date"]): row
        for row in records(sketches.approx_active_cards(spark, folder))
    }
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["area"], expected["day"]]
        assert estimate["txns"] == expected["txns"]
        for name in ("cards_day", "cards_week"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=1)


def test_amount_percentiles(spark, folder):
    exact = run_sql(
        folder,
        """SELECT card_id, list(amount ORDER BY amount) AS amounts FROM card_transactions
           WHERE status = 'GENUINE' AND card_id IS NOT NULL AND amount IS NOT NULL GROUP BY card_id""",
    )
    estimates = {
        row["card_id"]: row
        for row in records(sketches.approx_card_percentiles(spark, folder))
    }
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["card_id"]]
        assert estimate["n_amounts"] == len(expected["amounts"])
        assert all(
            estimate[f"p{pct}"]
            in values_within_rank_error(expected["amounts"], pct / 100, 0.01)
            for pct in (50, 95, 99)
        )


def test_speed_percentiles(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT status, list(speed_kmh ORDER BY speed_kmh) AS speeds
            FROM ({build_sql_statement("ledger_travel")}) JOIN card_transactions USING (txn_id)
            WHERE speed_kmh > 0 AND status IN ('FRAUD', 'GENUINE') GROUP BY status""",
    )
    speeds = {row["status"]: row["speeds"] for row in exact}
    estimates = collect_sorted_tuples(sketches.approx_speed_percentiles(spark, folder))
    assert [row[:2] for row in estimates] == list(
        itertools.product(sorted(speeds), (50, 75, 90, 95, 99))
    )
    for status, pct, count, speed in estimates:
        allowed = values_within_rank_error(speeds[status], pct / 100, 0.001)
        assert count == len(speeds[status])
        assert allowed[0] * (1 - 1e-6) <= speed <= allowed[-1] * (1 + 1e-6)


def test_known_terminals_are_never_flagged_and_new_terminals_are_rarely_missed(
    spark, folder
):
    exact = run_sql(
        folder,
        f"""SELECT msg_id, EXISTS (
              SELECT 1 FROM card_transactions t
              WHERE t.card_id = m.card_id AND t.pos_id = m.pos_id AND status = 'GENUINE'
            ) AS familiar
            FROM ({build_sql_statement("messages")}) m WHERE card_id IS NOT NULL AND pos_id IS NOT NULL""",
    )
    is_known = {row["msg_id"]: row["familiar"] for row in exact}
    flagged = collect_sorted_tuples(sketches.approx_new_terminal_use(spark, folder))
    assert [row[0] for row in flagged] == sorted(is_known)
    assert not any(is_new for msg_id, _, _, is_new in flagged if is_known[msg_id])
    unseen = {row[1:] for row in flagged if not is_known[row[0]]}
    assert sum(not is_new for _, _, is_new in unseen) <= max(5, 0.02 * len(unseen))


def test_heavy_hitters(spark, data_dir):
    messages = run_sql(data_dir, build_sql_statement("messages"))
    reported = collect_sorted_tuples(approx_heavy_hitters(spark, data_dir))
    for kind, column in (
        ("card", "card_id"),
        ("terminal", "pos_id"),
        ("postcode", "postcode"),
    ):
        exact_counts = Counter(
            str(row[column]) for row in messages if row[column] is not None
        )
        estimates = {
            item: count
            for item_kind, item, count, total in reported
            if item_kind == kind and total == exact_counts.total()
        }
        error_bound = 0.001 * exact_counts.total()
        assert {
            item for item, count in exact_counts.items() if count >= 2 * error_bound
        } <= set(estimates)
        assert all(
            exact_counts[item] >= error_bound >= abs(exact_counts[item] - count)
            for item, count in estimates.items()
        )


def test_stratified_sample_is_full_size_uniform_and_independent_of_partitioning(
    spark, data_dir
):
    strata = run_sql(
        data_dir,
        f"""SELECT received_at::DATE AS day, status, list(msg_id ORDER BY msg_id) AS ids
            FROM ({build_sql_statement("screen_snapshot")}) JOIN pos_messages USING (msg_id)
            WHERE status <> 'error' GROUP BY ALL""",
    )
    sample = collect_sorted_tuples(review_sample(spark, data_dir))
    relative_ranks = []
    for stratum in strata:
        sampled_rows, size = [
            row for row in sample if row[1:3] == (stratum["day"], stratum["status"])
        ], len(stratum["ids"])
        assert len(set(sampled_rows)) == min(50, size)
        assert {row[3:] for row in sampled_rows} == {(size, size / len(sampled_rows))}
        relative_ranks += [
            (stratum["ids"].index(row[0]) + 0.5) / size for row in sampled_rows
        ]
    assert (
        len(relative_ranks) == len(sample)
        and 0.45 < statistics.mean(relative_ranks) < 0.55
    )
    dataset = Dataset(spark, data_dir)
    repartitioned_df = screen_against_profiles(
        dataset.messages.repartition(3), dataset.profiles, dataset.places
    )
    assert collect_sorted_tuples(sample_verdicts(repartitioned_df)) == sample
