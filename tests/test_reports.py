"""Tests for terminal, area and profile load reports against hand-computed results. All cards are synthetic."""

from datetime import date

import pytest

from tests.support import (
    at,
    make_equator_gazetteer,
    payload,
    collect_sorted_tuples,
    write_dataset,
)
from tillwatch.plans.investigation.reports import (
    fraud_rollup,
    terminal_ranking,
    terminal_spikes,
)
from tillwatch.plans.ledger.terminals import (
    terminal_clock_faults,
    terminal_stray_postcodes,
)
from tillwatch.plans.profiles.loads import profile_load_effects


def make_transaction(
    terminal, postcode=0, card="1", amount=10, day=0, status="GENUINE"
):
    return card, 1, amount, postcode, terminal, at(days=day), status


def write_ledger_dataset(directory, *transactions):
    rows = [(txn_id, *fields) for txn_id, fields in enumerate(transactions)]
    return write_dataset(
        directory, card_transactions=rows, gazetteer=make_equator_gazetteer(0, 1)
    )


def test_outlier_postcode_distance_is_measured_from_most_frequent_postcode(
    spark, tmp_path
):
    dataset_dir = write_ledger_dataset(
        tmp_path,
        make_transaction(7, 1),
        make_transaction(7, 1),
        make_transaction(7, 0),
        make_transaction(7, 555),
        make_transaction(8, 0),
        make_transaction(None, 1),
    )
    assert collect_sorted_tuples(terminal_stray_postcodes(spark, dataset_dir)) == [
        (7, 0, 1, 1, 2, pytest.approx(111.19, abs=0.01))
    ]


def test_clock_is_faulty_when_ahead_or_over_thirty_days_behind(spark, tmp_path):
    terminal_times = [
        (7, at(seconds=5)),
        (7, at()),
        (8, at(days=-30)),
        (9, at(days=-30, seconds=-1)),
    ]
    messages = [
        (msg_id, at(), payload("1", 10, 0, time, terminal=terminal))
        for msg_id, (terminal, time) in enumerate(terminal_times)
    ]
    faults_df = terminal_clock_faults(
        spark, write_dataset(tmp_path, pos_messages=messages)
    )
    assert collect_sorted_tuples(faults_df) == [
        (7, 2, 1, 0, 5, at()),
        (9, 1, 0, 1, None, at()),
    ]


def test_profile_load_effects_use_last_line_per_card(spark, tmp_path):
    lines = [
        "card_id,score,UCL,postcode,transaction_dt",
        "1,900,5",
        "1,199,200",
        "2,200,50",
        "3,500,oops",
        "4,500,1",
    ]
    dataset_dir = write_dataset(
        tmp_path,
        card_profiles=[
            (card, None, score, None, "100")
            for card, score in (("1", "500"), ("2", "150"), ("3", "500"))
        ],
        profile_lines=[
            (line_id, "a.csv", at(), line) for line_id, line in enumerate(lines)
        ],
    )
    effects_df = profile_load_effects(spark, dataset_dir)
    effect_cols = (
        "added",
        "blocked",
        "released",
        "limit_raised",
        "limit_lowered",
        "limit_lost",
        "spoiled",
    )
    assert collect_sorted_tuples(effects_df, "cards", "set_back", *effect_cols) == [
        (4, 0, *[1] * len(effect_cols))
    ]


def test_terminals_rank_by_defrauded_cards_and_rollup_totals_match(spark, tmp_path):
    frauds = [(7, "1", 900), (7, "1", 900), (8, "1", 5), (8, "2", 5)]
    transactions = [
        make_transaction(terminal, card=card, amount=amount, status="FRAUD")
        for terminal, card, amount in frauds
    ]
    dataset_dir = write_ledger_dataset(
        tmp_path,
        *transactions,
        make_transaction(9, day=1),
        make_transaction(9, day=1, status="PENDING")
    )
    assert collect_sorted_tuples(terminal_ranking(spark, dataset_dir)) == [
        ("A1", 1, 8, 2, 2, 2, 10),
        ("A1", 2, 7, 2, 2, 1, 1800),
    ]
    grand_total, *_, last_day = collect_sorted_tuples(fraud_rollup(spark, dataset_dir))
    assert grand_total == (None, None, 6, 4, 1, 2, 1810, 0.8)
    assert last_day == (date(2024, 3, 2), "A1", 2, 0, 1, 1, 0, 0)


def test_spike_must_exceed_trailing_two_week_limit(spark, tmp_path):
    baseline = [
        make_transaction(terminal, day=day)
        for terminal in (7, 8)
        for day in range(15)
        for _ in range(5)
    ]
    dataset_dir = write_ledger_dataset(
        tmp_path,
        *baseline,
        make_transaction(8, day=14),
        *[make_transaction(9, day=14)] * 4
    )
    assert collect_sorted_tuples(terminal_spikes(spark, dataset_dir)) == [
        (8, date(2024, 3, 15), 6, 0, 5, 5)
    ]
