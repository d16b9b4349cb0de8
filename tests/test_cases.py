"""Tests for refunds, lockouts and card reissues against hand-computed results. All cards are synthetic."""

from unittest.mock import Mock

import pytest

from tests.support import (
    at,
    make_equator_gazetteer,
    payload,
    collect_sorted_tuples,
    write_dataset,
)
from tillwatch.operators import scan
from tillwatch.plans.investigation.cases import cards_to_reissue, unmatched_refunds
from tillwatch.plans.screening.lockouts import speed_lockouts


def ledger(transactions):
    """Build ledger rows from (card, terminal, amount, day, status) tuples."""
    return [
        (row_id, card, 1, amount, 0, terminal, at(days=day), status)
        for row_id, (card, terminal, amount, day, status) in enumerate(transactions)
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_refunds_are_checked_against_genuine_purchases_net_of_covered_refunds(
    spark, tmp_path
):
    transactions = [
        ("refused", 7, 900, 0, "FRAUD"),
        ("refused", 7, -900, 1, "GENUINE"),
        ("retried", 7, 50, 0, "GENUINE"),
        ("retried", 7, -50, 1, "GENUINE"),
        ("retried", 7, -50, 1, "GENUINE"),
        ("recovers", 7, -30, 0, "GENUINE"),
        ("recovers", 7, 100, 1, "GENUINE"),
        ("recovers", 7, -100, 2, "FRAUD"),
        ("recovers", 7, -100, 3, "GENUINE"),
        ("elsewhere", 7, 100, 0, "GENUINE"),
        ("elsewhere", 8, -100, 1, None),
        ("busy", 7, 199, 0, "GENUINE"),
        *(("busy", 7, -2, day, "GENUINE") for day in range(1, 101)),
    ]
    refunds = unmatched_refunds(
        spark, write_dataset(tmp_path, card_transactions=ledger(transactions))
    )
    assert collect_sorted_tuples(
        refunds, "card_id", "amount", "transaction_dt", "net_paid"
    ) == [
        ("busy", -2, at(days=100), 1),
        ("elsewhere", -100, at(days=1), 0),
        ("recovers", -30, at(), 0),
        ("refused", -900, at(days=1), 0),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_many_covered_refunds_avoid_single_task_fold(spark, tmp_path, monkeypatch):
    fold_forward_spy = Mock(wraps=scan._fold_forward)
    monkeypatch.setattr(scan, "_fold_forward", fold_forward_spy)
    amounts = {
        "covered": [199, *[-2] * 100],
        "overdrawn once": [199, -5000, *[-2] * 100],
    }
    transactions = [
        (card, 7, amount, day, "GENUINE")
        for card in amounts
        for day, amount in enumerate(amounts[card])
    ]
    refunds = unmatched_refunds(
        spark, write_dataset(tmp_path, card_transactions=ledger(transactions))
    )
    assert collect_sorted_tuples(refunds, "card_id", "transaction_dt", "net_paid") == [
        ("covered", at(days=100), 1),
        ("overdrawn once", at(days=1), 199),
        ("overdrawn once", at(days=101), 1),
    ]
    assert not fold_forward_spy.called


def test_duplicate_message_does_not_trigger_lockout(spark, tmp_path):
    distant_txns = [
        ("resent", 10),
        ("resent", 10),
        ("locked", 10),
        ("locked", 20),
        ("locked", 20),
    ]
    data_dir = write_dataset(
        tmp_path,
        gazetteer=make_equator_gazetteer(0, 9),
        card_profiles=[
            (card, "2024-03-01 00:00:00", "500", "0", "1000")
            for card in ("resent", "locked")
        ],
        pos_messages=[
            (n, at(hours=n), payload(card, amount, 9, at(minutes=1)))
            for n, (card, amount) in enumerate(distant_txns)
        ],
    )
    assert collect_sorted_tuples(speed_lockouts(spark, data_dir)) == [
        ("locked", 0, at(), 2, 30, at(hours=2), at(hours=3))
    ]


def test_reissues_only_fraud_free_cards_used_during_exposure_window(spark, tmp_path):
    visits = [
        ("first", 2),
        ("second", 4),
        ("early", 1),
        ("at start", 2),
        ("at end", 3),
        ("at end", 4),
        ("late", 5),
    ]
    transactions = [
        (card, terminal, 10, day, "GENUINE")
        for card, day in visits
        for terminal in (7, 8)
    ]
    transactions += [
        ("first", 9, 10, 6, "FRAUD"),
        ("second", 9, 10, 6, "FRAUD"),
        ("stranger", 7, 10, 9, "GENUINE"),
    ]
    data_dir = write_dataset(
        tmp_path,
        card_transactions=ledger(transactions),
        card_members=[("at end", 5, None)],
    )
    assert collect_sorted_tuples(cards_to_reissue(spark, data_dir)) == [
        ("at end", 5, 2, at(days=4), 8, 2 / 6),
        ("at start", None, 2, at(days=2), 8, 2 / 6),
    ]
