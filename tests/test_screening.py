"""Tests for the screening rules and card state against hand-computed results."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    make_equator_gazetteer,
    create_df,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
)
from tillwatch.definitions import build_sql_statement
from tillwatch.functions.rules import Thresholds
from tillwatch.functions.travel import distance_km
from tillwatch.operators import card_state, scan, slices
from tillwatch.operators.screening import (
    screen_against_profiles,
    screen_in_order,
    with_travel_metrics,
    with_verdict,
)
from tillwatch.sources.dataset import SCHEMAS, Dataset
from tillwatch.sources.gazetteer import parse_places

MESSAGES_SCHEMA = "msg_id bigint, card_id string, amount bigint, postcode int, transaction_dt timestamp"
PROFILES_SCHEMA = "card_id string, ucl double, score double, bad_profile boolean, last_postcode int, last_ts timestamp"


@pytest.fixture
def judge(spark):
    """Return a helper that screens (postcode, minute) transactions and concatenates their status initials.

    The only known card has a valid profile and was last seen at postcode 0 at minute 0.
    """
    places_df = parse_places(
        create_df(
            spark,
            make_equator_gazetteer(0, 8, 9, *range(10, 100, 10)),
            SCHEMAS["gazetteer"],
        )
    )
    profiles_df = create_df(
        spark, [("1", 1000.0, 500.0, False, 0, at())], PROFILES_SCHEMA
    )

    def run_screening(screen_fn, transactions, card="1", **options):
        rows = [
            (msg_id, card, 10, postcode, at(minutes=minute))
            for msg_id, (postcode, minute) in enumerate(transactions)
        ]
        verdicts_df = screen_fn(
            create_df(spark, rows, MESSAGES_SCHEMA), profiles_df, places_df, **options
        )
        return "".join(
            status[0]
            for _, status in collect_sorted_tuples(verdicts_df, "msg_id", "status")
        )

    return run_screening


def test_boundary_values_pass_and_errors_take_precedence_over_rules(spark):
    cases = [
        (1000, 1000.0, 200.0, 900.0, False, at(), "GENUINE"),
        (1001, 1000.0, 500.0, 0.0, False, at(), "FRAUD"),
        (10, 1000.0, 199.0, 0.0, False, at(), "FRAUD"),
        (10, 1000.0, 500.0, 900.01, False, at(), "FRAUD"),
        (10, 1000.0, 500.0, -1.0, False, at(), "GENUINE"),
        (5000, None, None, None, False, at(), "GENUINE"),
        (10, None, 100.0, 0.0, True, at(), "error"),
        (None, 1000.0, 100.0, 0.0, False, at(), "error"),
        (10, 1000.0, 500.0, -1.0, False, None, "error"),
    ]
    schema = "amount bigint, ucl double, score double, speed_kmh double, bad_profile boolean, transaction_dt timestamp"
    for row in records(
        with_verdict(create_df(spark, cases, f"{schema}, expected string"))
    ):
        assert row["status"] == row["expected"], row
        assert (row["too_fast"] is None) == (row["status"] == "error")


def test_distance_matches_known_values_and_is_symmetric(spark):
    cases = [
        ((0, 0), (0, 1), 111.190),
        ((0, 0), (0, 180), 20014.124),
        ((0, 179.5), (0, -179.5), 111.190),
        ((40.75, -73.99), (34.05, -118.25), 3937.267),
        ((40.1, -75.1), (40.1, -75.1), 0),
        (None, (0, 0), None),
    ]
    position_type = "struct<lat: double, lon: double>"
    pairs_df = create_df(
        spark, cases, f"a {position_type}, b {position_type}, km double"
    )
    a, b = col("a"), col("b")
    distances_df = pairs_df.select(
        "km", distance_km(a, b).alias("there"), distance_km(b, a).alias("back")
    )
    for expected, forward_km, reverse_km in collect_sorted_tuples(distances_df):
        assert (
            forward_km
            == reverse_km
            == (pytest.approx(expected, abs=1e-3) if expected else expected)
        )


def test_only_genuine_transactions_update_state(judge):
    transactions = [(9, 60), (8, 60), (0, 90), (9, 91), (8, 31)]
    assert judge(screen_in_order, transactions) == "FGFGG"
    assert judge(screen_against_profiles, transactions) == "FGGGF"


def test_late_genuine_transaction_rewinds_state_timestamp(judge):
    assert judge(screen_in_order, [(0, 600), (9, 601)]) == "GF"
    assert judge(screen_in_order, [(0, 600), (0, 10), (9, 601)]) == "GGG"


def test_speed_rule_is_skipped_for_unknown_postcode_or_zero_time_gap(judge):
    assert judge(screen_in_order, [(555, 1), (9, 2), (0, 2), (9, 3)]) == "GGGF"


@pytest.mark.parametrize("card", ["2", "1 ", "1.0", None])
def test_unknown_cards_are_always_declined(judge, card):
    assert judge(screen_in_order, [(0, 1), (0, 2)], card) == "FF"


def test_thresholds_are_configurable(judge):
    assert (
        judge(
            screen_in_order,
            [(9, 60), (0, 61)],
            thresholds=Thresholds(max_speed_kmh=1001),
        )
        == "GF"
    )
    assert (
        judge(screen_in_order, [(0, 60)], thresholds=Thresholds(min_score=501)) == "F"
    )


def test_fold_speed_matches_column_expression(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    verdicts_df = screen_in_order(
        dataset.messages, dataset.profiles, dataset.places
    ).withColumnRenamed("speed_kmh", "folded")
    fold_speeds_df = verdicts_df.select("msg_id", col("folded").alias("speed_kmh"))
    assert_same_rows(
        records(fold_speeds_df),
        records(
            with_travel_metrics(verdicts_df, dataset.places).select(
                "msg_id", "speed_kmh"
            )
        ),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_hot_card_alternating_between_distant_locations_is_approved_only_at_first_location(
    judge,
):
    # The state stays at whichever location it starts from, so a slice cannot predict the previous slice's final state.
    assert (
        judge(screen_in_order, [(9 * (i % 2), 600 + i) for i in range(300)])
        == "GF" * 150
    )


@pytest.mark.usefixtures("tiny_slices")
def test_declined_duplicates_do_not_require_one_pass_per_slice(judge, monkeypatch):
    propagate_state_spy = Mock(wraps=scan._hand_on)
    monkeypatch.setattr(scan, "_hand_on", propagate_state_spy)
    assert (
        judge(screen_in_order, [(0, 1), *[(9, 2)] * 300, (0, 3)])
        == "G" + "F" * 300 + "G"
    )
    [evaluated_slices] = propagate_state_spy.call_args.args
    assert len(evaluated_slices) > 40 and propagate_state_spy.call_count <= 3


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("laps", [12, 60])
def test_pass_count_is_bounded_for_card_cloned_to_ten_locations(
    judge, monkeypatch, laps
):
    speculation_spy = Mock(wraps=scan._try_slices)
    monkeypatch.setattr(scan, "_try_slices", speculation_spy)
    transactions = [
        (10 * (second % 10), 1 + second / 60) for second in range(10 * laps)
    ]
    assert judge(screen_in_order, transactions) == ("G" + "F" * 9) * laps
    assert speculation_spy.call_count <= scan.MAX_SPECULATIONS + 1


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("guesses", [True, False])
def test_cloned_card_falls_back_to_single_task_only_if_speculation_fails(
    judge, monkeypatch, guesses
):
    sequential_fold_spy = Mock(wraps=scan._fold_forward)
    monkeypatch.setattr(scan, "_fold_forward", sequential_fold_spy)
    if not guesses:
        monkeypatch.delattr(
            card_state.LastGenuineLocation, "likely_states", raising=False
        )
    # After 1000 minutes every location is reachable from the stored one, so a slice folded
    # from the initial state stays at the location of its first row.
    transactions = [(10 * (second % 7), 1000 + second / 60) for second in range(280)]
    assert judge(screen_in_order, transactions) == ("G" + "F" * 6) * 40
    assert sequential_fold_spy.called != guesses


@pytest.mark.parametrize(
    "longitudes, walked", [([0, 1, 2, 3, 4, 5], 0), ([0, 1, 90, 91, 2, 3], 2)]
)
def test_fold_runs_row_by_row_only_from_decline_to_next_approval(
    monkeypatch, longitudes, walked
):
    scalar_speed_spy = Mock(wraps=card_state._speed_kmh)
    monkeypatch.setattr(card_state, "_speed_kmh", scalar_speed_spy)
    fold = card_state.LastGenuineLocation(max_speed_kmh=900)
    rows = [
        (True, lon, 3600 * hour, 0.0, float(lon), 0, 0, 0.0, 0.0)
        for hour, lon in enumerate(longitudes)
    ]
    _, state = fold.run(
        pa.record_batch(list(zip(*rows)), names=fold.inputs), np.array([0]), {}
    )
    assert scalar_speed_spy.call_count == walked and state == rows[-1][1:5]


@pytest.mark.parametrize(
    "adapted_broadcast",
    ["10m", "-1"],
    ids=["join becomes a broadcast", "join is split"],
)
def test_verdicts_are_unchanged_when_aqe_replans_shuffled_profile_join(
    spark, data_dir, monkeypatch, adapted_broadcast
):
    monkeypatch.setattr(slices, "is_small", lambda _: False)
    large_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": adapted_broadcast,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    dataset = Dataset(spark, data_dir)
    with settings(spark, large_join_conf):
        verdicts = records(
            screen_in_order(dataset.messages, dataset.profiles, dataset.places).select(
                "msg_id", "speed_kmh"
            )
        )
    assert_same_rows(
        verdicts,
        run_sql(
            data_dir,
            f"SELECT msg_id, speed_kmh FROM ({build_sql_statement('arrival_verdicts')})",
        ),
    )
