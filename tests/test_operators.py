"""Tests for the generic operators, checked against brute-force implementations."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, lag, lit, reverse, when

from tests.support import at, create_df, settings, collect_sorted_tuples
from tillwatch.operators.asof import as_of_join
from tillwatch.operators.graph import connected_components, two_core
from tillwatch.operators.proximity import find_pairs_within_radius, with_diameter
from tillwatch.operators.scan import RowByRowFold, scan
from tillwatch.operators.slices import HOT_ROWS_SETTING, SLICE, Slices

POSITION_TYPE = "struct<lat: double, lon: double>"


@pytest.fixture
def events(spark):
    """Return events with two hot keys (one of them null) and tied and null times."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    times = [None, 1, 1, 1, 2, 3]
    rows = [
        (rng.choice(keys), rng.choice(times), event_id, rng.randrange(100))
        for event_id in range(300)
    ]
    return create_df(spark, rows, "key string, time int, id int, value bigint")


def test_hot_key_is_split_evenly_when_all_timestamps_tie(spark):
    key = when(col("id") < 100_000, -1).otherwise(col("id") / 20).cast("int")
    df = spark.range(300_000).select(key.alias("key"), lit(at()).alias("time"), "id")
    with settings(spark, {HOT_ROWS_SETTING: "75000"}):
        slices = Slices.plan(df, ["key"], ["time", "id"])
    slice_sizes_df = slices.assign(df).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000
    assert collect_sorted_tuples(
        slice_sizes_df.filter(col(SLICE) > 0).select("key").distinct()
    ) == [(-1,)]


def test_small_keys_are_not_split(events):
    assert not Slices.plan(events, ["key"], ["time", "id"]).any_hot


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_unsliced_window(events, keys):
    df = events.withColumn("peak", col("value"))
    slices = Slices.plan(df, keys, ["time", "id"])
    window = Window.partitionBy(*keys).orderBy("time", "id")
    assert slices.most_cuts > 3
    assert collect_sorted_tuples(
        slices.running(df, {"value": F.sum, "peak": F.max})
    ) == collect_sorted_tuples(
        df.withColumns(
            {"value": F.sum("value").over(window), "peak": F.max("peak").over(window)}
        )
    )


@pytest.mark.usefixtures("tiny_slices")
def test_look_back_spans_slices_without_matches(events):
    slices = Slices.plan(events, ["key"], ["time", "id"])
    is_rare = col("value") < 6

    def add_lookback_columns(df, window):
        prior_ids = collect_list(when(is_rare, col("id"))).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                "last_rare": F.slice(reverse(prior_ids), 1, 3),
                "previous": lag("id").over(window),
            }
        )

    result_df = slices.look_back(
        events,
        [(is_rare, 3), (lit(True), 1)],
        lambda df: add_lookback_columns(df, slices.window),
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        add_lookback_columns(events, Window.partitionBy("key").orderBy("time", "id"))
    )


@pytest.mark.usefixtures("tiny_slices")
def test_salted_lookup_matches_left_join(spark, events):
    lookup_df = create_df(spark, [("hot", 1), ("a", 2)], "key string, found int")
    salted_df = Slices.plan(events, ["key"], ["id"]).lookup(events, lookup_df)
    assert collect_sorted_tuples(salted_df, "id", "found") == collect_sorted_tuples(
        events.join(lookup_df, "key", "left"), "id", "found"
    )


@pytest.mark.usefixtures("tiny_slices")
def test_fold_depending_on_full_history_converges_to_sequential_result(spark, events):
    class Checksum(RowByRowFold):
        inputs = ("value",)
        outputs = "before bigint"

        def step(self, state, row):
            return ((state or 0) * 31 + row[0]) % 1_000_003 if row[0] < 20 else state, (
                state,
            )

    expected, states = [], {}
    for key, _, event_id, value in collect_sorted_tuples(events):
        states[key], (previous_state,) = Checksum().step(states.get(key), (value,))
        expected.append((event_id, previous_state))
    slices = Slices.plan(events, ["key"], ["time", "id"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = scan(slices.assign(events), slices, Checksum())
        assert collect_sorted_tuples(result_df, "id", "before") == sorted(expected)


def test_as_of_join_is_inclusive_and_treats_null_as_oldest(spark):
    facts = [(1, "a", at()), (2, "a", at(days=1)), (3, "b", at()), (4, None, at())]
    versions = [
        ("a", None, 1),
        ("a", at(days=1), 3),
        ("a", at(days=1), 2),
        ("b", at(seconds=1), 4),
        (None, None, 5),
    ]
    joined_df = as_of_join(
        create_df(spark, facts, "id bigint, key string, time timestamp"),
        create_df(spark, versions * 2, "key string, since timestamp, value int"),
        key="key",
        fact_time="time",
        fact_id="id",
        since="since",
        prefer=[asc("value")],
    )
    assert collect_sorted_tuples(joined_df, "id", "version.value") == [
        (1, 1),
        (2, 2),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    "batch_rows", ["10000", "1"], ids=["found in one task", "found over several passes"]
)
def test_connected_components_of_long_chain_star_and_pair(spark, batch_rows):
    chain = random.Random(5).sample(range(1000, 3000), 1500)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (-7, 3),
        (3, -7),
        (9, 9),
    ]
    expected = {
        **dict.fromkeys(chain, min(chain)),
        **dict.fromkeys([500, *range(100, 400)], 100),
        -7: -7,
        3: -7,
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components_df = connected_components(
            create_df(spark, edges, "a bigint, b bigint")
        )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_two_core_keeps_cycles_and_bridges_and_prunes_long_tail(spark):
    def build_path(start, length):
        return [(start + (step + 1) // 2, start + step // 2) for step in range(length)]

    cycles = [
        (left + base, right + base)
        for base in (0, 50)
        for left in (0, 1)
        for right in (0, 1)
    ]
    edges = {*cycles, *build_path(1, 99), *build_path(51, 600), (900, 900)}
    expected = set(edges)
    for _ in edges:
        left_degrees, right_degrees = (Counter(vertices) for vertices in zip(*expected))
        expected = {
            (left, right)
            for left, right in expected
            if left_degrees[left] > 1 and right_degrees[right] > 1
        }
    core_df = two_core(
        create_df(spark, edges, "card int, terminal int"), "card", "terminal"
    )
    assert len(expected) > 100
    assert collect_sorted_tuples(core_df, "card", "terminal") == sorted(expected)


def haversine_km(start, end):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, position) for position in (start, end)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return math.degrees(2 * math.asin(math.sqrt(min(haversine, 1)))) * 111.18957696


def test_finds_nearby_pairs_at_pole_and_across_antimeridian(spark):
    rng = random.Random(7)
    polar = [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(60)]
    pacific = [
        (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180))
        for _ in range(60)
    ]
    sites = list(enumerate(polar + pacific))
    pairs_df = find_pairs_within_radius(
        create_df(spark, sites, f"id int, position {POSITION_TYPE}"), 50
    )
    expected = [
        (id_a, id_b)
        for id_a, pos_a in sites
        for id_b, pos_b in sites
        if haversine_km(pos_a, pos_b) <= 50
    ]
    assert (
        collect_sorted_tuples(pairs_df.select(col("here.id").alias("one"), "there.id"))
        == expected
    )


def test_diameter_equals_max_pairwise_distance(spark):
    rng = random.Random(9)
    cases = [
        (size, spread) for size in (1, 2, 3, 5, 40) for spread in (0, 0.5, 20, 90)
    ] * 5
    groups = [
        [
            (rng.uniform(-1, 1) * spread, rng.uniform(-2, 2) * spread)
            for _ in range(size)
        ]
        for size, spread in cases
    ]
    result_df = with_diameter(
        create_df(spark, enumerate(groups), f"id int, points array<{POSITION_TYPE}>"),
        "points",
        "km",
    )
    expected = [
        max(haversine_km(a, b) for a in group for b in group) for group in groups
    ]
    assert [
        km for _, km in collect_sorted_tuples(result_df, "id", "km")
    ] == pytest.approx(expected)
