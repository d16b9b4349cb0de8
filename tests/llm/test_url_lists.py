"""Tests for point-in-time URL list matching against a replay up to fetch time. All hosts and lists are synthetic."""

import random

import pytest

from tests.llm.support import kept_own_columns, uses_python_udf, with_clashing_columns
from tests.support import at, create_df, records, collect_sorted_tuples
from tillwatch.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "bad.test", "block", at(days=1)),
        ("spam", "bad.test", "block", at(days=1)),
        ("spam", "HTTP://Bad.Test./", "BLOCK", at(days=2)),
        ("spam", "bad.test", "remove", at(days=3)),
        ("spam", "bad.test", "remove", at(days=5)),
        ("spam", "bad.test", "allow", at(days=5)),
        (None, "old.test/a//b/", "block", None),
        ("spam", "never.test", "remove", at()),
        ("spam", None, "block", at()),
        ("spam", "/path", "block", at()),
        ("spam", "odd.test", None, at()),
        ("spam", "odd.test", "ponder", at()),
    ]
    assert collect_sorted_tuples(
        build_validity_intervals(
            with_clashing_columns(create_df(spark, entries, ENTRIES_SCHEMA), "since")
        )
    ) == [
        (None, "old.test/a/b", "block", None, None),
        ("spam", "bad.test", "allow", at(days=5), None),
        ("spam", "bad.test", "block", at(days=1), at(days=3)),
    ]


def test_url_matching_boundaries_precedence_and_edge_cases(spark):
    entries = [
        ("spam", "bad.test", "block", at(days=1)),
        ("spam", "bad.test", "remove", at(days=3)),
        ("reviewed", "bad.test/wiki", "allow", at(days=2)),
        ("reviewed", "tie.test", "allow", None),
        (None, "tie.test", "block", None),
    ]
    cases = [
        ("http://bad.test", at(days=1, microseconds=-1), False),
        ("http://bad.test", at(days=1), True),
        ("http://bad.test", at(days=1), True),
        ("http://bad.test", at(days=3), False),
        ("http://bad.test", None, False),
        ("https://good.test@WWW.Bad.Test.:8080/x?y#z", at(days=2), True),
        ("https://notbad.test/bad.test?u=@bad.test", at(days=2), False),
        ("bad.test/wiki/page", at(days=1), True),
        ("bad.test/wiki/page", at(days=2), False),
        ("bad.test/wikipedia", at(days=2), True),
        (f"//{'a.' * 20_000}bad.test{'/b' * 50_000}", at(days=2), True),
        ("tie.test", at(days=-9999), True),
        ("tie.test", None, True),
        ("", at(), False),
        (None, None, False),
    ]
    captures = with_clashing_columns(
        create_df(spark, cases, f"{CAPTURES_SCHEMA}, expected boolean"),
        "blocked",
        "capture",
        "top",
    )
    flagged = flag_blocked_captures(captures, create_df(spark, entries, ENTRIES_SCHEMA))
    rows = records(flagged)
    assert (
        len(rows) == len(cases)
        and flagged.columns.count("blocked") == 1
        and not uses_python_udf(flagged)
    )
    assert [
        row
        for row in rows
        if row["blocked"] != row["expected"] or not kept_own_columns(row)
    ] == []


@pytest.mark.usefixtures("tiny_slices")
def test_long_pattern_history_matches_sequential_replay(spark):
    rng = random.Random(0)
    patterns = ["hot.test", "hot.test/a", "www.hot.test"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            at(hours=rng.randrange(300)),
        )
        for _ in range(500)
    ]
    captures = [("https://www.hot.test/a/b", at(hours=hour)) for hour in range(-5, 305)]
    rows = records(
        flag_blocked_captures(
            create_df(spark, captures, CAPTURES_SCHEMA),
            create_df(spark, entries, ENTRIES_SCHEMA),
        )
    )
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    )
    for row in rows:
        latest_actions = {
            (name, pattern): action
            for name, pattern, action, listed_at in sorted_entries
            if listed_at <= row["fetched_at"]
        }
        active = [
            (patterns.index(pattern), action == "block")
            for (_, pattern), action in latest_actions.items()
            if action != "remove"
        ]
        assert (row["active_entries"], row["blocked"]) == (
            len(active),
            max(active, default=(0, False))[1],
        )
    assert len(rows) == len(captures)


def test_handles_empty_entries_or_captures(spark):
    captures = create_df(spark, [("bad.test", at())], CAPTURES_SCHEMA)
    entries = create_df(spark, [("spam", "bad.test", "block", None)], ENTRIES_SCHEMA)
    assert collect_sorted_tuples(
        flag_blocked_captures(captures, entries.limit(0)), "blocked", "active_entries"
    ) == [(False, 0)]
    assert flag_blocked_captures(captures.limit(0), entries).isEmpty()
