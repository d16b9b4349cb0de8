"""End-to-end CLI tests, from synthetic raw files to verdicts."""

import statistics
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    at,
    payload,
    collect_sorted_tuples,
    write_dataset,
)
from tillwatch.cli import main
from tillwatch.sources.messages import MESSAGE_SCHEMA
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import dead_letters
from tillwatch.streaming.feed import RECORD_SCHEMA
from tillwatch.streaming.latency import DecisionLog, with_latency
from tillwatch.streaming.screening import HourlyTotals
from tillwatch.streaming.upkeep import get_change_log
from tillwatch.streaming.watchers import WATCHERS

MESSAGES = [
    payload("1", 100, 8, at(hours=1)),
    payload("1", 100, 0, at(minutes=61)),
    payload("1", 101, 8, at(hours=9)),
    "junk",
]
EXPECTED_VERDICTS = [(0, "GENUINE"), (1, "FRAUD"), (2, "FRAUD"), (3, "error")]


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        "card_id,and so on\n1,5,100,0,7,01-03-2024 00:00:00,GENUINE\ntoo short\n"
    )
    (tmp_path / "places.csv").write_text("0,0,0,West,A1\n8,0,8,East,A1\n")
    write_dataset(
        tmp_path / "members",
        card_members=[("1", 5, None)],
        member_scores=[(5, 640.0, None)],
    )
    (tmp_path / "inbox").mkdir()
    rows = [(msg_id, at(hours=msg_id), text) for msg_id, text in enumerate(MESSAGES)]
    pq.write_table(
        create_arrow_table(rows, MESSAGE_SCHEMA), tmp_path / "inbox" / "0.parquet"
    )
    return lambda command: main(command.replace("~", str(tmp_path)).split())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_runs_pipeline_as_individual_commands(run, warehouse, capsys):
    run("check-history ~/history.csv")
    assert "|1|1|1|" in capsys.readouterr().out.replace(" ", "")
    run("load-history ~/warehouse ~/history.csv")
    run("load-gazetteer ~/warehouse ~/places.csv")
    run("ingest-members ~/warehouse ~/members")
    run("build-profiles ~/warehouse ~/built")
    run("load-profiles ~/warehouse ~/built")
    run("screen ~/warehouse ~/inbox")
    assert capsys.readouterr().out.count("FRAUD") == 2
    assert (
        collect_sorted_tuples(warehouse.verdicts.read(), "msg_id", "status")
        == EXPECTED_VERDICTS
    )
    run("refresh-scores ~/warehouse")
    run("compact-ledger ~/warehouse")
    run("show-card ~/warehouse 1")
    assert "2024-03-01 01:00:00" in capsys.readouterr().out
    assert warehouse.ledger.read().count() == 4


def test_end_to_end_resumes_after_failed_stage_and_is_idempotent(run, warehouse):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("end-to-end ~/warehouse ~/inbox ~/history.csv ~/places.csv ~/mistyped")
    for _ in range(2):
        run(
            "end-to-end ~/warehouse ~/inbox ~/history.csv ~/places.csv ~/members --quiet"
        )
    assert (
        collect_sorted_tuples(warehouse.verdicts.read(), "msg_id", "status")
        == EXPECTED_VERDICTS
    )
    entries = collect_sorted_tuples(warehouse.ledger.read(), "origin", "source_id")
    assert entries == [("history", 0), ("stream", 0), ("stream", 1), ("stream", 2)]
    assert collect_sorted_tuples(
        warehouse.profiles.read(), "ucl", "score", "last_postcode", "last_msg_id"
    ) == [(100, 640, 8, 0)]


def test_each_watcher_consumes_feed_and_writes_to_own_directory(run, tmp_path):
    run("end-to-end ~/warehouse ~/inbox ~/history.csv ~/places.csv ~/members --quiet")
    run("train-model ~/warehouse 2025-01-01")
    row_counts = {}
    for name in WATCHERS:
        run(f"watch {name} ~/warehouse ~/inbox")
        files = (tmp_path / "warehouse" / name).rglob("*.parquet")
        row_counts[name] = sum(pq.read_metadata(file).num_rows for file in files)
    assert row_counts == {
        # One message exceeds the limit, and one is too far from the card's last location recorded by screening.
        "alerts": 2,
        "dead-letters": 1,
        "model-scores": 3,
        "feed-health": 4,
        "first-messages": 3,
        "frequent-items": 4,
        "bursts": 0,
        "sessions": 2,
        "probes": 1,
    }


def test_screening_resumes_with_adaptive_limits_and_additional_outputs(
    spark, run, warehouse, tmp_path
):
    run("end-to-end ~/warehouse ~/inbox ~/history.csv ~/places.csv ~/members --quiet")
    low_amount_messages = [
        (10 + i, at(days=1), payload("1", 5 + i // 10, 8, at(days=1)))
        for i in range(11)
    ]
    pq.write_table(
        create_arrow_table(low_amount_messages, MESSAGE_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    run(
        "screen ~/warehouse ~/inbox --adaptive-limits --hourly-totals --log-decisions --quiet"
    )
    totals = HourlyTotals(
        f"{warehouse.location}/hourly-totals", warehouse.places.read()
    ).table.read()
    assert collect_sorted_tuples(
        totals, "hour_start", "genuine_txns", "fraud_txns", "fraud_amount"
    ) == [(at(days=1), 10, 1, 6)]
    decisions = DecisionLog(spark, f"{warehouse.location}/decisions").table.read()
    assert with_latency(decisions).filter("delay_ms > 0").count() == 11


def test_screening_applies_scheduled_profile_load_and_custom_min_score(
    run, warehouse, tmp_path
):
    for name, limit in (("now", 100), ("later", 500)):
        (tmp_path / f"{name}.csv").write_text(
            f"card_id,transaction_dt,score,postcode,UCL\n1,,150,,{limit}\n"
        )
    run("load-gazetteer ~/warehouse ~/places.csv")
    run("load-profiles ~/warehouse ~/now.csv")
    run("schedule-profiles ~/warehouse ~/later.csv 2100-01-01T00:00")
    post_reload_messages = [(4, at(days=40_000), MESSAGES[2])]
    pq.write_table(
        create_arrow_table(post_reload_messages, MESSAGE_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    run("screen ~/warehouse ~/inbox --reloads --min-score 150 --quiet")
    assert collect_sorted_tuples(warehouse.verdicts.read(), "msg_id", "status") == [
        *EXPECTED_VERDICTS,
        (4, "GENUINE"),
    ]


def test_maintenance_backfills_without_double_counting_and_screening_resumes(
    run, warehouse, tmp_path, capsys
):
    duplicate_messages = [
        (msg_id, at(days=1), payload("1", 40, 8, at(days=1))) for msg_id in (4, 5)
    ]
    pq.write_table(
        create_arrow_table(duplicate_messages, MESSAGE_SCHEMA),
        tmp_path / "inbox" / "1.parquet",
    )
    run("end-to-end ~/warehouse ~/inbox ~/history.csv ~/places.csv ~/members --quiet")
    warehouse.ledger.replace(
        warehouse.ledger.read().filter("origin = 'history' OR source_id > 0")
    )
    run("backfill-ledger ~/warehouse")
    assert "Inserted 1 rows" in capsys.readouterr().out
    run("refresh-limits ~/warehouse")
    limit = pytest.approx(80 + 3 * statistics.pstdev([100, 100, 40]))
    for _ in range(2):
        assert collect_sorted_tuples(
            warehouse.profiles.read(), "ucl", "last_msg_id"
        ) == [(limit, 5)]
        assert collect_sorted_tuples(
            get_change_log(warehouse).read(), "change_no", "ucl"
        ) == [(1, 100), (2, limit)]
        run("upkeep ~/warehouse")
    messages_over_old_limit = [(6, at(days=2), payload("1", 150, 8, at(days=2)))]
    pq.write_table(
        create_arrow_table(messages_over_old_limit, MESSAGE_SCHEMA),
        tmp_path / "inbox" / "2.parquet",
    )
    run("screen ~/warehouse ~/inbox --quiet")
    stream_entries = collect_sorted_tuples(
        warehouse.ledger.read().filter("origin = 'stream'"),
        "source_id",
        "status",
        "copies",
    )
    assert stream_entries == [
        (0, "GENUINE", 1),
        (1, "FRAUD", 1),
        (2, "FRAUD", 1),
        (5, "GENUINE", 2),
        (6, "GENUINE", 1),
    ]


def test_live_profile_load_is_visible_immediately_and_unblocks_dead_letter_replay(
    run, warehouse, tmp_path, capsys, monkeypatch
):
    for name, limit in (("broken", "oops"), ("repaired", 100)):
        (tmp_path / f"{name}.csv").write_text(
            f"card_id,transaction_dt,score,postcode,UCL\n1,,640,,{limit}\n"
        )
    run("load-gazetteer ~/warehouse ~/places.csv")
    run("load-profiles ~/warehouse ~/broken.csv")
    run("watch dead-letters ~/warehouse ~/inbox")
    run("schedule-profiles ~/warehouse ~/repaired.csv")
    run("show-card ~/warehouse 1")
    assert "|1|1|load|1|100.0|640.0|false|" in capsys.readouterr().out.replace(" ", "")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            dead_letters, "moved_profiles", Mock(side_effect=OSError("power cut"))
        )
        run("replay-dead-letters ~/warehouse")
    run("replay-dead-letters ~/warehouse")
    assert (
        collect_sorted_tuples(warehouse.ledger.read(), "source_id", "status")
        == EXPECTED_VERDICTS[:3]
    )
    assert collect_sorted_tuples(warehouse.profiles.read(), "ucl", "last_postcode") == [
        (100, 8)
    ]
    dlq = dead_letters.DeadLetters(
        warehouse.spark, f"{warehouse.location}/dead-letters"
    )
    assert collect_sorted_tuples(dlq.table.read(), "msg_id", "reason", "payload") == [
        (3, "no_fields", "junk")
    ]
    files_before = set(tmp_path.rglob("*"))
    run("replay-dead-letters ~/warehouse")
    assert set(tmp_path.rglob("*")) == files_before


def test_screens_feed_merged_from_topic_partitions(run, warehouse, tmp_path):
    (tmp_path / "records").mkdir()
    rows = [
        (i % 2, i // 2, at(hours=i), text.encode()) for i, text in enumerate(MESSAGES)
    ]
    pq.write_table(
        create_arrow_table(rows, RECORD_SCHEMA), tmp_path / "records" / "0.parquet"
    )
    run("ingest-topic ~/records ~/feed --partitions 2 --finish")
    run("end-to-end ~/warehouse ~/feed ~/history.csv ~/places.csv ~/members --quiet")
    assert (
        collect_sorted_tuples(warehouse.verdicts.read(), "msg_id", "status")
        == EXPECTED_VERDICTS
    )


def test_lists_and_runs_queries_by_name(spark, run, tmp_path, capsys):
    run("list-queries")
    assert "screen_snapshot: " in capsys.readouterr().out
    run("query ingest_members ~/members --output ~/holders")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "holders"))) == [
        ("1", 5, 640, None)
    ]
    with pytest.raises(SystemExit, match="no query"):
        run("query nonsense ~/members")
