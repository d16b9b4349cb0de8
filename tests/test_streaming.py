"""Tests for streaming jobs across failures, restarts and other micro-batch boundaries."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    make_equator_gazetteer,
    create_df,
    payload,
    records,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)
from tillwatch.definitions import build_sql_statement
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.ledger import ledger_table
from tillwatch.sources.messages import MESSAGE_SCHEMA
from tillwatch.sources.profiles import VERSION_SCHEMA, profile_table
from tillwatch.streaming import health, replay
from tillwatch.streaming.feed import open_feed
from tillwatch.streaming.latency import stream_decision_latency
from tillwatch.streaming.patterns import BurstDetector, Sessionizer, burst_table
from tillwatch.streaming.reloads import ReloadingJob
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import (
    HourlyTotals,
    LostCheckpointError,
    ScreeningJob,
    print_verdicts,
)


class ManualFileFeed:
    """A file-based streaming source that tests populate manually."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.stream = open_feed(spark, str(self.folder))
        self.schedule = Schedule(str(base_dir / "checkpoint"))
        self.sent = 0

    def send(self, *payloads, received=at()):
        rows = [(self.sent + i, received, text) for i, text in enumerate(payloads)]
        staging_path = self.folder / "_incoming"
        pq.write_table(create_arrow_table(reversed(rows), MESSAGE_SCHEMA), staging_path)
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)

    def drain(self, start_query, **options):
        start_query(self.stream, self.schedule, **options).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return ManualFileFeed(spark, tmp_path)


@pytest.fixture
def one_card(spark, tmp_path):
    profiles = [("1", "2024-03-01 00:00:00", "500", "0", "1000")]
    return Dataset(
        spark,
        write_dataset(
            tmp_path / "data",
            card_profiles=profiles,
            gazetteer=make_equator_gazetteer(0, 8, 9),
        ),
    )


@pytest.mark.parametrize("failing_step", ["ledger", "profiles", "output"])
def test_partially_failed_batch_is_committed_exactly_once(
    spark, tmp_path, inbox, one_card, monkeypatch, failing_step
):
    def fail(*_):
        raise OSError("storage is down")

    emitted = []
    job = ScreeningJob.from_dataset(
        one_card, ledger=ledger_table(spark, str(tmp_path / "ledger"))
    )
    totals = HourlyTotals(str(tmp_path / "totals"), job.places)
    job.outputs = [
        totals,
        lambda verdicts_df, _: emitted.extend(
            collect_sorted_tuples(verdicts_df, "msg_id", "status")
        ),
    ]
    # If the retry screened this batch against its own updated state, the first message would wrongly pass.
    inbox.send(
        payload("1", 10, 9, at(hours=1)), payload("1", 10, 8, at(hours=1)), "junk"
    )
    failure_patches = {
        "ledger": (job.ledger, "append", fail),
        "profiles": (job.profiles, "upsert", fail),
        "output": (job, "outputs", [totals, fail]),
    }
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(*failure_patches[failing_step])
        inbox.drain(job.start)
    assert emitted == []

    inbox.send(payload("1", 10, 0, at(minutes=90)))
    inbox.drain(job.start)
    assert emitted == [(0, "FRAUD"), (1, "GENUINE"), (2, "error"), (3, "FRAUD")]
    assert collect_sorted_tuples(job.verdicts.read(), "msg_id", "status") == emitted
    keys = [key for (key,) in collect_sorted_tuples(job.ledger.read(), "row_key")]
    assert keys == [
        "1.1.2024-03-01 01:00:00.0",
        "1.1.2024-03-01 01:00:00.1",
        "1.1.2024-03-01 01:30:00.3",
    ]
    assert collect_sorted_tuples(
        job.profiles.read(), "last_postcode", "last_ts", "last_msg_id"
    ) == [(8, at(hours=1), 1)]
    assert collect_sorted_tuples(
        totals.table.read(), "genuine_txns", "fraud_txns", "fraud_amount"
    ) == [(1, 2, 20)]


def test_missing_profile_table_fails_without_writing_verdicts(
    spark, tmp_path, inbox, one_card
):
    job = ScreeningJob.from_dataset(one_card)
    job.profiles = profile_table(spark, str(tmp_path / "nowhere"))
    inbox.send(payload("1", 10, 0, at(hours=1)))
    with pytest.raises(StreamingQueryException, match="No table has been stored"):
        inbox.drain(job.start)
    assert not job.verdicts.exists()


def test_running_stream_applies_profile_load_at_effective_time(
    spark, tmp_path, inbox, one_card
):
    job = ReloadingJob.from_dataset(one_card)
    query = job.start(inbox.stream, Schedule(inbox.schedule.checkpoint, "0 seconds"))
    try:
        load_rows = [
            (card, 50.0, 500.0, False, 0, at(), at(hours=2), 77, None, False, False)
            for card in ("2", "idle")
        ]
        job.store.loads.append(create_df(spark, load_rows, VERSION_SCHEMA))
        assert collect_sorted_tuples(job.store.read(), "card_id", "ucl") == [
            ("1", 1000),
            ("2", 50),
            ("idle", 50),
        ]
        inbox.send(
            payload("1", 10, 8, at(hours=1)),
            payload("2", 10, 0, at(hours=1)),
            received=at(hours=1),
        )
        query.processAllAvailable()
        inbox.send(
            payload("1", 10, 0, at(minutes=61)),
            payload("2", 10, 0, at(hours=2)),
            received=at(hours=2),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (0, "GENUINE", None),
        (1, "FRAUD", None),
        (2, "FRAUD", None),
        (3, "GENUINE", 77),
    ]
    assert (
        collect_sorted_tuples(job.verdicts.read(), "msg_id", "status", "line_id")
        == expected
    )

    versions = [
        ("1", 1, "stream", 0),
        ("1", 2, "initial", None),
        ("2", 1, "stream", 3),
        ("2", 2, "load", 77),
    ]
    version_cols = ("card_id", "version_no", "origin", "source_id")
    assert collect_sorted_tuples(job.store.history(), *version_cols) == [
        *versions,
        ("idle", 1, "load", 77),
    ]
    history = collect_sorted_tuples(job.store.history())
    profiles = collect_sorted_tuples(job.store.read())
    job.store.settle(at(hours=2))
    assert job.store.loads.read().isEmpty()
    assert (
        collect_sorted_tuples(job.store.history()),
        collect_sorted_tuples(job.profiles.read()),
    ) == (history, profiles)


def test_lost_checkpoint_raises_unless_processed_messages_are_skipped(
    spark, tmp_path, inbox, one_card
):
    job = ScreeningJob.from_dataset(
        one_card, ledger=ledger_table(spark, str(tmp_path / "ledger"))
    )
    inbox.send(payload("1", 10, 9, at(hours=1)), payload("1", 10, 8, at(hours=1)))
    inbox.drain(job.start)
    inbox.schedule = Schedule(str(tmp_path / "new-checkpoint"))
    inbox.send(payload("1", 10, 8, at(hours=2)))
    with pytest.raises(LostCheckpointError):
        inbox.drain(job.start)
    job.skip_judged = True
    inbox.drain(job.start)
    assert collect_sorted_tuples(job.ledger.read(), "source_id", "status") == [
        (0, "FRAUD"),
        (1, "GENUINE"),
        (2, "GENUINE"),
    ]


def test_out_of_order_message_fails_batch_unless_allowed(inbox, one_card):
    job = ScreeningJob.from_dataset(one_card)
    inbox.sent = 1
    inbox.send(payload("1", 10, 8, at(hours=1)))
    inbox.drain(job.start)
    inbox.sent = 0
    inbox.send(payload("1", 10, 0, at(minutes=59)))
    with pytest.raises(
        StreamingQueryException, match="Message 0 arrived out of order, after message 1"
    ):
        inbox.drain(job.start)
    assert collect_sorted_tuples(job.verdicts.read(), "msg_id") == [(1,)]
    job.allow_disorder = True
    inbox.drain(job.start)
    assert collect_sorted_tuples(job.verdicts.read(), "msg_id", "status") == [
        (0, "FRAUD"),
        (1, "GENUINE"),
    ]


def test_console_sink_prints_all_verdicts_in_order(inbox, one_card, capsys):
    inbox.send(*(payload("1", amount, 0, at(hours=1)) for amount in range(50)))
    inbox.drain(ScreeningJob.from_dataset(one_card, outputs=[print_verdicts]).start)
    lines = capsys.readouterr().out.splitlines()[2:]
    assert lines == [
        f"1,1,{amount},0,7,2024-03-01T01:00:00.000Z,GENUINE" for amount in range(50)
    ]


def test_burst_detector_counts_late_messages_and_ignores_duplicates(
    spark, tmp_path, inbox
):
    detector = BurstDetector(
        burst_table(spark, str(tmp_path / "bursts")), str(tmp_path / "state")
    )
    burst = [payload("1", amount, 0, at()) for amount in (1, 2, 3)]
    for payloads, received in (
        ([payload("2", 9, 0, at(hours=5))], at(hours=5)),
        (burst, at(minutes=1)),
        (burst, at(minutes=2)),
    ):
        inbox.send(*payloads, received=received)
        inbox.drain(detector.start)
    assert collect_sorted_tuples(detector.bursts.read()) == [
        ("1", at(minutes=-5), 3, 6),
        ("1", at(), 3, 6),
    ]


def test_deduplication_uses_rocksdb_state_store(spark, tmp_path, inbox):
    inbox.send(payload("1", 10, 0, at()))
    deduplicated_table = health.first_message_table(spark, str(tmp_path / "firsts"))
    query = health.start_dropping_resends(
        inbox.stream, inbox.schedule, deduplicated_table
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_large_archive_is_replayed_in_more_segments(spark, data_dir, monkeypatch):
    monkeypatch.setattr(replay, "SEGMENT_BYTES_PER_CORE", 10_000)
    feed_df = Dataset(spark, data_dir).feed
    segment_sizes = [segment_df.count() for segment_df in Replay(feed_df).deliveries()]
    assert sum(segment_sizes) == feed_df.count() > 4 * max(segment_sizes)


def test_late_message_merges_two_stored_sessions(spark, tmp_path, inbox):
    sessionizer = Sessionizer(spark, str(tmp_path / "sessions"))
    inbox.send(*(payload("1", 10, 0, at(minutes=minute)) for minute in (0, 60, 91)))
    inbox.drain(sessionizer.start)
    assert sessionizer.read().count() == 3
    inbox.send(payload("1", 5, 0, at(minutes=30)), payload("1", 40, 0, at(minutes=-30)))
    inbox.drain(sessionizer.start)
    assert collect_sorted_tuples(sessionizer.read()) == [
        ("1", at(minutes=-30), at(minutes=60), 4, 65, 40),
        ("1", at(minutes=91), at(minutes=91), 1, 10, 10),
    ]


def test_heavy_hitter_sketch_respects_size_and_error_bounds(spark, tmp_path, inbox):
    counters = health.counter_table(spark, str(tmp_path / "counters"))
    exact_counts = Counter()
    for batch in range(3):
        cards = [f"once-{batch}-{i}" for i in range(2000)]
        cards += ["steady"] * 5 + [f"burst-{batch}"] * 6 * (batch + 1)
        exact_counts.update(cards)
        inbox.send(*(payload(card, 1, 0, at()) for card in cards))
        inbox.drain(health.start_counting_items, counters=counters)
        assert counters.read().filter("kind = 'card'").count() <= health.MAX_COUNTERS
    heavy_hitters_df = health.find_heavy_hitters(counters.read()).filter(
        "kind = 'card'"
    )
    estimates = dict(collect_sorted_tuples(heavy_hitters_df, "item", "messages"))
    total = exact_counts.total()
    assert set(collect_sorted_tuples(heavy_hitters_df, "kind_total")) == {(total,)}
    assert (
        {card for card, count in exact_counts.items() if count >= 0.002 * total}
        == {"steady", "burst-2"}
        <= set(estimates)
    )
    assert all(
        exact_counts[card] >= 0.001 * total >= exact_counts[card] - estimate >= 0
        for card, estimate in estimates.items()
    )


def test_every_message_has_verdict_and_latency(spark, awkward_dir):
    result_df = stream_decision_latency(spark, awkward_dir)
    expected = run_sql(
        awkward_dir,
        f"SELECT msg_id, status FROM ({build_sql_statement('screen_stream')})",
    )
    assert_same_rows(records(result_df.select("msg_id", "status")), expected)
    timings = set(
        collect_sorted_tuples(result_df, "arrived_at", "stored_at", "delay_ms")
    )
    assert len(timings) > 1
    for arrived_at, stored_at, delay_ms in timings:
        assert (
            0
            < delay_ms
            == pytest.approx((stored_at - arrived_at).total_seconds() * 1000, abs=1)
        )
