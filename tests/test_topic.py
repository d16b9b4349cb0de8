"""Tests for reading a Kafka topic with a mock reader and merging its partitions. All records are synthetic."""

from unittest.mock import Mock

import pytest

from tests.support import at, create_df, settings, collect_sorted_tuples
from tests.test_plans import get_query_plan
from tillwatch.operators import joins
from tillwatch.streaming import topic
from tillwatch.streaming.feed import RECORD_SCHEMA, open_feed, open_records
from tillwatch.streaming.topic import TopicMerger

BATCH_SCHEMA = (
    "partition_no int, record_offset bigint, received_at timestamp, payload string"
)


def test_url_and_options_are_passed_to_kafka_reader(spark):
    session = Mock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = create_df(
        spark, [(3, 2, at(), b"text")], RECORD_SCHEMA
    )
    feed_df = open_feed(
        session,
        "kafka://one.test:9092,[::1]:9093/card.uses-1",
        {"startingOffsets": "earliest"},
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one.test:9092,[::1]:9093",
        "subscribe": "card.uses-1",
        "startingOffsets": "earliest",
    }
    assert collect_sorted_tuples(feed_df) == [(2 * 2**16 + 3, at(), "text")]


@pytest.mark.parametrize(
    "rest",
    [
        "//host:1",
        "//host:1/",
        "///topic",
        "//host/topic",
        "//host:70000/topic",
        "//host:1/a/b",
        "topic",
    ],
)
def test_malformed_url_is_rejected_before_reading(rest):
    session = Mock()
    with pytest.raises(ValueError, match="Expected kafka://"):
        open_records(session, f"kafka:{rest}")
    assert not session.mock_calls


def test_records_are_buffered_until_no_partition_can_precede_them(spark, tmp_path):
    merger = TopicMerger(spark, str(tmp_path), partitions=2)

    def process_batch(label, *rows):
        merger.add(
            create_df(
                spark,
                [
                    (*partition_offset, at(minutes=minute), text)
                    for *partition_offset, minute, text in rows
                ],
                BATCH_SCHEMA,
            ),
            label,
        )
        return "".join(
            text
            for _, text in collect_sorted_tuples(
                merger.feed.read(), "msg_id", "payload"
            )
        )

    # Partition 1's timestamp goes backwards at "d", which must still follow "c" in offset order.
    assert (
        process_batch(
            "first", (1, 0, 1, "a"), (1, 1, 5, "c"), (1, 1, 5, "c"), (1, 2, 0, "d")
        )
        == ""
    )
    assert process_batch("second", (0, 0, 5, "b"), (1, 0, 1, "a")) == "ab"
    assert process_batch("second", (0, 0, 5, "b"), (1, 0, 1, "a")) == "ab"
    assert (
        process_batch("third", (0, 0, 5, "b"), (0, 1, 9, "f"), (1, 3, 2, "e"))
        == "abcde"
    )
    merger.finish()
    merger.finish()
    assert collect_sorted_tuples(merger.feed.read(), "msg_id", "payload") == list(
        enumerate("abcdef")
    )


def test_large_backlog_does_not_shuffle_whole_partition_to_one_task(
    spark, tmp_path, monkeypatch
):
    merger = TopicMerger(spark, str(tmp_path), partitions=2)
    materialize_spy = Mock(wraps=topic.materialize)
    merger.add(create_df(spark, [(1, 0, at(), "b")], BATCH_SCHEMA), "first")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(topic, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merger.add(
            create_df(
                spark,
                [(0, 0, at(), "a"), (1, 0, at(), "b"), (1, 1, at(), "c")],
                BATCH_SCHEMA,
            ),
            "second",
        )
        plan = get_query_plan(materialize_spy.call_args_list[0].args[0])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    merger.finish()
    assert collect_sorted_tuples(merger.feed.read(), "msg_id", "payload") == list(
        enumerate("abc")
    )
