"""Named streaming queries that run alongside screening. Each reads a warehouse and writes to its own directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.learning.live_scores import LiveScores
from tillwatch.plans.profiles.members import holder_table
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import health, patterns
from tillwatch.streaming.alerts import RefusalAlerts
from tillwatch.streaming.dead_letters import DeadLetters
from tillwatch.streaming.schedule import Schedule

WATCHERS = (
    "alerts",
    "dead-letters",
    "model-scores",
    "feed-health",
    "first-messages",
    "frequent-items",
    "bursts",
    "sessions",
    "probes",
)


def start_streaming_query(
    name: str, feed: DataFrame, schedule: Schedule, warehouse: Warehouse
) -> StreamingQuery:
    """Start one of the ``WATCHERS`` on a snapshot of the current profiles, writing to ``<warehouse>/<name>``."""
    spark = warehouse.spark
    output_path = f"{warehouse.location}/{name}"
    match name:
        case "alerts":
            holders = holder_table(spark, warehouse.members).require()
            alerts = RefusalAlerts(
                output_path,
                warehouse.profile_store.read(),
                warehouse.places.require(),
                holders,
            )
            return alerts.start(feed, schedule)
        case "dead-letters":
            return DeadLetters(spark, output_path).start(
                feed, schedule, warehouse.profile_store.read()
            )
        case "model-scores":
            return LiveScores(spark, output_path, warehouse.newest_model()).start(
                feed, schedule
            )
        case "feed-health":
            return health.start_feed_health(
                feed, schedule, health.health_table(spark, output_path)
            )
        case "first-messages":
            return health.start_dropping_resends(
                feed, schedule, health.first_message_table(spark, output_path)
            )
        case "frequent-items":
            return health.start_counting_items(
                feed, schedule, health.counter_table(spark, output_path)
            )
        case "bursts":
            return patterns.BurstDetector(
                patterns.burst_table(spark, output_path), f"{output_path}-state"
            ).start(feed, schedule)
        case "sessions":
            return patterns.Sessionizer(spark, output_path).start(feed, schedule)
        case "probes":
            return patterns.ProbeDetector(
                output_path, warehouse.profile_store.read()
            ).start(feed, schedule)
    raise ValueError(
        f"There is no watcher {name!r}; choose from {', '.join(WATCHERS)}."
    )
