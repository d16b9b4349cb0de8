"""The command line: the jobs that run a screening installation, and the ready-made queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tillwatch.catalog import discover_queries
from tillwatch.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.learning.live_scores import train_live_model
from tillwatch.plans.ledger.quality import history_report
from tillwatch.plans.ledger.upkeep import backfill, compact, load_history_file
from tillwatch.plans.profiles.loads import parse_or_quarantine_lines, load_profile_files
from tillwatch.plans.profiles.members import holder_table, ingest
from tillwatch.plans.profiles.upkeep import export_profiles, merge_new_scores
from tillwatch.session import build_session
from tillwatch.sources.gazetteer import load_gazetteer_file
from tillwatch.sources.history import read_history_lines
from tillwatch.sources.ledger import as_transactions
from tillwatch.sources.profiles import PROFILE_FIELDS, read_profile_lines
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.adaptive import AdaptiveLimitJob, recent_amount_table
from tillwatch.streaming.dead_letters import DeadLetters
from tillwatch.streaming.end_to_end import RawInputs, start_end_to_end
from tillwatch.streaming.feed import open_feed, open_records
from tillwatch.streaming.latency import DecisionLog
from tillwatch.streaming.reloads import ReloadingJob
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import HourlyTotals, ScreeningJob, print_verdicts
from tillwatch.streaming.topic import TopicMerger
from tillwatch.streaming.upkeep import refresh_live_limits, run_maintenance
from tillwatch.streaming.watchers import WATCHERS, start_streaming_query
from tillwatch.workspace import materialize

Arguments = argparse.Namespace


def check_history(args: Arguments) -> None:
    """Count a history CSV file's odd lines and unreadable values, before it replaces the ledger."""
    report = materialize(
        history_report(read_history_lines(build_session(), args.file)), "history-report"
    )
    report.drop("fields").show()
    report.select(inline("fields")).show()


def load_history(args: Arguments) -> None:
    """Replace the ledger by a history CSV file."""
    warehouse = _open_warehouse(args)
    load_history_file(
        warehouse.spark,
        args.file,
        warehouse.ledger.location,
        warehouse.quarantine("history"),
    )


def load_gazetteer(args: Arguments) -> None:
    """Replace the places by a postcode CSV file."""
    warehouse = _open_warehouse(args)
    load_gazetteer_file(
        warehouse.spark,
        args.file,
        warehouse.places.location,
        warehouse.quarantine("gazetteer"),
    )


def load_profiles(args: Arguments) -> None:
    """Upsert profile CSV files into the profile table, while screening is stopped."""
    warehouse = _open_warehouse(args)
    load_profile_files(
        warehouse.spark,
        args.files,
        warehouse.profiles.location,
        warehouse.quarantine("profiles"),
    )


def schedule_profiles(args: Arguments) -> None:
    """Load profile CSV files beside a running "screen --reloads", at once or from an ISO time (UTC unless stated)."""
    warehouse = _open_warehouse(args)
    lines = read_profile_lines(
        warehouse.spark,
        args.files,
        _parse_timestamp(args.time) if args.time else datetime.now(UTC),
    )
    warehouse.profile_store.loads.append(
        parse_or_quarantine_lines(lines, warehouse.quarantine("profiles"))
    )


def ingest_members(args: Arguments) -> None:
    """Copy the holder and score tables from a JDBC address or a folder of exports."""
    warehouse = _open_warehouse(args)
    ingest(warehouse.spark, args.members, warehouse.members, dict(args.jdbc_option))


def build_profiles(args: Arguments) -> None:
    """Derive profiles from the ledger and the ingested members, as CSV files in a new folder."""
    warehouse = _open_warehouse(args)
    export_profiles(
        as_transactions(warehouse.ledger.require()),
        _load_cardholders(warehouse),
        args.output,
    )


def refresh_scores(args: Arguments) -> None:
    """Merge the ingested credit scores into the profile table, while screening is stopped."""
    warehouse = _open_warehouse(args)
    merge_new_scores(warehouse.profiles, _load_cardholders(warehouse)).groupBy(
        "effect"
    ).count().show()


def compact_ledger(args: Arguments) -> None:
    """Rewrite the ledger by date without repeated rows, while screening is stopped."""
    compact(_open_warehouse(args).ledger)


def backfill_ledger(args: Arguments) -> None:
    """Insert the judged transactions that the ledger lacks, while screening is stopped."""
    warehouse = _open_warehouse(args)
    print(
        f"Inserted {backfill(warehouse.ledger, warehouse.verdicts.require()).count()} rows"
    )


def refresh_limits(args: Arguments) -> None:
    """Recompute the limits from the ledger and merge them into the profile table, while screening is stopped."""
    refresh_live_limits(_open_warehouse(args))


def upkeep(args: Arguments) -> None:
    """Backfill and compact the ledger, then refresh limits and scores, while screening is stopped."""
    warehouse = _open_warehouse(args)
    run_maintenance(warehouse, _load_cardholders(warehouse))


def replay_dead_letters(args: Arguments) -> None:
    """Judge what "watch dead-letters" collected again, and move what can be judged into the ledger."""
    warehouse = _open_warehouse(args)
    warehouse.profile_store.settle(datetime.now(UTC))
    letters = DeadLetters(warehouse.spark, f"{warehouse.location}/dead-letters")
    letters.replay(
        warehouse.profiles,
        warehouse.ledger,
        warehouse.places.require(),
        _build_thresholds(args),
    )


def ingest_topic(args: Arguments) -> None:
    """Merge the partitions of kafka://host:port/topic, or of a folder of its records, into an ordered feed folder."""
    spark = build_session()
    records = open_records(spark, args.source, dict(args.source_option))
    merger = TopicMerger(spark, args.feed, args.partitions)
    merger.start(
        records, Schedule(f"{args.feed}/_checkpoint", args.interval)
    ).awaitTermination()
    if args.finish:
        merger.finish()


def screen(args: Arguments) -> None:
    """Screen the messages from a folder or from kafka://host:port/topic."""
    warehouse = _open_warehouse(args)
    options = _build_job_options(warehouse, args)
    if args.reloads:
        job = ReloadingJob.in_warehouse(warehouse, **options)
    elif args.adaptive_limits:
        history = as_transactions(warehouse.ledger.read())
        amounts = recent_amount_table(f"{warehouse.location}/recent-amounts", history)
        job = AdaptiveLimitJob.in_warehouse(warehouse, amounts=amounts, **options)
    else:
        job = ScreeningJob.in_warehouse(warehouse, **options)
    job.start(*_build_feed_and_schedule(warehouse, args)).awaitTermination()


def end_to_end(args: Arguments) -> None:
    """Build whatever tables are missing from the raw inputs, then screen the messages."""
    warehouse = _open_warehouse(args)
    inputs = RawInputs(
        args.history, args.gazetteer, args.members, dict(args.jdbc_option)
    )
    options = _build_job_options(warehouse, args)
    start_end_to_end(
        *_build_feed_and_schedule(warehouse, args), inputs, warehouse, **options
    ).awaitTermination()


def train_model(args: Arguments) -> None:
    """Train the model for "watch model-scores" on the ledger's outcomes before an ISO time (UTC unless stated)."""
    warehouse = _open_warehouse(args)
    tables = (
        table.require()
        for table in (warehouse.ledger, warehouse.profiles, warehouse.places)
    )
    warehouse.add_model(
        partial(train_live_model, *tables, cutoff=_parse_timestamp(args.time))
    )


def watch(args: Arguments) -> None:
    """Run one of the streams that follow the feed beside screening."""
    warehouse = _open_warehouse(args)
    start_streaming_query(
        args.watcher,
        *_build_feed_and_schedule(warehouse, args, args.watcher),
        warehouse,
    ).awaitTermination()


def show_card(args: Arguments) -> None:
    """Print one card's profile as it is now, numbered 1, and the versions before it."""
    store = _open_warehouse(args).profile_store
    store.current.check_exists()
    versions = store.history(due_by=datetime.now(UTC)).filter(
        col("card_id") == args.card
    )
    versions.select(
        "card_id", "version_no", "origin", "source_id", *PROFILE_FIELDS
    ).orderBy("version_no").show(truncate=False)


def query(args: Arguments) -> None:
    """Run a ready-made query on a data folder, and print its first rows or write it to a new Parquet folder."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query {args.name!r}; list-queries shows the names."
        )
    result = queries[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def list_queries(_: Arguments) -> None:
    """Print the ready-made queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch",
        description="Fraud screening for payment cards on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Arguments], None], *positionals: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name, choices=WATCHERS if name == "watcher" else None)
        return added

    command(check_history, "file")
    command(load_history, "warehouse", "file")
    command(load_gazetteer, "warehouse", "file")
    command(load_profiles, "warehouse", "files")
    command(schedule_profiles, "warehouse", "files").add_argument("time", nargs="?")
    ingesting = command(ingest_members, "warehouse", "members")
    command(build_profiles, "warehouse", "output")
    command(refresh_scores, "warehouse")
    command(compact_ledger, "warehouse")
    command(backfill_ledger, "warehouse")
    command(refresh_limits, "warehouse")
    command(upkeep, "warehouse")
    replaying = command(replay_dead_letters, "warehouse")
    merging = command(ingest_topic, "source", "feed")
    screening = command(screen, "warehouse", "source")
    whole_run = command(
        end_to_end, "warehouse", "source", "history", "gazetteer", "members"
    )
    command(train_model, "warehouse", "time")
    watching = command(watch, "watcher", "warehouse", "source")
    command(show_card, "warehouse", "card")
    command(query, "name", "data_dir").add_argument("--output")
    command(list_queries)

    pairs = {"nargs": 2, "action": "append", "default": [], "metavar": ("KEY", "VALUE")}
    variants = screening.add_mutually_exclusive_group()
    variants.add_argument(
        "--reloads",
        action="store_true",
        help="take up the files given to schedule-profiles",
    )
    variants.add_argument(
        "--adaptive-limits",
        action="store_true",
        help="let limits follow the last genuine amounts",
    )
    screening.add_argument(
        "--hourly-totals",
        action="store_true",
        help="keep verdict totals per hour and area",
    )
    screening.add_argument(
        "--log-decisions", action="store_true", help="note when each verdict was stored"
    )
    whole_run.set_defaults(hourly_totals=False, log_decisions=False)
    merging.add_argument(
        "--partitions",
        type=int,
        required=True,
        help="how many partitions the topic has",
    )
    merging.add_argument(
        "--finish",
        action="store_true",
        help="the topic has ended: release what is held back",
    )
    for reads_members in (ingesting, whole_run):
        reads_members.add_argument(
            "--jdbc-option", **pairs, help="option for the JDBC reader"
        )
    for streams in (screening, whole_run, watching, merging):
        streams.add_argument(
            "--source-option", **pairs, help="option for the stream reader"
        )
        streams.add_argument(
            "--interval", help='keep running, with a batch every "5 seconds" or so'
        )
    for judges in (screening, whole_run, replaying):
        judges.add_argument(
            "--min-score", type=float, default=DEFAULT_THRESHOLDS.min_score
        )
        judges.add_argument(
            "--max-speed-kmh", type=float, default=DEFAULT_THRESHOLDS.max_speed_kmh
        )
    for live in (screening, whole_run):
        live.add_argument(
            "--quiet", action="store_true", help="do not print the verdicts"
        )
        live.add_argument(
            "--skip-judged", action="store_true", help="recover from a lost checkpoint"
        )
        live.add_argument(
            "--allow-disorder",
            action="store_true",
            help="judge messages that come out of order",
        )
    return parser


def _open_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _parse_timestamp(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.min_score, args.max_speed_kmh)


def _load_cardholders(warehouse: Warehouse) -> DataFrame:
    return holder_table(warehouse.spark, warehouse.members).require()


def _build_feed_and_schedule(
    warehouse: Warehouse, args: Arguments, stream: str = "screening"
) -> tuple[DataFrame, Schedule]:
    feed = open_feed(warehouse.spark, args.source, dict(args.source_option))
    return feed, Schedule(warehouse.checkpoint(stream), args.interval)


def _build_job_options(warehouse: Warehouse, args: Arguments) -> dict[str, object]:
    outputs = []
    if args.log_decisions:
        outputs.append(DecisionLog(warehouse.spark, f"{warehouse.location}/decisions"))
    if args.hourly_totals:
        outputs.append(
            HourlyTotals(
                f"{warehouse.location}/hourly-totals", warehouse.places.require()
            )
        )
    if not args.quiet:
        outputs.append(print_verdicts)
    guards = {"skip_judged": args.skip_judged, "allow_disorder": args.allow_disorder}
    return {"thresholds": _build_thresholds(args), "outputs": outputs, **guards}
