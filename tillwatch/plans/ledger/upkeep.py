"""Ledger maintenance jobs: loading history, backfilling missing transactions and removing duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tillwatch.functions.clock import MINUTE, periods_since_epoch, utc_date
from tillwatch.functions.rules import FRAUD, GENUINE, is_judged, all_not_null
from tillwatch.operators.joins import prefilter_by_keys, estimate_size_bytes
from tillwatch.operators.screening import screen_against_profiles
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.history import (
    HEADER,
    SHORT,
    read_history_lines,
    split_history,
    with_typed_history,
)
from tillwatch.sources.ledger import (
    as_transactions,
    build_history_entries,
    ledger_table,
    build_stream_entries,
    default_row_key,
)
from tillwatch.sources.lines import with_line_numbers
from tillwatch.sources.messages import FIELDS
from tillwatch.sources.tables import Table, store
from tillwatch.workspace import materialize, generate_unique_path

# Measured on disk. Kept small to avoid spills, as rows take several times more memory during the sort.
COMPACTED_BYTES_PER_TASK = 16 * 2**20


def load_history_file(
    spark: SparkSession, path: str, ledger_location: str, quarantine_location: str
) -> DataFrame:
    """Overwrite the ledger with the history file at ``path``, and return its rows numbered in file order.

    Lines with too few fields are quarantined unchanged. The old ledger stays readable until the write completes.
    """
    lines = split_history(read_history_lines(spark, path)).filter(col("kind") != HEADER)
    short_line = when(col("kind") == SHORT, struct("_split.file_path", "raw_line"))
    is_data = col("short").isNull()
    numbered_df = with_line_numbers(
        with_typed_history(lines.withColumn("short", short_line)),
        "txn_id",
        counted=is_data,
    )
    store(numbered_df.filter(~is_data).select("short.*"), quarantine_location)
    stored_df = _overwrite_partitioned_by_date(
        ledger_table(spark, ledger_location),
        build_history_entries(numbered_df.filter(is_data)),
    )
    return stored_df.select(col("source_id").alias("row_key"), *FIELDS, "status")


def backfill(ledger: Table, verdicts: DataFrame) -> DataFrame:
    """Append transactions that have a verdict but are missing from the ledger, and return the inserted rows.

    Messages that match on all six fields are duplicates, stored under the lowest ``msg_id`` for each status.
    ``verdicts`` is read three times, so it should be materialized.
    """
    classified_txns = verdicts.filter(is_judged()).select(*FIELDS, "status", "msg_id")
    # Prune dates before the feed starts: they cannot match and make up most of the ledger.
    min_date = classified_txns.agg(F.min(utc_date("transaction_dt"))).scalar()
    recent_txns = ledger.read().filter(col("txn_date") >= min_date)
    # A single stale terminal clock can move min_date far back, so also filter out minutes that have no verdict.
    minute = periods_since_epoch("transaction_dt", MINUTE).alias("minute")
    feed_minutes = materialize(
        classified_txns.select(minute).distinct(), "feed-minutes"
    )
    existing_txns = prefilter_by_keys(
        recent_txns.select(*FIELDS, minute), feed_minutes
    ).select(*FIELDS)

    def aggregate_status(status: str) -> Column:
        has_status = col("status") == status
        first_msg_id = F.min(when(has_status, col("msg_id")))
        copies = count_if(has_status)
        return struct(
            lit(status).alias("status"),
            first_msg_id.alias("msg_id"),
            copies.alias("copies"),
        )

    # One aggregation both deduplicates the messages and matches them to ledger rows, whose status is null here.
    missing_txns = (
        classified_txns.unionByName(existing_txns, allowMissingColumns=True)
        .groupBy(*FIELDS)
        .agg(
            every(all_not_null("status")).alias("missing"),
            array(aggregate_status(GENUINE), aggregate_status(FRAUD)).alias("outcomes"),
        )
        .filter("missing")
        .select(*FIELDS, inline("outcomes"))
        .filter(col("copies") > 0)
    )
    return ledger.append(build_stream_entries(missing_txns, copies=col("copies")))


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate on all six fields, keeping the row with the highest ``txn_id`` and the total count in ``copies``."""
    # txn_date is derived from the timestamp. Including it avoids a second shuffle of input already partitioned by date.
    key_columns = [
        name for name in ("txn_date", *FIELDS) if name in transactions.columns
    ]
    value_columns = transactions.drop(*key_columns, "copies").columns
    copies = F.sum("copies") if "copies" in transactions.columns else count("*")
    latest_row = max_by(struct(*value_columns), "txn_id").alias("last")
    return (
        transactions.groupBy(*key_columns)
        .agg(latest_row, copies.alias("copies"))
        .select(*key_columns, "last.*", "copies")
    )


def compact(ledger: Table) -> DataFrame:
    """Rewrite the ledger partitioned by date, keeping the latest write of each transaction, and return it.

    A single range repartition on date and fields co-locates duplicates, produces few files per date, and splits any
    date or card that is too large for one task.
    """
    entries = ledger.read()
    num_partitions = max(
        ledger.spark.sparkContext.defaultParallelism,
        estimate_size_bytes(entries) // COMPACTED_BYTES_PER_TASK,
    )
    # Row keys are long, so shuffle only those that cannot be rebuilt from the other columns.
    non_default_key = when(
        ~col("row_key").eqNullSafe(default_row_key()), struct("row_key")
    )
    repartitioned_df = (
        entries.withColumn("unusual", non_default_key)
        .drop("row_key")
        .repartitionByRange(num_partitions, "txn_date", *FIELDS)
    )
    row_key = when(all_not_null("unusual"), col("unusual.row_key")).otherwise(
        default_row_key()
    )
    return ledger.replace(
        deduplicate_transactions(as_transactions(repartitioned_df)).withColumn(
            "row_key", row_key
        ),
        partition_by=["txn_date"],
    )


def _overwrite_partitioned_by_date(ledger: Table, entries: DataFrame) -> DataFrame:
    """Overwrite the ledger, rebalancing to write few files per date while splitting dates too large for one task."""
    return ledger.replace(
        entries.hint("rebalance", "txn_date"), partition_by=["txn_date"]
    )


def create_ledger_table(dataset: Dataset) -> Table:
    """Create a ledger table populated with the dataset's transactions as history entries."""
    table = ledger_table(dataset.spark, generate_unique_path(dataset.spark, "ledger"))
    table.replace(build_history_entries(dataset.ledger))
    return table


def backfill_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the ledger over the ledger's time range, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    event_time = col("transaction_dt")
    time_range = dataset.ledger.agg(
        struct(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
    ).scalar()
    verdicts = screen_against_profiles(
        dataset.messages, dataset.profiles, dataset.places
    )
    verdicts_in_range = verdicts.filter(
        event_time.between(time_range["first"], time_range["last"])
    ).select("msg_id", *FIELDS, "status")
    inserted_df = backfill(
        create_ledger_table(dataset), materialize(verdicts_in_range, "feed-verdicts")
    )
    return inserted_df.select(
        col("source_id").alias("msg_id"), *FIELDS, "status", "copies"
    )


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger compacted into date partitions, with duplicates from retried writes removed."""
    compacted_df = as_transactions(
        compact(create_ledger_table(Dataset(spark, data_dir)))
    )
    return compacted_df.select("txn_id", *FIELDS, "status", "txn_date", "copies")
