"""The ledger table, which stores both loaded history and streaming verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from tillwatch.functions.clock import utc_date, format_utc_timestamp
from tillwatch.functions.rules import is_judged
from tillwatch.sources.messages import FIELDS, TRANSACTION_SCHEMA
from tillwatch.sources.tables import Table

# ``source_id`` is unique within its ``origin``. ``copies`` is the number of written rows that a row represents.
LEDGER_SCHEMA = (
    f"origin string, source_id bigint, row_key string, {TRANSACTION_SCHEMA}, status string, "
    "copies bigint, txn_date date"
)
HISTORY = "history"
STREAM = "stream"
# Represents a null card or member id in a row key.
NULL_KEY_PLACEHOLDER = "None"
# Added to message ids so that the resulting transaction ids sort after all history ids and never collide with them.
STREAM_ID_OFFSET = 2**62


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the ledger table at ``location``."""
    return Table(spark, location, LEDGER_SCHEMA)


def build_history_entries(transactions: DataFrame) -> DataFrame:
    """Build ledger rows from historical transactions, keyed by ``txn_id``."""
    keys = {"origin": lit(HISTORY), "source_id": col("txn_id")}
    return _to_ledger_entries(transactions.withColumns(keys), copies=1)


def build_stream_entries(verdicts: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Build ledger rows from screened messages, excluding errors.

    The row key ends with the message id instead of the write time, so it is deterministic for each message.
    """
    keys = {"origin": lit(STREAM), "source_id": col("msg_id")}
    return _to_ledger_entries(verdicts.filter(is_judged()).withColumns(keys), copies)


def default_row_key() -> Column:
    """Build the row key assigned on write, from ``origin``, ``source_id`` and the transaction fields."""
    card, member = (
        coalesce(col(name).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for name in ("card_id", "member_id")
    )
    source_id = col("source_id").cast("string")
    stream_key = concat_ws(
        ".", card, member, format_utc_timestamp("transaction_dt"), source_id
    )
    return when(col("origin") == STREAM, stream_key).otherwise(source_id)


def as_transactions(entries: DataFrame) -> DataFrame:
    """Add a ``txn_id`` that is unique across origins, which analyses use to order and identify ledger rows."""
    offset = when(col("origin") == STREAM, STREAM_ID_OFFSET).otherwise(0)
    return entries.withColumn("txn_id", col("source_id") + offset)


def _to_ledger_entries(keyed_df: DataFrame, copies: Column | int) -> DataFrame:
    derived_cols = [
        lit(copies).cast("bigint").alias("copies"),
        utc_date("transaction_dt").alias("txn_date"),
    ]
    return keyed_df.select(
        "origin",
        "source_id",
        default_row_key().alias("row_key"),
        *FIELDS,
        "status",
        *derived_cols,
    )
