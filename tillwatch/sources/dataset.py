"""Access to a data directory containing the eight raw input tables used by the built-in queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.joins import estimate_size_bytes
from tillwatch.sources import gazetteer, members
from tillwatch.sources.messages import MESSAGE_SCHEMA, TRANSACTION_SCHEMA, decode
from tillwatch.sources.profiles import field_error_flags, parse_profile_fields

SCHEMAS = {
    "card_transactions": f"txn_id bigint, {TRANSACTION_SCHEMA}, status string",
    "pos_messages": MESSAGE_SCHEMA,
    "history_lines": "line_id bigint, raw_line string",
    "card_profiles": "card_id string, transaction_dt string, score string, postcode string, ucl string",
    "profile_lines": "line_id bigint, file_name string, loaded_at timestamp, raw_line string",
    "gazetteer": f"line_id bigint, {gazetteer.FILE_SCHEMA}",
    **members.SCHEMAS,
}
# Parsing these costs far more than a shuffle, so they are repartitioned when too small to give every core a split.
RAW_TEXT_TABLES = ("pos_messages", "history_lines", "profile_lines")
# Typical size of a Parquet row group, the smallest unit of a file that a task can read.
ROW_GROUP_BYTES = 128 * 2**20


class Dataset:
    """Raw and typed access to the tables in ``SCHEMAS``, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        cores = self.spark.sparkContext.defaultParallelism
        if (
            name in RAW_TEXT_TABLES
            and estimate_size_bytes(df) < cores * ROW_GROUP_BYTES
            and len(df.inputFiles()) < cores
        ):
            return df.repartition(cores, df.columns[0])
        return df

    @cached_property
    def ledger(self) -> DataFrame:
        """Historical transactions with their recorded status."""
        return self.table("card_transactions")

    @cached_property
    def feed(self) -> DataFrame:
        """Raw POS terminal messages."""
        return self.table("pos_messages")

    @cached_property
    def messages(self) -> DataFrame:
        """Decoded feed messages."""
        return decode(self.feed).drop("payload")

    @cached_property
    def profiles(self) -> DataFrame:
        """Typed snapshot of the profiles from before the feed."""
        return self.table("card_profiles").select(
            "card_id", *parse_profile_fields(), *field_error_flags()
        )

    @cached_property
    def places(self) -> DataFrame:
        """One validated place per postcode."""
        return gazetteer.parse_places(self.table("gazetteer"))
