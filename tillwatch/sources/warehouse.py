"""The tables of one screening deployment, stored under a common root folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillwatch.sources.folders import Folder
from tillwatch.sources.gazetteer import place_table
from tillwatch.sources.ledger import ledger_table
from tillwatch.sources.messages import TRANSACTION_SCHEMA
from tillwatch.sources.profile_store import ProfileStore
from tillwatch.sources.profiles import PROFILE_SCHEMA
from tillwatch.sources.tables import Table

# A verdict records the message, a snapshot of the card's profile just before it, and the outcome.
VERDICT_SCHEMA = (
    f"msg_id bigint, received_at timestamp, {TRANSACTION_SCHEMA}, {PROFILE_SCHEMA.removeprefix('card_id string, ')}, "
    "known_card boolean, speed_kmh double, over_limit boolean, low_score boolean, too_fast boolean, status string"
)


def verdict_table(spark: SparkSession, location: str) -> Table:
    """Return the verdict table, with one row per message."""
    return Table(spark, location, VERDICT_SCHEMA)


class Warehouse:
    """The tables and storage paths used by the CLI and the end-to-end pipeline."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.ledger = ledger_table(spark, f"{location}/ledger")
        self.places = place_table(spark, f"{location}/places")
        self.profile_store = ProfileStore(spark, f"{location}/profiles")
        self.profiles = self.profile_store.current
        self.verdicts = verdict_table(spark, f"{location}/verdicts")
        self.members = f"{location}/members"
        self._models = Folder(spark, f"{location}/models")

    def quarantine(self, source: str) -> str:
        """Return the quarantine location for records rejected while loading ``source``."""
        return f"{self.location}/quarantine/{source}"

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for ``stream``."""
        return f"{self.location}/checkpoints/{stream}"

    def add_model(self, save: Callable[[str], None]) -> None:
        """Stage a model in a hidden folder using ``save``, then publish it under the current UTC timestamp."""
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        save(self._models / f"_{timestamp}")
        self._models.rename(f"_{timestamp}", timestamp)

    def newest_model(self) -> str:
        """Return the location of the latest published model."""
        published = [name for name in self._models.names() if not name.startswith("_")]
        if not published:
            raise FileNotFoundError(
                f"No model has been stored in {self._models.location}"
            )
        return self._models / published[-1]
