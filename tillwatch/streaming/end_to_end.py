"""A restartable end-to-end pipeline from raw history, member tables and postcodes to streaming verdicts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.plans.ledger.upkeep import load_history_file
from tillwatch.plans.profiles.members import ingest
from tillwatch.plans.profiles.upkeep import derive_profiles
from tillwatch.sources.gazetteer import load_gazetteer_file
from tillwatch.sources.ledger import as_transactions
from tillwatch.sources.profiles import with_null_lineage
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.schedule import Schedule
from tillwatch.streaming.screening import ScreeningJob


@dataclass(frozen=True)
class RawInputs:
    """Input locations: the history file, the postcode file, and the JDBC URL or export folder of the member tables."""

    history: str
    gazetteer: str
    members: str
    member_options: Mapping[str, str] = field(default_factory=dict, repr=False)


def prepare_warehouse(warehouse: Warehouse, inputs: RawInputs) -> None:
    """Build any missing tables. Each is written atomically, so a rerun resumes where the last run stopped."""
    spark = warehouse.spark
    if not warehouse.ledger.exists():
        load_history_file(
            spark,
            inputs.history,
            warehouse.ledger.location,
            warehouse.quarantine("history"),
        )
    if not warehouse.places.exists():
        load_gazetteer_file(
            spark,
            inputs.gazetteer,
            warehouse.places.location,
            warehouse.quarantine("gazetteer"),
        )
    if not warehouse.profiles.exists():
        holders = ingest(
            spark, inputs.members, warehouse.members, inputs.member_options
        )
        warehouse.profiles.replace(
            with_null_lineage(
                derive_profiles(as_transactions(warehouse.ledger.read()), holders)
            )
        )


def start_end_to_end(
    feed: DataFrame,
    schedule: Schedule,
    inputs: RawInputs,
    warehouse: Warehouse,
    **options: object,
) -> StreamingQuery:
    """Prepare the warehouse, then start screening ``feed``. Calling it again resumes from wherever it stopped.

    ``options`` are passed to ``ScreeningJob``.
    """
    prepare_warehouse(warehouse, inputs)
    return ScreeningJob.in_warehouse(warehouse, **options).start(feed, schedule)
