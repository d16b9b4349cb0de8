"""Versioned profile storage that accepts loads while screening is running."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    lag,
    lit,
    struct,
    when,
)

from tillwatch.sources.profiles import (
    LOAD_ORDER,
    PROFILE_SCHEMA,
    pending_load_table,
    profile_table,
    with_null_lineage,
)
from tillwatch.sources.tables import KeyedTable

RETAINED_VERSIONS = 5
# A message's version records the load it was screened against, so this is the order in which versions were applied.
VERSION_ORDER = (*LOAD_ORDER, "last_msg_id")


class ProfileStore:
    """Store of one profile per card, supporting concurrent writes from a loader and screening without locks.

    Each table has a single writer. Screening writes ``current`` and ``versions``; a loader only appends to ``loads``.
    Loads are merged on read, so they are visible immediately, even if the card is never used again.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.current = profile_table(spark, location)
        self.versions = KeyedTable(
            spark,
            f"{location}/versions",
            f"{PROFILE_SCHEMA}, version_no int",
            ["card_id"],
        )
        self.loads = pending_load_table(spark, f"{location}/loads")

    def read(self) -> DataFrame:
        """Return the current profile of every card. The store must exist."""
        stored = self.current.require()
        if not self.loads.exists():
            return stored
        return _get_latest_versions(
            stored, [self._loads_due(datetime.now(UTC))], 1
        ).drop("version_no")

    def history(self, due_by: datetime | None = None) -> DataFrame:
        """Return each card's latest ``RETAINED_VERSIONS`` versions, with their ``origin`` and line or message id."""
        other_dfs = [self.versions.read(), self._loads_due(due_by)]
        msg_id = col("last_msg_id")
        line_id = col("line_id")
        origin = (
            when(msg_id.isNotNull(), "stream")
            .when(line_id.isNotNull(), "load")
            .otherwise("initial")
        )
        lineage_cols = {"origin": origin, "source_id": coalesce(msg_id, line_id)}
        return _get_latest_versions(
            self.current.read(), other_dfs, RETAINED_VERSIONS
        ).withColumns(lineage_cols)

    def add_versions(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Store ``df`` as versions and return the written rows. The first write also backfills all other cards."""
        current_df = self.current.read()
        other_dfs = [with_null_lineage(df)]
        if self.versions.exists():
            card_ids = df.select("card_id")
            current_df = self.current.lookup(card_ids).join(
                card_ids.distinct(), "card_id", "left_semi"
            )
            other_dfs.append(
                self.versions.lookup(card_ids).join(
                    card_ids.distinct(), "card_id", "left_semi"
                )
            )
        return self.versions.upsert(
            _get_latest_versions(current_df, other_dfs, RETAINED_VERSIONS), label
        )

    def upsert(self, df: DataFrame) -> None:
        """Replace each card's entire profile with its latest row by ``LOAD_ORDER``. Screening must be stopped.

        A row that is not newer than the card's profile has no effect, so loads are idempotent, even after
        screening has updated the card's state.
        """
        latest = self.add_versions(df).filter(col("version_no") == 1)
        self.current.upsert(filter_newer_than_profile(latest, self.current.read()))

    def settle(self, due_by: datetime) -> None:
        """Compact due loads into the other tables so that they do not accumulate. Screening must be stopped."""
        due_loads = self._loads_due(due_by)
        if not due_loads.isEmpty():
            self.upsert(due_loads)
            self.loads.replace(self._loads_due(None).subtract(due_loads))

    def _loads_due(self, cutoff: datetime | None) -> DataFrame:
        loads = with_null_lineage(self.loads.read())
        return loads.filter(col("loaded_at") <= lit(cutoff)) if cutoff else loads


def filter_newer_than_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep loaded rows that are newer by ``LOAD_ORDER`` than their card's profile, or whose card has no profile."""
    current_df = profiles.select("card_id", struct(*LOAD_ORDER).alias("_held"))
    is_newer = col("_held").isNull() | (struct(*LOAD_ORDER) > col("_held"))
    return df.join(current_df, "card_id", "left").filter(is_newer).drop("_held")


def _get_latest_versions(
    current_df: DataFrame, other_dfs: list[DataFrame], limit: int
) -> DataFrame:
    """Return each card's latest ``limit`` versions, ranked newest first. For duplicates, prefer ``current_df``."""
    combined = current_df.withColumn("_held", lit(True))
    for other_df in other_dfs:
        combined = combined.union(other_df.select(*current_df.columns, lit(False)))
    newest_first = [desc(name) for name in VERSION_ORDER]
    card_window = Window.partitionBy("card_id")
    ranked = combined.withColumn(
        "version_no", dense_rank().over(card_window.orderBy(*newest_first))
    )
    previous = lag("version_no").over(card_window.orderBy(*newest_first, desc("_held")))
    latest = ranked.filter(col("version_no") <= limit).withColumn(
        "_seen", previous.eqNullSafe(col("version_no"))
    )
    return latest.filter(~col("_seen")).drop("_held", "_seen")
