"""Parquet tables with atomic, idempotent writes.

Each write is staged in a hidden folder and committed by renaming it to ``<number>.<kind>.<label>``. The current snapshot
is the latest ``full`` commit plus the ``part`` commits after it; a ``merged`` commit compacts a range of earlier parts.
Nothing is overwritten in place, so a job may replace a table that it is reading, and a failed job leaves the previous
snapshot intact. A write whose label is already committed is skipped, which makes micro-batch replays idempotent.

A long-running writer limits the folder count by compacting parts and deleting its own commits once they have been
superseded for ``RETENTION_SECONDS``. Commits from earlier runs are never deleted.

Like a streaming checkpoint, a table supports one writer at a time and requires atomic folder renames.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, substring_index
from pyspark.sql.types import StructType

from tillwatch.operators.joins import (
    is_small,
    prefilter_by_keys,
    build_key_filter,
    estimate_size_bytes,
)
from tillwatch.sources.folders import Folder

_COMMIT_NAME_PATTERN = re.compile(r"([0-9]{10})\.(full|part|merged)\.([\w-]+)")
# Compact at ``MAX_PARTS`` parts. Rewrite the whole table if the upserts have reached ``REWRITE_SHARE`` of the base size.
MAX_PARTS = 20
REWRITE_SHARE = 0.25
# How long readers can keep using a snapshot after a write supersedes it.
RETENTION_SECONDS = 3600


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table while this write was in progress."""


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str
    label: str

    @property
    def first(self) -> int:
        """The earliest commit number covered by this commit."""
        if self.kind == "part":
            return self.number
        start, separator, _ = self.label.partition("-to-")
        return int(start) if self.kind == "merged" and separator else 0


class Table:
    """A table supporting full replacement and appends. Disable ``merge_parts`` if a file stream reads from it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        merge_parts: bool = True,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge_parts = merge_parts
        self._folder = Folder(spark, location)
        # Commits written by this instance, mapped to when each was last seen in the current snapshot.
        self._own: dict[_Commit, float] = {}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._writes())

    def check_exists(self) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.location}")

    def require(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it does not exist."""
        self.check_exists()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. A missing table reads as empty."""
        full, parts = _get_active_commits(self._writes())
        # Read separately, because only a full commit may be partitioned.
        return (
            self._read(full).unionByName(self._read(parts))
            if full and parts
            else self._read(full + parts)
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Read the table through ``prefilter_by_keys``. The result may include rows that do not match ``keys``."""
        return prefilter_by_keys(self.read(), keys)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> DataFrame:
        """Replace the table with ``rows``, unless ``label`` is already committed, and return the stored rows."""
        return self._write(rows, "full", label, partition_by)

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored. If ``label`` is already committed, just return that commit's rows."""
        return self._write(rows, "part", label)

    def has_label(self, label: str) -> bool:
        """Return whether ``label`` has been committed."""
        return any(commit.label == label for commit in self._writes())

    def edition(self) -> int:
        """Return a version number that changes if and only if the table is replaced."""
        return max(
            (commit.number for commit in self._writes() if commit.kind == "full"),
            default=0,
        )

    def superseded(self) -> list[str]:
        """List the folders that are no longer in the current snapshot, for a retention job to expire.

        Do not delete them until their readers are done and the stream that wrote them has finished a later batch.
        """
        commits = self._writes()
        full, parts = _get_active_commits(commits)
        return [
            self._folder / commit.name
            for commit in sorted(set(commits) - {*full, *parts})
        ]

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if commits:
            return self.spark.read.schema(self.schema).parquet(
                *(self._folder / commit.name for commit in commits)
            )
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        commits = self._writes()
        if existing := [commit for commit in commits if commit.label == label]:
            return self._read(existing)
        self._expire(commits)
        full, parts = _get_active_commits(commits)
        # Compact before writing, so that the latest part, which a replayed batch reads back, is never superseded.
        if kind == "part" and self._merge_parts and len(parts) >= MAX_PARTS:
            commits.append(self._merge(commits, full, parts))
        return self._read([self._publish(commits, rows, kind, label, partition_by)])

    def _merge(
        self, commits: list[_Commit], full: list[_Commit], parts: list[_Commit]
    ) -> _Commit:
        """Compact parts, skipping older merges that span more commits than follow them, for O(log n) rewrites per row."""
        while (
            len(parts) > 2
            and parts[0].number - parts[0].first > parts[-1].number - parts[0].number
        ):
            parts = parts[1:]
        return self._publish(commits, self._read(parts), "merged", _span(parts))

    def _publish(
        self,
        prior_commits: list[_Commit],
        rows: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> _Commit:
        attempt_id = uuid.uuid4().hex
        number = prior_commits[-1].number + 1 if prior_commits else 1
        label = label or attempt_id
        commit = _Commit(f"{number:010d}.{kind}.{label}", number, kind, label)
        if not _COMMIT_NAME_PATTERN.fullmatch(commit.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        output_df = self._arranged(rows.select(*self.schema.names).to(self.schema))
        output_df.write.partitionBy(*partition_by).parquet(
            self._folder / f"_unpublished-{attempt_id}"
        )
        if self._writes()[-1:] != prior_commits[-1:]:
            raise ConcurrentWriteError(self.location)
        self._folder.rename(f"_unpublished-{attempt_id}", commit.name)
        full, parts = _get_active_commits(prior_commits)
        self._own.update(
            dict.fromkeys(
                {commit} | self._own.keys() & {*full, *parts}, time.monotonic()
            )
        )
        return commit

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _expire(self, commits: list[_Commit]) -> None:
        full, parts = _get_active_commits(commits)
        for commit in self._own.keys() - {*full, *parts}:
            if time.monotonic() - self._own[commit] >= RETENTION_SECONDS:
                self._folder.remove(commit.name)
                del self._own[commit]


class KeyedTable(Table):
    """A table with upsert semantics: new rows replace all earlier rows with the same key. Keys must not be null.

    Upserts are merge-on-read: only the changed rows are written, and they are merged with the base at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, location, schema)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._overlaid(*_get_active_commits(self._writes()), _identity)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, and possibly others. ``keys`` holds a subset of the key columns.

        Each scan is prefiltered before the upserts are merged with the base, so only the matching rows are shuffled.
        """
        full, parts = _get_active_commits(self._writes())
        return self._overlaid(
            full,
            parts,
            _identity if is_small(self._read(full + parts)) else build_key_filter(keys),
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``rows`` by key, unless ``label`` is already committed. Return the stored rows, as ``append`` does."""
        return self.append(rows, label)

    def _merge(
        self, commits: list[_Commit], full: list[_Commit], parts: list[_Commit]
    ) -> _Commit:
        if estimate_size_bytes(self._read(parts)) < REWRITE_SHARE * estimate_size_bytes(
            self._read(full)
        ):
            return self._publish(
                commits, self._newest(parts, _identity), "merged", _span(parts)
            )
        return self._publish(
            commits, self._overlaid(full, parts, _identity), "full", None
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Sort each partition by key, so that selective lookups can skip most row groups and pages."""
        return rows.sortWithinPartitions(*self.key)

    def _overlaid(
        self,
        full: list[_Commit],
        parts: list[_Commit],
        key_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        base = key_filter(self._read(full))
        if not parts:
            return base
        return self._newest(parts, key_filter).unionByName(
            base.join(key_filter(self._read(parts)), self.key, "left_anti")
        )

    def _newest(
        self, parts: Sequence[_Commit], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return each key's rows from the latest commit in ``parts`` that contains the key."""
        if len(parts) == 1:
            return key_filter(self._read(parts))
        commit_folder = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_folder"))
        )
        rows = key_filter(self._read(parts).withColumn("_folder", commit_folder))
        return (
            rows.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(*self.schema.names)
        )


def store(rows: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``rows`` and return the stored rows."""
    return Table(rows.sparkSession, location, rows.schema).replace(rows)


def _get_active_commits(
    commits: Sequence[_Commit],
) -> tuple[list[_Commit], list[_Commit]]:
    """Return the latest full commit, if any, and the later commits not superseded by compaction."""
    parts: list[_Commit] = []
    for commit in reversed(commits):
        if commit.kind == "full":
            return [commit], parts[::-1]
        if not parts or commit.number < parts[-1].first:
            parts.append(commit)
    return [], parts[::-1]


def _span(parts: Sequence[_Commit]) -> str:
    return f"{parts[0].first}-to-{parts[-1].number}"


def _identity(rows: DataFrame) -> DataFrame:
    return rows
