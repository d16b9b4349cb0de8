"""Load profile files to maintain each card's current profile, recent versions and change log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lit, struct

from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    holds,
    all_not_null,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.slices import Slices
from tillwatch.sources import profiles as files
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.profile_store import ProfileStore, filter_newer_than_profile
from tillwatch.sources.profiles import PROFILE_FIELDS, LOAD_ORDER, with_null_lineage
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.workspace import materialize, generate_unique_path

# Columns that determine verdicts regardless of travel. A version counts as a change only if one of them differs.
TRACKED_COLUMNS = ("ucl", "score", "bad_profile")
CHANGE_SCHEMA = (
    "card_id string, change_no int, ucl double, score double, bad_profile boolean, "
    "valid_from timestamp, valid_to timestamp, source_file string, line_id bigint"
)


def parse_or_quarantine_lines(lines: DataFrame, quarantine_location: str) -> DataFrame:
    """Parse profile file lines into typed rows, appending rejected lines to the quarantine table with the reason."""
    validated_lines = files.validate_profile_lines(lines)
    rejected_lines = files.get_rejected_lines(validated_lines)
    Table(lines.sparkSession, quarantine_location, rejected_lines.schema).append(
        rejected_lines
    )
    return files.get_accepted_profiles(validated_lines)


def load_profile_files(
    spark: SparkSession,
    path: str,
    location: str,
    quarantine_location: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert the CSV files at ``path`` into the profile table, which is created if missing, and return the table."""
    store = ProfileStore(spark, location)
    lines = files.read_profile_lines(spark, path, loaded_at or datetime.now(UTC))
    store.upsert(parse_or_quarantine_lines(lines, quarantine_location))
    return store.current.read()


def change_log_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the SCD Type 2 table that tracks each card's limit and score over time."""
    return KeyedTable(spark, location, CHANGE_SCHEMA, ["card_id", "change_no"])


def extend_change_log(change_log: KeyedTable, versions: DataFrame) -> None:
    """Add versions that change a card's ``TRACKED_COLUMNS`` to the change log, closing the rows they supersede.

    Only open rows are read, and only new and newly closed rows are written. The operation is idempotent.
    """
    open_rows = (
        change_log.read()
        .filter(col("valid_to").isNull())
        .withColumnRenamed("valid_from", "loaded_at")
    )
    new_versions = filter_newer_than_profile(
        versions.select("card_id", *LOAD_ORDER, *TRACKED_COLUMNS), open_rows
    )
    affected_rows = open_rows.drop("valid_to").join(
        new_versions.select("card_id").distinct(), "card_id", "left_semi"
    )
    # Each change contributes 1 and an open row keeps its change_no, so a running sum continues the sequence.
    timeline = materialize(
        affected_rows.unionByName(new_versions.withColumn("change_no", lit(1))),
        "versions",
    )
    slices = Slices.plan(timeline, ["card_id"], LOAD_ORDER)
    is_unchanged = struct(*TRACKED_COLUMNS).eqNullSafe(
        lag(struct(*TRACKED_COLUMNS)).over(slices.window)
    )
    flagged_versions = slices.look_back(
        timeline, [(lit(True), 1)], lambda df: df.withColumn("same", is_unchanged)
    )
    changes = slices.running(
        flagged_versions.filter(~col("same")), {"change_no": F.sum}
    )
    change_log.upsert(_with_validity_interval(changes))


def _with_validity_interval(changes: DataFrame) -> DataFrame:
    end_times = changes.select(
        "card_id",
        (col("change_no") - 1).alias("change_no"),
        col("loaded_at").alias("valid_to"),
    )
    return changes.withColumnRenamed("loaded_at", "valid_from").join(
        end_times, ["card_id", "change_no"], "left"
    )


def summarise_load_effects(
    versions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count, per load time, the cards added, blocked, unblocked, invalidated, or with a new limit or older ``last_ts``."""
    profile_struct = struct(
        *PROFILE_FIELDS, holds(col("score") < thresholds.min_score).alias("low")
    )
    latest_per_load = top_n_per_key(
        versions, ["card_id", "loaded_at"], [desc("line_id")], 1
    ).withColumn("new", profile_struct)
    # Each card now has one row per load, so window partitions stay small however many duplicates the files contain.
    version_pairs = latest_per_load.withColumn(
        "old", lag("new").over(Window.partitionBy("card_id").orderBy("loaded_at"))
    )
    new, old = col("new"), col("old")
    effects = {
        "added": old.isNull(),
        "blocked": new["low"] & ~old["low"],
        "released": old["low"] & ~new["low"],
        "limit_raised": new["ucl"] > old["ucl"],
        "limit_lowered": new["ucl"] < old["ucl"],
        "limit_lost": new["ucl"].isNull() & old["ucl"].isNotNull(),
        "spoiled": new["bad_profile"] & ~old["bad_profile"],
        "set_back": new["last_ts"] < old["last_ts"],
    }
    counts = (count_if(condition).alias(name) for name, condition in effects.items())
    return (
        version_pairs.filter(all_not_null("loaded_at"))
        .groupBy("loaded_at")
        .agg(count("*").alias("cards"), *counts)
    )


def _all_versions(dataset: Dataset) -> DataFrame:
    return dataset.profiles.unionByName(
        _parse_landed_profiles(dataset), allowMissingColumns=True
    )


def _parse_landed_profiles(dataset: Dataset) -> DataFrame:
    return parse_or_quarantine_lines(
        dataset.table("profile_lines"),
        generate_unique_path(dataset.spark, "profile-quarantine"),
    )


def build_profile_store(dataset: Dataset) -> ProfileStore:
    """Create a profile store from the dataset's profiles and upsert all of its landed profile files."""
    store = ProfileStore(dataset.spark, generate_unique_path(dataset.spark, "profiles"))
    store.current.create_if_missing(with_null_lineage(dataset.profiles))
    store.upsert(_parse_landed_profiles(dataset))
    return store


def read_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed profile files into typed rows, quarantining invalid files and lines."""
    return _parse_landed_profiles(Dataset(spark, data_dir)).select(
        "line_id", "loaded_at", "card_id", *PROFILE_FIELDS
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed profile files into the profile table and return its contents."""
    return (
        build_profile_store(Dataset(spark, data_dir))
        .current.read()
        .select("card_id", *PROFILE_FIELDS, "line_id")
    )


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed profile files and return each card's five latest profile versions, with the latest numbered 1."""
    versions = build_profile_store(Dataset(spark, data_dir)).versions.read()
    return versions.select(
        "card_id", "version_no", "line_id", "loaded_at", *PROFILE_FIELDS
    )


def profile_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's limit and score history with validity intervals."""
    change_log = change_log_table(spark, generate_unique_path(spark, "profile-changes"))
    extend_change_log(change_log, _all_versions(Dataset(spark, data_dir)))
    return change_log.read().drop("source_file", "line_id")


def profile_load_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each profile load's impact on the cards, so that a faulty export can be caught before it is applied."""
    return summarise_load_effects(_all_versions(Dataset(spark, data_dir)))
