"""Build profiles from the ledger and member tables, and refresh and audit stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from tillwatch.functions import moments
from tillwatch.functions.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    holds,
    is_genuine,
    all_not_null,
)
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.screening import screen_in_order
from tillwatch.plans.profiles.limits import get_latest_genuine
from tillwatch.plans.profiles.members import get_holders_with_scores
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.profiles import (
    profile_table,
    with_updated_field,
    with_null_lineage,
    write_profile_files,
)
from tillwatch.sources.tables import KeyedTable
from tillwatch.workspace import materialize, generate_unique_path


def derive_profiles(ledger: DataFrame, holders: DataFrame) -> DataFrame:
    """Build a profile for each card with genuine history. A missing score defaults to 0, which blocks the card."""
    history = (
        get_latest_genuine(ledger)
        .groupBy("card_id")
        .agg(
            collect_list("amount").alias("amounts"),
            min_by("postcode", "recency").alias("last_postcode"),
            F.max("transaction_dt").alias("last_ts"),
        )
    )
    scored = moments.with_moments(history, "amounts").join(
        holders.select("card_id", "score"), "card_id", "left"
    )
    return scored.select(
        "card_id",
        moments.upper_control_limit().alias("ucl"),
        coalesce("score", lit(0.0)).alias("score"),
        lit(False).alias("bad_profile"),
        "last_postcode",
        "last_ts",
    )


def export_profiles(ledger: DataFrame, holders: DataFrame, path: str) -> DataFrame:
    """Derive the profiles, write them to the new directory ``path`` as loadable CSV files, and return them."""
    profiles = materialize(derive_profiles(ledger, holders), "profiles")
    write_profile_files(profiles, path)
    return profiles


def merge_new_limits(
    profiles: KeyedTable, verdicts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Recompute and upsert the limit of each card with a genuine verdict, and return the updated profiles.

    ``ledger`` is the history preceding these verdicts. On timestamp ties, a verdict ranks as newer than history.
    """
    columns = ("card_id", "amount", "transaction_dt")
    live = verdicts.filter(is_genuine()).select(
        *columns, lit(True).alias("is_live"), col("msg_id").alias("id")
    )
    history = ledger.filter(is_genuine() & all_not_null(*columns)).select(
        *columns, lit(False), "txn_id"
    )
    live = materialize(live, "genuine")
    active_cards = live.select("card_id").distinct()
    newest_first = [desc("transaction_dt"), desc("is_live"), desc("id")]
    recent = (
        top_n_per_key(
            live.union(history), ["card_id"], newest_first, moments.RECENT_AMOUNT_COUNT
        )
        .groupBy("card_id")
        .agg(collect_list("amount").alias("amounts"))
        .join(active_cards, "card_id")
    )
    limits = moments.with_moments(recent, "amounts").select(
        "card_id", moments.upper_control_limit().alias("ucl")
    )
    return profiles.upsert(
        with_updated_field(profiles.read(), limits, "ucl").join(active_cards, "card_id")
    )


def merge_new_scores(
    profiles: KeyedTable,
    holders: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Upsert cardholder scores into the profiles and report the effect on the score rule for each card."""
    compared = with_updated_field(
        profiles.read().withColumn("old_score", col("score")), holders, "score"
    )
    profiles.upsert(compared.filter(~col("score").eqNullSafe(col("old_score"))))
    was_low, is_low = (
        holds(col(name) < thresholds.min_score) for name in ("old_score", "score")
    )
    effect = (
        when(is_low == was_low, "none").when(is_low, "blocked").otherwise("released")
    )
    return compared.select("card_id", "old_score", "score", effect.alias("effect"))


def audit(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt profiles, reporting the first failed check for each card."""
    aliases = {"ucl": "ucl", "score": "score", "last_ts": "ts"}
    joined = stored.select(
        "card_id", struct(*aliases, "bad_profile").alias("stored")
    ).join(
        rebuilt.select("card_id", struct(*aliases).alias("rebuilt")), "card_id", "full"
    )
    finding = (
        when(col("stored").isNull(), "no_profile")
        .when(col("stored.bad_profile"), "bad_profile")
        .when(col("rebuilt").isNull(), "no_history")
        .when(col("stored.last_ts") >= col("rebuilt.last_ts"), "current")
        .otherwise("stale")
    )
    sides = ("stored", "rebuilt")
    paired_cols = (
        col(side)[field].alias(f"{side}_{alias}")
        for field, alias in aliases.items()
        for side in sides
    )
    return joined.select("card_id", finding.alias("finding"), *paired_cols)


def _create_profile_table(data: Dataset) -> KeyedTable:
    table = profile_table(data.spark, generate_unique_path(data.spark, "profiles"))
    table.create_if_missing(with_null_lineage(data.profiles))
    return table


def _load_holders(data: Dataset) -> DataFrame:
    return get_holders_with_scores(
        data.table("card_members"), data.table("member_scores")
    )


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's limit, score and last genuine postcode and timestamp, and export them as profile files."""
    data = Dataset(spark, data_dir)
    return export_profiles(
        data.ledger, _load_holders(data), generate_unique_path(spark, "profile-files")
    ).drop("bad_profile")


def refresh_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the feed, recompute the limits of its active cards, and return all stored profiles."""
    data = Dataset(spark, data_dir)
    profiles = _create_profile_table(data)
    updated = merge_new_limits(
        profiles,
        screen_in_order(data.messages, profiles.read(), data.places),
        data.ledger,
    )
    joined = profiles.read().join(
        updated.select("card_id", lit(True).alias("refreshed")), "card_id", "left"
    )
    return joined.select(
        "card_id", "ucl", "score", holds(col("refreshed")).alias("refreshed")
    )


def refresh_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest credit scores into the stored profiles, showing which cards are blocked or released."""
    data = Dataset(spark, data_dir)
    return merge_new_scores(_create_profile_table(data), _load_holders(data))


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored profiles are missing, malformed or stale compared with profiles rebuilt from the ledger."""
    data = Dataset(spark, data_dir)
    return audit(data.profiles, derive_profiles(data.ledger, _load_holders(data)))
