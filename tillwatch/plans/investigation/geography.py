"""Geospatial fraud analysis: simultaneous card use, distance from home, and high-risk neighbourhoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tillwatch.functions.rules import is_fraud, is_genuine, is_judged, all_not_null
from tillwatch.functions.travel import distance_km
from tillwatch.operators.graph import connected_components
from tillwatch.operators.proximity import find_pairs_within_radius, with_diameter
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import located
from tillwatch.workspace import materialize

NEIGHBOURHOOD_KM = 50.0
ADJACENCY_KM = 25.0


def find_simultaneous_uses(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Find the seconds in which a card was used at several geocoded postcodes, and their maximum distance apart."""
    txn_second = timestamp_seconds(unix_seconds("transaction_dt")).alias(
        "transaction_dt"
    )
    postcode_counts = (
        ledger.filter(all_not_null("card_id", "transaction_dt"))
        .groupBy("card_id", txn_second, "postcode")
        .agg(count("*").alias("txns"), count_if(is_genuine()).alias("genuine_txns"))
    )
    simultaneous_uses = (
        located(postcode_counts, places)
        .groupBy("card_id", "transaction_dt")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("genuine_txns").alias("genuine_txns"),
            # One element per distinct postcode, so the list is bounded by the size of the gazetteer.
            collect_list(struct("postcode", "position")).alias("sites"),
        )
        .filter(size("sites") >= 2)
        .withColumn("postcodes", sort_array("sites.postcode"))
    )
    return with_diameter(simultaneous_uses, "sites.position", "max_km").drop("sites")


def compute_home_distances(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Return each card's most frequent genuine postcode, and the distances from it of genuine and fraudulent use."""
    visits = (
        ledger.filter(all_not_null("card_id") & is_judged())
        .groupBy("card_id", "postcode")
        .agg(
            count_if(is_genuine()).alias("genuine"), count_if(is_fraud()).alias("fraud")
        )
    )
    geocoded = located(visits, places)
    homes = top_n_per_key(
        geocoded.filter(col("genuine") > 0),
        ["card_id"],
        [desc("genuine"), "postcode"],
        1,
    ).select(
        "card_id", col("postcode").alias("home_postcode"), col("position").alias("home")
    )

    def weighted_mean_km(weight_column: str) -> Column:
        return try_divide(F.sum(col("km") * col(weight_column)), F.sum(weight_column))

    return (
        geocoded.join(homes, "card_id")
        .withColumn("km", distance_km(col("home"), col("position")))
        .groupBy("card_id", "home_postcode")
        .agg(
            F.sum("genuine").alias("genuine_txns"),
            weighted_mean_km("genuine").alias("genuine_mean_km"),
            F.max(when(col("genuine") > 0, col("km"))).alias("genuine_max_km"),
            F.sum("fraud").alias("fraud_txns"),
            weighted_mean_km("fraud").alias("fraud_mean_km"),
        )
    )


def compute_neighbourhood_rates(
    ledger: DataFrame, places: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """For each geocoded postcode in use, compute the fraud rate over all such postcodes within ``radius_km``."""
    postcodes = _outcomes_by_postcode(ledger, places)
    locations = postcodes.groupBy("position").agg(
        count("*").alias("neighbours"),
        F.sum("txns").alias("txns"),
        F.sum("fraud_txns").alias("fraud_txns"),
    )
    count_columns = locations.columns[1:]
    neighbourhood_totals = (
        find_pairs_within_radius(locations, radius_km)
        .groupBy(col("here.position").alias("position"))
        .agg(*(F.sum(col("there")[name]).alias(name) for name in count_columns))
    )
    fraud_rate = (col("fraud_txns") / col("txns")).alias("fraud_rate")
    return (
        postcodes.select("postcode", "position")
        .join(neighbourhood_totals, "position")
        .select("postcode", *count_columns, fraud_rate)
    )


def find_risk_zones(
    ledger: DataFrame, places: DataFrame, adjacency_km: float = ADJACENCY_KM
) -> DataFrame:
    """Cluster postcodes with an above-average fraud rate into zones, linking those at most ``adjacency_km`` apart."""
    postcodes = _outcomes_by_postcode(ledger, places)
    total_txns, total_frauds = postcodes.agg(F.sum("txns"), F.sum("fraud_txns")).first()
    fraud_count, txn_count = (
        col(name).cast("decimal(19,0)") for name in ("fraud_txns", "txns")
    )
    high_risk = postcodes.filter(
        fraud_count * (total_txns or 0) > txn_count * (total_frauds or 0)
    )
    nodes = high_risk.groupBy("position").agg(F.min("postcode").alias("node"))
    edges = find_pairs_within_radius(nodes, adjacency_km).select(
        col("here.node").alias("a"), col("there.node").alias("b")
    )
    zone_members = (
        high_risk.join(nodes, "position")
        .join(connected_components(edges), "node", "left")
        .withColumn("zone_id", coalesce("component", "node"))
    )
    zone_totals = zone_members.groupBy("zone_id").agg(
        count("*").alias("zone_postcodes"),
        F.sum("txns").alias("zone_txns"),
        F.sum("fraud_txns").alias("zone_fraud_txns"),
    )
    return zone_members.join(zone_totals, "zone_id").select(
        "postcode", *zone_totals.columns
    )


def _outcomes_by_postcode(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate to one row per geocoded postcode, so that spatial joins do not grow with the ledger."""
    screened = ledger.filter(is_judged())
    counts = screened.groupBy("postcode").agg(
        count("*").alias("txns"), count_if(is_fraud()).alias("fraud_txns")
    )
    return materialize(located(counts, places), "postcodes")


def same_second_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used at different locations in the same second, which the speed rule cannot evaluate."""
    dataset = Dataset(spark, data_dir)
    return find_simultaneous_uses(dataset.ledger, dataset.places)


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of each card's genuine and fraudulent transactions from its home postcode."""
    dataset = Dataset(spark, data_dir)
    return compute_home_distances(dataset.ledger, dataset.places)


def fraud_near_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recorded fraud rate within 50 km of every postcode in use."""
    dataset = Dataset(spark, data_dir)
    return compute_neighbourhood_rates(dataset.ledger, dataset.places)


def fraud_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge neighbouring postcodes with above-average fraud rates into contiguous zones."""
    dataset = Dataset(spark, data_dir)
    return find_risk_zones(dataset.ledger, dataset.places)
