"""Gazetteer of postcode locations, and lookup joins against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct

from tillwatch.functions.parsing import parse_double, parse_integer
from tillwatch.functions.rules import holds
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.lines import with_file_split
from tillwatch.sources.tables import Table, store

FILE_SCHEMA = (
    "postcode string, latitude string, longitude string, town string, area string"
)
PLACE_SCHEMA = (
    "postcode int, lat double, lon double, located boolean, town string, area string"
)
UNKNOWN_AREA = "unknown"


def place_table(spark: SparkSession, location: str) -> Table:
    """Return the place table, which has one row per postcode."""
    return Table(spark, location, PLACE_SCHEMA)


def load_gazetteer_file(
    spark: SparkSession, path: str, places_location: str, quarantine_location: str
) -> DataFrame:
    """Overwrite the place table from a headerless CSV file, quarantining rows without a parseable postcode."""
    # Override the null marker to distinguish a quoted "" from a missing field.
    raw_df = with_file_split(
        spark.read.csv(path, schema=FILE_SCHEMA, escape='"', nullValue="\0")
    )
    store(raw_df.filter(_parse_postcode().isNull()).drop("_split"), quarantine_location)
    indexed_df = raw_df.withColumn(
        "line_id", struct("_split", monotonically_increasing_id())
    )
    return place_table(spark, places_location).replace(parse_places(indexed_df))


def parse_places(df: DataFrame) -> DataFrame:
    """Parse places and deduplicate by postcode, keeping the lowest ``line_id`` even if its coordinates are invalid."""
    fields = {
        "lat": parse_double(col("latitude")),
        "lon": parse_double(col("longitude")),
        "town": col("town"),
        "area": col("area"),
    }
    deduplicated = (
        df.withColumns({"postcode": _parse_postcode(), **fields})
        .filter(col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(*(min_by(name, "line_id").alias(name) for name in fields))
    )
    in_range = holds(col("lat").between(-90, 90) & col("lon").between(-180, 180))
    return deduplicated.select(
        "postcode", "lat", "lon", in_range.alias("located"), "town", "area"
    )


def get_postcode_positions(places: DataFrame) -> DataFrame:
    """Return each postcode that has valid coordinates, with its ``position``."""
    return places.filter("located").select(
        "postcode", struct("lat", "lon").alias("position")
    )


def with_position(
    df: DataFrame,
    places: DataFrame,
    postcode_col: str = "postcode",
    output_col: str = "position",
) -> DataFrame:
    """Add the position of ``postcode_col`` as ``output_col``, or null if the postcode has no valid coordinates."""
    return lookup_join(
        df, get_postcode_positions(places).toDF(postcode_col, output_col), postcode_col
    )


def located(df: DataFrame, places: DataFrame) -> DataFrame:
    """Keep the rows whose postcode has valid coordinates, and add its ``position``."""
    return lookup_join(df, get_postcode_positions(places), "postcode", "inner")


def with_area(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add each postcode's ``area``, whether or not its coordinates are valid, defaulting to ``UNKNOWN_AREA``."""
    return lookup_join(df, places.select("postcode", "area"), "postcode").fillna(
        {"area": UNKNOWN_AREA}
    )


def _parse_postcode() -> Column:
    return parse_integer(col("postcode"), "int")
