"""Distance, elapsed time and speed between two transactions on a card.

A position is a ``struct<lat, lon>`` in degrees, or null if the coordinates are unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    cos,
    degrees,
    greatest,
    least,
    lit,
    radians,
    sin,
    struct,
    when,
)

from tillwatch.functions.clock import HOUR, seconds_between

# One degree of a great circle: 60 nautical miles * 1.1515 statute miles each * 1.609344 km per mile.
KM_PER_DEGREE = 111.18957696
# Sentinel speed for a zero or null time gap. It never triggers the speed rule.
NO_SPEED = -1.0


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance using the spherical law of cosines. Equal positions return exactly 0."""
    start_lat = radians(start["lat"])
    end_lat = radians(end["lat"])
    delta_lon = radians(start["lon"] - end["lon"])
    cosine = sin(start_lat) * sin(end_lat) + cos(start_lat) * cos(end_lat) * cos(
        delta_lon
    )
    angle = degrees(acos(greatest(lit(-1.0), least(lit(1.0), cosine))))
    # ``least`` and ``greatest`` skip nulls, so guard against null positions before using the clamped value.
    return when(start == end, 0.0).when(start != end, angle * KM_PER_DEGREE)


def gap_hours(start: Column | str, end: Column | str) -> Column:
    """Return the absolute difference between two timestamps in hours."""
    return F.abs(seconds_between(start, end)) / HOUR


def speed_kmh(distance: Column, hours: Column) -> Column:
    """Return the speed in km/h: ``NO_SPEED`` if there is no time gap, otherwise null if ``distance`` is null."""
    return when(hours > 0, distance / hours).otherwise(NO_SPEED)


def unit_vector(position: Column) -> Column:
    """Convert a position to a ``struct<x, y, z>`` unit vector, avoiding edge cases at the poles and antimeridian."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    return struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )
