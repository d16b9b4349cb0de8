"""Spatial distance queries that avoid all-pairs comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    explode,
    floor,
    sequence,
    sqrt,
    struct,
    transform,
)

from tillwatch.functions.travel import KM_PER_DEGREE, distance_km, unit_vector

_AXES = ("x", "y", "z")
# Rounding tolerance, in sphere radii. It only widens the candidate search; distances are always checked exactly.
_DISTANCE_TOLERANCE = 1e-7


def find_pairs_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return row pairs whose ``position`` values are within ``radius_km``, as the structs ``here`` and ``there``.

    Includes both orderings of each pair, as well as self-pairs. The join key is a cell in a 3D grid around the unit
    sphere, so latitude and the antimeridian need no special handling. Merge rows with duplicate positions beforehand.
    """
    cell_size = math.radians(radius_km / KM_PER_DEGREE) + _DISTANCE_TOLERANCE
    vector = unit_vector(col("position"))
    site_cells = sites.select(
        struct("*").alias("site"),
        *(floor(vector[axis] / cell_size).alias(axis) for axis in _AXES),
    )
    # A small input can have many neighbours, so set the partition count explicitly instead of relying on size in bytes.
    search_cells = site_cells.withColumnRenamed("site", "here").repartition(
        sites.sparkSession.sparkContext.defaultParallelism
    )
    for axis in _AXES:
        search_cells = search_cells.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    candidates = search_cells.join(
        site_cells.withColumnRenamed("site", "there"), list(_AXES)
    )
    return candidates.filter(
        distance_km(col("here.position"), col("there.position")) <= radius_km
    ).drop(*_AXES)


def with_diameter(df: DataFrame, positions_col: str, output_col: str) -> DataFrame:
    """Add the maximum pairwise distance in km within the non-empty array ``positions_col`` as ``output_col``.

    Two linear scans find an approximate farthest pair. Any pair that is farther apart has an endpoint outside that
    pair's bounding sphere, so only those few endpoints are compared with the other positions.
    """
    points = transform(
        array_distinct(positions_col),
        lambda position: unit_vector(position).withField("position", position),
    )
    first, second = col("_first"), col("_second")
    centre = struct(*(((first[axis] + second[axis]) / 2).alias(axis) for axis in _AXES))
    candidate_endpoints = F.filter(
        "_points",
        lambda point: _chord_length(point, centre)
        >= _chord_length(first, second) / 2 - _DISTANCE_TOLERANCE,
    )

    def max_distance_from(endpoint: Column) -> Column:
        return array_max(
            transform(
                positions_col, lambda other: distance_km(endpoint["position"], other)
            )
        )

    return (
        df.withColumn("_points", points)
        .withColumn("_first", _farthest_point(col("_points")[0]))
        .withColumn("_second", _farthest_point(first))
        .withColumn(
            output_col, array_max(transform(candidate_endpoints, max_distance_from))
        )
        .drop("_points", "_first", "_second")
    )


def _chord_length(start: Column, end: Column) -> Column:
    return sqrt(sum(F.pow(start[axis] - end[axis], 2) for axis in _AXES))


def _farthest_point(origin: Column) -> Column:
    points_with_distance = transform(
        "_points",
        lambda point: struct(_chord_length(origin, point), point.alias("point")),
    )
    return array_max(points_with_distance)["point"]
