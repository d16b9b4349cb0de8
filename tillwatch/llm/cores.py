"""Find the dense core of a vector cluster: a subset whose members are all pairwise similar.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle of
each other. One exact cosine similarity per vector therefore verifies every edge in a core, regardless of its size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from tillwatch.llm.arrays import bind
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize

ROUNDING_MARGIN = 1e-9
# Coordinates are quantised to this step and summed as integers, so that centroids do not depend on row order.
CENTROID_QUANTIZATION_STEP = 2.0**-20


def find_dense_cores(clusters: DataFrame, min_cosine: float) -> DataFrame:
    """Return the nodes that are close to their component's centroid.

    Expects ``component``, ``node``, ``copies`` and ``embedding`` columns. Each node is returned with ``core``, the
    smallest node id in its core, and ``links``, the sum of ``copies`` over the core's other members.
    """
    normalized_df = clusters.select(
        "component", "node", "copies", _normalize(col("embedding")).alias("unit")
    )
    centroids = (
        normalized_df.select("component", posexplode("unit").alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.sum(floor(col("value") / CENTROID_QUANTIZATION_STEP)).alias("steps"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("axis", "steps")))["steps"].alias("centre"))
        .withColumn("centre", _normalize(col("centre")))
    )
    is_close = (
        _dot(col("unit"), col("centre"))
        >= math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN
    )
    near_centroid_df = lookup_join(
        normalized_df, materialize(centroids, "centres"), "component"
    ).filter(is_close)
    members = materialize(near_centroid_df.drop("unit", "centre"), "core-members")
    totals = members.groupBy("component").agg(
        F.min("node").alias("core"), F.sum("copies").alias("total")
    )
    link_count = (col("total") - col("copies")).alias("links")
    return materialize(
        lookup_join(members, totals, "component").select("node", "core", link_count),
        "cores",
    )


def _dot(a: Column, b: Column) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, product: acc + product
    )


def _normalize(vector: Column) -> Column:
    """Scale a vector to unit L2 norm. Divide by its maximum absolute value first to avoid overflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return bind(
            divisor,
            lambda denominator: transform(
                values, lambda value: try_divide(value, denominator)
            ),
        )

    values = vector.cast("array<double>")
    scaled = divide(values, greatest(array_max(values), -array_min(values)))
    return bind(scaled, lambda vec: divide(vec, sqrt(_dot(vec, vec))))
