"""Running totals in a seeded random order, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed and the given columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)


def with_prefix_sum(df: DataFrame, key: str, amount: Column) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``amount`` per non-null ``key``, ordered by ``draw``.

    A key's n rows are split into sqrt(n) range buckets by ``draw``. One window runs over the bucket totals and one
    within each bucket, so each window partition holds only about sqrt(n) rows. ``df`` is read three times.
    """
    bucket_counts = materialize(
        df.groupBy(key).agg(ceil(sqrt(count("*"))).alias("lots")), "lot-counts"
    )
    bucketed = lookup_join(df, bucket_counts, key).withColumn(
        "lot", floor(col("draw") * col("lots"))
    )
    bucket_totals = bucketed.groupBy(key, "lot").agg(F.sum(amount).alias("total"))
    bucket_offsets = bucket_totals.select(
        key,
        "lot",
        _exclusive_prefix_sum(col("total"), [key], ["lot"]).alias("lot_start"),
    )
    offset_in_bucket = _exclusive_prefix_sum(amount, [key, "lot"], ["draw", amount])
    return lookup_join(
        bucketed, materialize(bucket_offsets, "lots"), [key, "lot"]
    ).select(*df.columns, (col("lot_start") + offset_in_bucket).alias("before"))


def _exclusive_prefix_sum(
    amount: Column, partition_cols: list[str], order_cols: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window) - amount
