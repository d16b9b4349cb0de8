"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

# Size on disk. A table can be about ten times larger once decompressed and loaded into a hash table.
MAX_BROADCAST_BYTES = 16 * 2**20
# Key hashes take 8 bytes each.
MAX_BROADCAST_KEYS = 1_000_000
# Key sets up to this size are also pushed down as an IN filter, so the scan can skip row groups and pages.
MAX_PUSHED_KEYS = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, using a broadcast if the lookup is small and a skew-aware shuffle otherwise.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table aggregated by the join key is
    already partitioned by it, so a plain join would reuse that partitioning and leave the hot key in one task.
    Rebalancing the lookup table makes the join splittable again.
    """
    return df.join(
        broadcast(lookup_df) if is_small(lookup_df) else lookup_df.hint("rebalance"),
        key,
        how,
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` by ``keys`` before any shuffle. All matching rows are kept, but false positives are possible.

    This prevents a small micro-batch from shuffling a large table. If ``df`` is small or there are too many keys to
    broadcast, it is returned unchanged and filtering is left to the caller's join.
    """
    return df if is_small(df) else build_key_filter(keys)(df)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build the filter that ``prefilter_by_keys`` applies to large tables, for reuse across scans."""
    key_count = keys.count()
    if key_count > MAX_BROADCAST_KEYS:
        return lambda df: df
    key_col, sql_type = keys.dtypes[0]
    pushdown_filter = lit(True)
    if key_count <= MAX_PUSHED_KEYS and sql_type in ("string", "bigint", "int"):
        pushdown_filter = col(key_col).isin(
            {key for (key,) in keys.select(key_col).dropna().collect()}
        )
    key_hashes = broadcast(keys.select(xxhash64(*keys.columns).alias("_wanted")))
    return lambda df: df.filter(pushdown_filter).join(
        key_hashes, xxhash64(*keys.columns) == col("_wanted"), "left_semi"
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from its source files, without running a job.

    This tends to overestimate, because Spark ignores filters and aggregations and multiplies the sizes of join inputs.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
