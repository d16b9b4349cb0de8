"""As-of join: match each fact to the version of its key that was valid at the fact's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, last, lit, struct, xxhash64

from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.slices import Slices


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    fact_time: str,
    fact_id: str,
    since: str,
    prefer: Sequence[Column],
) -> DataFrame:
    """Add a ``version`` struct holding the key's latest ``versions`` row with ``since`` at or before ``fact_time``.

    A null ``since`` is treated as oldest, and ties on ``since`` go to the first row in ``prefer`` order.
    Facts and versions are unioned into one timeline per key, so the cost is a sort rather than a per-key cross join.
    """
    version_columns = [name for name in versions.columns if name != key]
    changes = top_n_per_key(
        versions.filter(col(key).isNotNull()), [key, since], prefer, 1
    ).select(
        key,
        col(since).alias(fact_time),
        lit(False).alias("_is_fact"),
        xxhash64(key, since).alias(fact_id),
        struct(*version_columns).alias("version"),
    )
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    slices = Slices.plan(
        timeline, [key], [fact_time, "_is_fact", fact_id], bounded=True
    )
    active_version = last("version", ignorenulls=True).over(slices.earlier_rows)
    forward_filled = slices.look_back(
        timeline,
        [(~col("_is_fact"), 1)],
        lambda df: df.withColumn("version", active_version),
    )
    return forward_filled.filter("_is_fact").drop("_is_fact")
