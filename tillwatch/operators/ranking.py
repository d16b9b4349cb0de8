"""Top-N rows per key, with the limit applied before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in the column ``rank`` if given.

    For ``n`` up to 1000, Spark plans this as a window group limit: each input task emits at most ``n`` rows per key,
    so no single task receives all of a hot key's rows.
    """
    rank_col = rank or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col(rank_col) <= n)
    return top_rows if rank else top_rows.drop(rank_col)
