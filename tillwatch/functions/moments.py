"""Control limits for integer values: the mean plus a multiple of the population standard deviation.

Ties with the limit are common: after nine equal amounts and a larger one, the three-sigma limit equals the larger
amount exactly. ``stddev_pop`` can round to either side of such a tie, depending on row order. These functions instead
use three columns: the count ``n``, the sum ``total``, and ``root_scatter``, the square root of the integer scatter
``n * sum(x * x) - total * total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    size,
    sqrt,
    transform,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

# A card's limit is SIGMAS standard deviations above the mean of its last RECENT_AMOUNT_COUNT genuine amounts.
SIGMAS = 3
RECENT_AMOUNT_COUNT = 10

# Doubles represent every integer below this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53
WIDE_DECIMAL_TYPE = "decimal(38,0)"


def with_moments(df: DataFrame, values_col: str, count: int | None = None) -> DataFrame:
    """Add ``n``, ``total`` and ``root_scatter`` for the short array in ``values_col``, zero-padded to ``count``."""
    n = col("n")
    total = col("total")
    sum_squares = col("_squares")
    moment_exprs = {
        "n": size(values_col) if count is None else lit(count),
        "total": aggregate(values_col, lit(0.0), lambda acc, value: acc + value),
        "_squares": aggregate(
            values_col, lit(0.0), lambda acc, value: acc + value.cast("double") * value
        ),
    }
    # Decimal arithmetic is slow, so use it only when doubles would lose precision and the result fits in 38 digits.
    exact_scatter = when(
        n * sum_squares >= _MAX_EXACT_DOUBLE_INT,
        _exact_scatter(values_col).cast("double"),
    )
    scatter = coalesce(exact_scatter, F.abs(n * sum_squares - total * total))
    return (
        df.withColumns(moment_exprs)
        .withColumn("root_scatter", sqrt(scatter))
        .drop("_squares")
    )


def scatter_from_sums(total: Column, sum_squares: Column) -> Column:
    """Compute the scatter of ``n`` values from their decimal sum and sum of squares, or null on overflow."""
    return try_subtract(try_multiply(sum_squares, "n"), try_multiply(total, total))


def mean() -> Column:
    """Return the mean, or null if there are no values."""
    return try_divide("total", "n")


def population_stddev() -> Column:
    """Return the population standard deviation, which is exactly 0 when all values are equal."""
    return try_divide("root_scatter", "n")


def upper_control_limit(sigmas: float = SIGMAS) -> Column:
    """Return the upper control limit. Dividing last keeps the result exact whenever it is an integer."""
    return try_divide(col("total") + col("root_scatter") * sigmas, "n")


def _exact_scatter(values_col: str) -> Column:
    """Compute the decimal scatter. Subtracting the first value preserves it and avoids overflow for equal values."""
    offsets = transform(
        values_col, lambda value: value.cast(WIDE_DECIMAL_TYPE) - get(values_col, 0)
    )
    zero = lit(0).cast(WIDE_DECIMAL_TYPE)
    total = aggregate(offsets, zero, lambda acc, offset: acc + offset)
    sum_squares = aggregate(
        offsets, zero, lambda acc, offset: try_add(acc, try_multiply(offset, offset))
    )
    return scatter_from_sums(total, sum_squares)
