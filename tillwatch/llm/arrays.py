"""Helpers for building array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as its cumulative sum or maximum.

    Doubling the stride on each pass costs O(n log n). Appending to an array in ``aggregate`` would cost O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, index: when(
                index >= stride, combine(acc[index - stride], x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_level = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return bind(values, scan)
