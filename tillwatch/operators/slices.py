"""Skew handling for ordered, per-key operations.

A window partitioned by card puts every row of a hot card in a single task. ``Slices`` detects hot keys by sampling
and range-partitions each one's rows into consecutive slices of similar size. Windows are then partitioned by key
*and* slice, and each slice receives the context it needs from earlier slices: a few overlap rows, or the running
totals. Results are exact for any slice boundaries; the sample only affects how evenly the load is balanced.

Other keys form a single slice, and when no key is hot the query plan is that of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    lead,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.operators.joins import is_small, estimate_size_bytes
from tillwatch.operators.ranking import top_n_per_key

SLICE = "_slice"
_IS_OVERLAP = "_lead_in"

# A key is hot when it is larger than an average shuffle partition and has at least this many rows; below that, slicing
# costs more than it saves. The setting overrides both conditions with a fixed row count.
MIN_HOT_ROWS = 100_000
HOT_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
# A key just over the hot-key threshold is split into this many slices.
SLICES_PER_HOT_KEY = 4
# Beyond this count, slices grow in size instead of number, which limits the boundaries embedded in the query plan.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 100
# A single task can easily process an input below this size, so sampling is skipped.
MIN_SAMPLED_BYTES = 3 * 2**20
# Target number of rows for each task to sort in a bounded plan, regardless of input size.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Slices:
    """A partitioning plan that splits each hot key's rows into ordered slices.

    ``order`` sorts the rows of a key, ascending with nulls first. Its last column must be a unique tiebreaker, so that
    even many rows with the same timestamp can be split. ``cuts`` evaluates to the sorted slice boundaries of a row's
    key, null if that key is not hot, and is ``None`` when no key is hot. ``tasks`` is the number of tasks for a
    ``lookup`` or a ``look_back``; ``None`` leaves that to Spark.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    most_cuts: int = 0
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        partition_fraction: float = 1,
        *,
        bounded: bool = False,
    ) -> Slices:
        """Detect the hot keys of ``df`` and compute their slice boundaries. With no ``keys``, all rows form one group.

        Where slicing is cheap, as for a ``lookup``, ``partition_fraction`` can lower the hot-key threshold to a
        fraction of an average partition.

        Spark's own partitions are limited in number and sized by compressed bytes, so their sorts grow with the input.
        A ``bounded`` plan adds tasks instead, and also splits every key that is too large for one task.
        """
        spark = df.sparkSession
        if (
            not spark.conf.get(HOT_ROWS_SETTING, None)
            and estimate_size_bytes(df.select(*keys, *order)) < MIN_SAMPLED_BYTES
        ):
            return cls(keys, order)
        sample, weight = _sample(
            df.select(*keys, *order), order[-1], _hot_key_threshold(spark, total_rows=0)
        )
        key_counts = sample.groupBy(*keys).agg((F.count("*") * weight).alias("rows"))
        total_rows, max_key_rows = key_counts.agg(F.sum("rows"), F.max("rows")).first()
        if not total_rows:
            return cls(keys, order)
        threshold = _hot_key_threshold(spark, int(total_rows * partition_fraction))
        num_tasks = None
        if bounded and total_rows > ROWS_PER_TASK:
            threshold = min(threshold, ROWS_PER_TASK)
            num_tasks = max(
                math.ceil(total_rows / ROWS_PER_TASK),
                spark.sparkContext.defaultParallelism,
            )
        if max_key_rows <= threshold:
            return cls(keys, order, tasks=num_tasks)
        rows_per_slice = max(
            threshold // SLICES_PER_HOT_KEY, total_rows // MAX_SLICES, 1
        )
        return cls(
            keys,
            order,
            *_compute_slice_boundaries(df, keys, order, rows_per_slice),
            num_tasks,
        )

    @property
    def any_hot(self) -> bool:
        """Whether any key is split into slices."""
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify one slice of one key."""
        return [*self.keys, SLICE]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @property
    def earlier_rows(self) -> WindowSpec:
        """The window frame covering the slice's rows before the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: the number of the key's boundaries at or before the row, found by binary search."""
        if not self.any_hot:
            return df.withColumn(SLICE, lit(0))
        strides = lit(
            [1 << bit for bit in reversed(range(self.most_cuts.bit_length()))]
        )

        def find_slice_index(boundaries: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                next_index = index + stride
                return when(
                    self._has_passed(try_element_at(boundaries, next_index)), next_index
                ).otherwise(index)

            return when(boundaries.isNull(), 0).otherwise(
                aggregate(strides, lit(0), advance)
            )

        # The one-element array binds the key's boundaries to a lambda variable, so they are looked up once per row.
        return df.withColumn(SLICE, F.transform(array(self.cuts), find_slice_index)[0])

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of hot keys."""
        return df.filter(self.cuts.isNotNull())

    def lookup(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join ``lookup_df`` on the keys and add ``SLICE``. Broadcast it if small; otherwise salt by slice."""
        if is_small(lookup_df):
            return self.assign(df.join(broadcast(lookup_df), list(self.keys), "left"))
        if not self.any_hot:
            return self.assign(
                self._spread(df).join(self._spread(lookup_df), list(self.keys), "left")
            )
        salted_lookup = lookup_df.withColumn(
            SLICE, explode(sequence(lit(0), self._last_slice()))
        )
        return self._spread(self.assign(df)).join(
            self._spread(salted_lookup), self.partition, "left"
        )

    def look_back(
        self,
        df: DataFrame,
        lookbacks: Sequence[tuple[Column, int]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform``, which adds columns over ``window``, with the same result as on unsliced data.

        Each ``(condition, count)`` in ``lookbacks`` declares that it reads the last ``count`` preceding rows that
        satisfy ``condition``. Those rows are copied to the start of each slice as overlap and removed afterwards.
        """
        sliced = self.assign(df)
        if not self.any_hot:
            return transform(self._spread(sliced)).drop(SLICE)
        overlap = reduce(
            DataFrame.union,
            (
                self._lead_in(sliced.filter(condition), count)
                for condition, count in lookbacks
            ),
        )
        padded = self._with_lead_in(
            sliced, overlap.distinct() if len(lookbacks) > 1 else overlap
        )
        return (
            transform(self._spread(padded))
            .filter(~col(_IS_OVERLAP))
            .drop(SLICE, _IS_OVERLAP)
        )

    def running(
        self, df: DataFrame, aggregates: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Replace each named column with its running sum, minimum or maximum per key, including the current row."""
        sliced = self.assign(df)
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_columns = {
            name: agg_func(name).over(running_window)
            for name, agg_func in aggregates.items()
        }
        if not self.any_hot:
            return sliced.withColumns(running_columns).drop(SLICE)
        earlier_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # One extra row per slice holds the earlier slices' totals. Its order columns are null, so it sorts first.
        prefix_totals = (
            self.hot_rows(sliced)
            .groupBy(*self.partition)
            .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
            .withColumns(
                {
                    name: agg_func(name).over(earlier_slices)
                    for name, agg_func in aggregates.items()
                }
            )
        )
        return (
            self._with_lead_in(sliced, prefix_totals)
            .withColumns(running_columns)
            .filter(~col(_IS_OVERLAP))
            .drop(SLICE, _IS_OVERLAP)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition whole slices into ``tasks`` partitions, so the next window or join needs no further shuffle."""
        columns = self.partition if self.any_hot else self.keys
        return df.repartition(self.tasks, *columns) if self.tasks and columns else df

    def _has_passed(self, cut: Column) -> Column:
        """Whether the row sorts at or after the boundary ``cut``.

        Struct comparison is slow, so it is only used for ties and nulls in the first order column.
        """
        boundary_value = cut[self.order[0]]
        row_value = col(self.order[0])
        return when(boundary_value != row_value, boundary_value < row_value).otherwise(
            cut <= struct(*self.order)
        )

    def _last_slice(self) -> Column:
        return coalesce(array_size(self.cuts), lit(0))

    def _lead_in(self, wanted: DataFrame, count: int) -> DataFrame:
        """Copy each slice's last ``count`` rows into later slices as overlap, until ``count`` newer rows exist."""
        tail_rows = top_n_per_key(
            self.hot_rows(wanted),
            self.partition,
            [desc(name) for name in self.order],
            count,
        )
        last_target_slice = lead(SLICE, count).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return (
            tail_rows.withColumn(
                "_until", coalesce(last_target_slice, self._last_slice())
            )
            .filter(col("_until") > col(SLICE))
            .withColumn(SLICE, explode(sequence(col(SLICE) + 1, "_until")))
            .select(*wanted.columns)
        )

    @staticmethod
    def _with_lead_in(sliced: DataFrame, overlap: DataFrame) -> DataFrame:
        original_rows = sliced.withColumn(_IS_OVERLAP, lit(False))
        return original_rows.unionByName(
            overlap.withColumn(_IS_OVERLAP, lit(True)), allowMissingColumns=True
        )


def hot_key_condition(df: DataFrame, key: str, id_column: str) -> Column | None:
    """Return a predicate matching hot keys, or ``None`` if there are none, without computing slice boundaries.

    A hot key is larger than an average partition, so there are fewer hot keys than partitions.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({key})"
    sample, weight = _sample(df, id_column, _hot_key_threshold(spark, total_rows=0))
    hot_keys = (
        sample.groupBy(expr(key_hash))
        .count()
        .filter(col("count") * weight > _hot_key_threshold(spark, df.count()))
    )
    hashes = [value for value, _ in hot_keys.collect()]
    return isin_numbers(key_hash, hashes) if hashes else None


def _hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    avg_partition_rows = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return int(
        spark.conf.get(HOT_ROWS_SETTING, None) or max(MIN_HOT_ROWS, avg_partition_rows)
    )


def _sample(df: DataFrame, id_column: str, group_size: int) -> tuple[DataFrame, int]:
    """Return a deterministic sample dense enough to estimate groups of ``group_size`` rows, and its sampling weight.

    Sampling uses only the hash of the row id, so Spark pushes the filter down to the scan, ahead of any parsing.
    """
    weight = max(1, group_size // SAMPLES_PER_SLICE)
    return df.filter(xxhash64(id_column) <= 2**64 // weight - 2**63 - 1), weight


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> tuple[Column | None, int]:
    """Pick evenly spaced sample rows as each hot key's boundaries, and embed them in the plan as one map literal."""
    sample, weight = _sample(df.select(*keys, *order), order[-1], rows_per_slice)
    key_hash = f"xxhash64({', '.join(['0', *keys])})"
    rank = row_number().over(Window.partitionBy("key_hash").orderBy("cut"))
    boundaries_per_key = (
        sample.select(expr(key_hash).alias("key_hash"), struct(*order).alias("cut"))
        .withColumn("closes_slice", rank % (rows_per_slice // weight) == 0)
        .filter("closes_slice")
        .groupBy("key_hash")
        .agg(F.count("*").alias("size"), sort_array(collect_list("cut")).alias("cuts"))
        .filter(col("size") >= SLICES_PER_HOT_KEY - 1)
    )
    # Map lookup is a linear scan, so the largest keys go first and a set membership check skips keys that are not hot.
    largest_first = sort_array(
        collect_list(struct("size", "key_hash", "cuts")), asc=False
    )
    hot_keys = boundaries_per_key.agg(largest_first.alias("keys"))
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        "timeZone": "UTC",
    }
    hot_keys_json, hashes, sizes = hot_keys.select(
        to_json("keys", json_options), "keys.key_hash", "keys.size"
    ).first()
    if not hashes:
        return None, 0
    literal = from_json(
        lit(hot_keys_json), hot_keys.schema["keys"].dataType, json_options
    )
    boundaries = map_from_arrays(literal["key_hash"], literal["cuts"])[expr(key_hash)]
    return when(isin_numbers(key_hash, hashes), boundaries), sizes[0]


def isin_numbers(expression: str, numbers: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate for a long list of numbers, avoiding the JVM call per value that ``isin`` makes."""
    return expr(f"{expression} IN ({', '.join(map(str, numbers))})")
