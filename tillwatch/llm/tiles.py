"""Pairwise comparison within buckets, in tasks of bounded size.

An oversized bucket is split into blocks, and each pair of blocks forms a tile that can be processed independently. A
tile is compared as a matrix and emits a spanning forest of its matches, so it never outputs more rows than it receives,
however many pairs match.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.operators.graph import find_local_roots
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"
_TILE_KEYS = ("bucket", "low_block", "high_block")


class Tile(NamedTuple):
    """A batch of rows whose ``left`` range is compared with its ``right`` range. The ranges are equal or disjoint."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs in a left-by-right match matrix."""
        a, b = np.nonzero(np.triu(matches, 1) if self.left == self.right else matches)
        return a, b + self.right.start

    def roots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the root ``node`` of each row's connected component, treating the pairs as edges."""
        return self.column("node")[find_local_roots(a, b, len(self.rows))]

    def forest(self, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        """Return a spanning forest of the pairs, as edges between nodes."""
        nodes = self.column("node")
        roots = self.roots(a, b)
        return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def assign_tiles(
    members: DataFrame, block_rows: int, settled: Column | None = None
) -> DataFrame:
    """Replicate each ``(bucket, node)`` row across tiles so that every pair in a bucket is compared in one tile.

    ``settled`` flags members that are already known to be connected to one another. Comparisons between them can be
    skipped, which keeps the work on a large group of near duplicates linear.
    """
    settled = lit(False) if settled is None else settled
    bucket_sizes = members.groupBy("bucket").agg(
        count_if(~settled).alias("open"), count_if(settled).alias("closed")
    )
    oversized_buckets = bucket_sizes.filter(
        col("open") + col("closed") > block_rows
    ).select(
        "bucket",
        *(
            ceil(col(kind) / block_rows).alias(f"{kind}_blocks")
            for kind in ("open", "closed")
        ),
    )
    open_blocks = col("open_blocks")
    closed_blocks = col("closed_blocks")
    node_hash = xxhash64("node")
    is_single_block = open_blocks.isNull()
    block_id = (
        when(is_single_block, 0)
        .when(settled, open_blocks + pmod(node_hash, closed_blocks))
        .otherwise(pmod(node_hash, open_blocks))
    )
    num_partner_blocks = (
        when(is_single_block, 1)
        .when(settled, open_blocks)
        .otherwise(open_blocks + closed_blocks)
    )
    return (
        lookup_join(
            members, materialize(oversized_buckets, "crowded-buckets"), "bucket"
        )
        .withColumn("own", block_id)
        .withColumn(
            "partner",
            explode(
                when(num_partner_blocks > 0, sequence(lit(0), num_partner_blocks - 1))
            ),
        )
        .select(
            *members.columns,
            least("own", "partner").alias("low_block"),
            greatest("own", "partner").alias("high_block"),
            (col("own") > col("partner")).alias("on_right"),
        )
    )


def compare_tiles(
    tiled: DataFrame,
    compare: Callable[[Tile], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Run ``compare`` on every tile that contains at least one pair. A task keeps one tile in memory at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, low_block, high_block), chunks in itertools.groupby(
            _split_batches_by_tile(batches), key=itemgetter(0)
        ):
            rows = pa.concat_batches([chunk for _, chunk in chunks])
            num_rows = len(rows)
            right_start = num_rows - rows["on_right"].true_count
            if low_block == high_block and num_rows > 1:
                yield compare(Tile(rows, slice(0, num_rows), slice(0, num_rows)))
            elif 0 < right_start < num_rows:
                yield compare(
                    Tile(rows, slice(0, right_start), slice(right_start, num_rows))
                )

    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "on_right", "node"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: filter(len, process_partition(batches)), schema
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted batches at tile boundaries, yielding each slice with its tile key."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:end]
