"""Near-duplicate detection with SimHash (Charikar, 2002), using a segment-popcount embedding for the search.

A fingerprint is split into segments whose popcounts are its coordinates. One differing bit changes one coordinate by
at most one, so the Manhattan distance of two points is a lower bound on the Hamming distance of their fingerprints.

Popcounts concentrate around their mean, so a single grid with cells as wide as the radius would be heavily skewed. The
range join therefore uses several grids of unit cells, each over a subset of the axes. The axes are assigned to groups
round-robin; points within radius r differ in at most r groups, so they share a cell in the grid that omits those.
Within a cell, pairs are prefiltered by the Manhattan bound and verified by exact Hamming distance. No match is missed.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from tillwatch.llm.tiles import EDGE_SCHEMA, Tile, assign_tiles, compare_tiles
from tillwatch.llm.words import make_text_udf, split_words
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Shuffling one point to one more grid costs about as much as comparing this many pairs.
PAIRS_PER_SHUFFLED_POINT = 500


@dataclass(frozen=True)
class SimHash:
    """Finds near duplicates. ``shingle_words`` and ``max_distance`` define a match; the other fields tune performance."""

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (1, 2, 4, 8, 16, 32)
            or not 0 <= self.max_distance < FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "Segments must divide the fingerprint evenly and outnumber max_distance"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates."""
        return make_text_udf(self._fingerprint, LongType())(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the hex ``fingerprint``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

        ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A null id
        is never the smallest, so it is kept only if all ids in its group are null.

        Text shorter than a shingle counts as one shingle, and long text is not truncated. Null or wordless text has
        fingerprint zero and is matched like any other. Duplicate rows are preserved, other columns are ignored, and
        empty input gives empty output.
        """
        hex_fingerprint = lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0"))
        return self._grouped(docs).select(
            "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``groups`` marks ``kept``, with all their columns, deduplicated by id and text."""
        key_counts = self._grouped(docs).groupBy("identity", "kept").count()
        duplicate_keys = materialize(
            key_counts.filter(~col("kept") | (col("count") > 1)), "near-copies"
        )
        keyed_docs = docs.select(_row_join_key(), struct("*").alias("row"))
        deduplicated = lookup_join(keyed_docs, duplicate_keys, "identity", "left_anti")
        exact_duplicate_keys = duplicate_keys.filter("kept")
        if not exact_duplicate_keys.isEmpty():
            deduplicated = deduplicated.union(
                lookup_join(
                    keyed_docs, exact_duplicate_keys, "identity", "left_semi"
                ).dropDuplicates(["identity"])
            )
        return deduplicated.select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` with the same connected components as all ``node`` pairs within ``max_distance``."""
        points = materialize(
            fingerprints.select("node")
            .distinct()
            .withColumn("point", self._embedded()),
            "points",
        )
        grid_masks = lit(self._grids(points.count())).cast("array<bigint>")
        cells = points.withColumn("grid", explode(grid_masks)).select(
            xxhash64("grid", col("point").bitwiseAND(col("grid"))).alias("bucket"),
            "node",
            "point",
        )
        return compare_tiles(
            assign_tiles(cells, self.block_rows), self._compare, EDGE_SCHEMA
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        fingerprints = materialize(
            docs.select(
                "doc_id", _row_join_key(), self.fingerprint("text").alias("node")
            ),
            "fingerprints",
        )
        labelled = lookup_join(
            fingerprints, connected_components(self.links(fingerprints)), "node"
        )
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        component_stats = labelled.groupBy("component").agg(
            F.min("doc_id").alias("first"), count("*").alias("members")
        )
        grouped = lookup_join(
            labelled,
            materialize(component_stats.filter("members > 1"), "groups"),
            "component",
        )
        canonical_id = coalesce("first", "doc_id")
        return grouped.withColumns(
            {
                "component_id": canonical_id,
                "kept": canonical_id.eqNullSafe(col("doc_id")),
            }
        )

    def _fingerprint(self, text: bytes) -> int:
        words = split_words(text)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])

    def _embedded(self) -> Column:
        """Unary-encode each segment's popcount in place, so Hamming distance between points equals Manhattan distance."""
        coordinates = []
        for start in range(0, FINGERPRINT_BITS, self.segment_bits):
            popcount = bit_count(
                shiftrightunsigned("node", start).bitwiseAND(2**self.segment_bits - 1)
            )
            coordinates.append(
                shiftleft(
                    call_function("shiftleft", lit(1).cast("bigint"), popcount) - 1,
                    start,
                )
            )
        return reduce(lambda a, b: a.bitwiseOR(b), coordinates)

    def _grids(self, num_points: int) -> list[int]:
        """Return each grid's axis mask for the cheapest group count. More groups mean more grids but sparser cells."""
        num_axes = FINGERPRINT_BITS // self.segment_bits
        radius = self.max_distance
        width = self.segment_bits
        collision_probability = math.comb(2 * width, width) / 4**width

        def estimate_cost(num_groups: int) -> float:
            expected_neighbours = num_points * collision_probability ** (
                num_axes * (num_groups - radius) / num_groups
            )
            return math.comb(num_groups, radius) * (
                PAIRS_PER_SHUFFLED_POINT + expected_neighbours
            )

        num_groups = min(range(radius + 1, num_axes + 1), key=estimate_cost)
        masks = [
            sum(
                (2**width - 1) << (axis * width)
                for axis in range(num_axes)
                if axis % num_groups not in omitted
            )
            for omitted in itertools.combinations(range(num_groups), radius)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _compare(self, tile: Tile) -> pa.RecordBatch:
        points, fingerprints = (
            tile.column(name).view(np.uint64) for name in ("point", "node")
        )
        a, b = tile.pairs(
            np.bitwise_count(points[tile.left, None] ^ points[tile.right])
            <= self.max_distance
        )
        is_match = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= self.max_distance
        )
        return tile.forest(a[is_match], b[is_match])


def _row_join_key() -> Column:
    """Build a join key from the id and text hash, so that it also works for null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
