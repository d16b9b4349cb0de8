"""Find near-duplicate vectors using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

A vector's bucket in each hash table is given by the signs of its projections for that table's hyperplanes. Only a short
sketch of additional sign bits is replicated to every table; the full vector is shuffled only to buckets where the
sketches indicate a candidate match. Cosine similarity is computed within buckets, and a pair is counted in the first
table where it collides, so links are counted without materialising an edge list. Identical vectors are deduplicated and
weighted by their count, and large near-duplicate clusters are linked through their ``cores`` rather than pairwise.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    min_by,
    posexplode,
    sha2,
    shiftleft,
    size,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.cores import find_dense_cores
from tillwatch.llm.tiles import Tile, assign_tiles, compare_tiles
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize

MIN_PLANES, MAX_PLANES = 4, 31
SKETCH_COLUMNS = ("sketch_low", "sketch_high")
SKETCH_BITS = 64 * len(SKETCH_COLUMNS)
# Fraction of the false-negative budget allocated to the sketch filter; the hash tables get the rest.
SKETCH_SHARE = 0.1
_MEMBER_COLUMNS = ("bucket", "table", "node", "core", "settled")


@dataclass(frozen=True)
class HyperplaneSearch:
    """Links vectors whose cosine similarity is at least ``min_cosine``.

    Each hash table uses enough hyperplanes for about ``bucket_rows`` unrelated vectors per bucket. There are enough
    tables to find a pair exactly at the threshold with probability ``recall``, at any dataset size. Recall is higher
    for more similar pairs.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    bucket_rows: int = 128
    block_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table for ``num_vectors`` distinct vectors."""
        num_planes = min(
            max(MIN_PLANES, (num_vectors // self.bucket_rows).bit_length()), MAX_PLANES
        )
        collision_prob = (1 - self._flip_chance) ** num_planes
        return (
            math.ceil(
                math.log((1 - self.recall) * (1 - SKETCH_SHARE))
                / math.log1p(-collision_prob)
            ),
            num_planes,
        )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Compute ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

        ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest id in the connected
        component, and ``kept`` marks the vector with that id. A vector that is null, empty or all zeros, contains a
        null or non-finite element, or has a null id is never linked and is kept. Vectors of different dimensions are
        not linked. Duplicate rows link to each other like any identical vectors. Other columns are ignored, and empty
        input produces empty output.
        """
        is_finite = forall(
            "embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False))
        )
        is_valid = (
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        digest = when(is_valid, unhex(sha2(to_json("embedding"), 256)))
        df = materialize(
            vectors.select("vec_id", "embedding", digest.alias("digest")), "vectors"
        )
        grouped_df = (
            df.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("vec_id").cast("bigint"), count("*"), first("embedding"))
        )
        distinct_df = materialize(
            grouped_df.toDF("digest", "node", "copies", "embedding"), "distinct-vectors"
        )

        matches = materialize(self._search(distinct_df), "vector-links")
        components = connected_components(
            matches.select(col("root").alias("a"), col("node").alias("b"))
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = (
            distinct_df.drop("embedding")
            .join(link_counts, "node", "left")
            .join(components, "node", "left")
        )
        linked_nodes = materialize(
            nodes.filter((col("copies") > 1) | col("links").isNotNull()),
            "linked-vectors",
        )
        component_id = coalesce("component", "node", "vec_id")
        return lookup_join(df.drop("embedding"), linked_nodes, "digest").select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    @property
    def _flip_chance(self) -> float:
        """Probability that a random hyperplane separates a pair at the similarity threshold."""
        return math.acos(self.min_cosine) / math.pi

    @cached_property
    def _max_sketch_distance(self) -> int:
        """Hamming distance cutoff: the binomial quantile that meets the false-negative budget at the threshold."""
        p, n = self._flip_chance, SKETCH_BITS
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            1 - cdf > (1 - self.recall) * SKETCH_SHARE
            for cdf in itertools.accumulate(pmf)
        )

    def _search(self, distinct_df: DataFrame) -> DataFrame:
        """Return each linked ``node`` per tile or core, with its ``links`` count there and a connected ``root``."""
        num_tables, num_planes = self.layout(distinct_df.count())
        hashed = self._hashed(distinct_df.drop("digest"), num_tables, num_planes)

        members = _explode_hash_tables(hashed, num_tables)
        leaders = self._leaders(members)
        cores = find_dense_cores(
            lookup_join(hashed, self._crowds(members, leaders), "node", "inner"),
            self.min_cosine,
        )

        tiles = self._likely_tiles(_with_cores(hashed, num_tables, leaders, cores))
        earlier_codes = F.slice("codes", 1, col("table"))
        vectors = (
            lookup_join(hashed, tiles, "node", "inner")
            .withColumn("codes", earlier_codes)
            .drop(*SKETCH_COLUMNS, "length")
        )
        return compare_tiles(
            vectors, self._compare, "node bigint, root bigint, links bigint"
        ).union(cores)

    def _hashed(
        self, vectors: DataFrame, num_tables: int, num_planes: int
    ) -> DataFrame:
        """Add each vector's ``codes`` (one per hash table), ``SKETCH_COLUMNS`` and ``length``."""
        hash_schema = StructType.fromDDL(
            ", ".join(
                ["codes array<int>", *(f"{name} bigint" for name in SKETCH_COLUMNS)]
            )
        )
        hashed = vectors.mapInArrow(
            partial(self._with_signs, num_tables, num_planes),
            StructType([*vectors.schema, *hash_schema]),
        )
        return materialize(
            hashed.withColumn("length", size("embedding")), "hashed-vectors"
        )

    def _likely_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles to candidates only: members whose sketch is close to another in the same bucket."""
        sketches = assign_tiles(members, self.block_rows, col("settled"))
        candidates = compare_tiles(
            sketches, self._likely_members, members.select(*_MEMBER_COLUMNS).schema
        ).distinct()
        return materialize(
            assign_tiles(
                materialize(candidates, "likely"), self.block_rows, col("settled")
            ),
            "tiles",
        )

    def _leaders(self, members: DataFrame) -> DataFrame:
        """Sample one member and its sketch as the leader of each bucket that is too large for a single tile."""
        sample_key = xxhash64("node")
        leader_cols = (
            min_by(name, sample_key).alias(f"leader_{name}")
            for name in ("node", *SKETCH_COLUMNS)
        )
        buckets = members.groupBy("bucket").agg(count("*").alias("size"), *leader_cols)
        return materialize(buckets.filter(col("size") > self.block_rows), "leaders")

    def _crowds(self, members: DataFrame, leaders: DataFrame) -> DataFrame:
        """Cluster vectors by sketch distance to a leader. The clusters are approximate and only used to find cores."""
        distance = sum(
            bit_count(col(name).bitwiseXOR(col(f"leader_{name}")))
            for name in SKETCH_COLUMNS
        )
        neighbours = lookup_join(members, leaders, "bucket", "inner").filter(
            distance <= self._max_sketch_distance
        )
        return connected_components(
            neighbours.select(col("leader_node").alias("a"), col("node").alias("b"))
        )

    def _with_signs(
        self, num_tables: int, num_planes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(dims == dim)
                vectors, randn = (
                    _scale_vectors(rows["embedding"]),
                    np.random.default_rng(self.seed).standard_normal,
                )
                codes = [
                    (vectors @ randn((dim, num_planes)) > 0)
                    @ (1 << np.arange(num_planes))
                    for _ in range(num_tables)
                ]
                code_lists = pa.FixedSizeListArray.from_arrays(
                    np.column_stack(codes).ravel(), num_tables
                )
                sketch = np.packbits(
                    vectors @ randn((dim, SKETCH_BITS)) > 0, axis=1
                ).view(np.int64)
                columns = [
                    *rows.columns,
                    code_lists.cast(pa.list_(pa.int32())),
                    *sketch.T,
                ]
                yield pa.record_batch(
                    columns, names=[*rows.column_names, "codes", *SKETCH_COLUMNS]
                )

    def _likely_members(self, tile: Tile) -> pa.RecordBatch:
        words = (tile.column(name).view(np.uint64) for name in SKETCH_COLUMNS)
        distances = sum(
            np.bitwise_count(word[tile.left, None] ^ word[tile.right]) for word in words
        )
        candidate_counts = np.bincount(
            np.concatenate(
                tile.pairs(
                    (distances <= self._max_sketch_distance) & _uncounted_pairs(tile)
                )
            )
        )
        return tile.rows.select(_MEMBER_COLUMNS).take(np.flatnonzero(candidate_counts))

    def _compare(self, tile: Tile) -> pa.RecordBatch:
        vectors = _scale_vectors(tile.rows["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (
            vectors[tile.left]
            @ vectors[tile.right].T
            / np.outer(norms[tile.left], norms[tile.right])
        )
        is_new_link = (cosines >= self.min_cosine) & _uncounted_pairs(tile)
        for earlier_codes in _to_matrix(tile.rows["codes"]).T:
            is_new_link &= earlier_codes[tile.left, None] != earlier_codes[tile.right]
        a, b = tile.pairs(is_new_link)
        weights = tile.column("copies")
        num_vectors = len(vectors)
        link_counts = (
            np.bincount(a, weights[b], num_vectors)
            + np.bincount(b, weights[a], num_vectors)
        ).astype(np.int64)
        result = pa.record_batch(
            {
                "node": tile.column("node"),
                "root": tile.roots(a, b),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)


def _explode_hash_tables(
    hashed: DataFrame, num_tables: int, *passthrough_cols: str
) -> DataFrame:
    """Explode to one narrow row per vector and table. ``bucket`` packs the length, table and code into one integer."""
    namespace = col("length").cast("bigint") * num_tables + col("table")
    bucket = (shiftleft(namespace, MAX_PLANES) + col("code")).alias("bucket")
    exploded = hashed.select("*", posexplode("codes").alias("table", "code"))
    return exploded.select(bucket, "table", "node", *SKETCH_COLUMNS, *passthrough_cols)


def _with_cores(
    hashed: DataFrame, num_tables: int, leaders: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return bucket members with ``core`` (defaulting to the node id) and ``settled`` (true in the leader's core)."""
    leader_cores = leaders.join(cores, col("leader_node") == col("node")).select(
        "bucket", col("core").alias("main")
    )
    with_core = lookup_join(hashed, cores, "node").withColumn(
        "core", coalesce("core", "node")
    )
    members = lookup_join(
        _explode_hash_tables(with_core, num_tables, "core"),
        materialize(leader_cores, "main-cores"),
        "bucket",
    )
    return members.withColumn("settled", col("core").eqNullSafe(col("main"))).drop(
        "main"
    )


def _uncounted_pairs(tile: Tile) -> np.ndarray:
    """Return a mask of pairs in different cores. Pairs within a core have already been counted."""
    cores = tile.column("core")
    return cores[tile.left, None] != cores[tile.right]


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _scale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
