"""MinHash document signatures (Broder, 1997) and near-duplicate clustering with locality-sensitive hashing (LSH).

Each signature value is the minimum of one universal hash function over the text's shingles, so the fraction of
matching values estimates the Jaccard similarity. Documents that match on an entire band become candidate pairs, which
are verified using the exact Jaccard similarity of their shingle sets.

Verification runs in two passes. Each candidate is first compared with the lowest-id document in its bucket, which links
most near-duplicates at linear cost. Buckets that still span multiple clusters are then compared pairwise, so no
connection is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tillwatch.llm.tiles import EDGE_SCHEMA, Tile, assign_tiles, compare_tiles
from tillwatch.llm.words import make_text_udf, ngram_hashes, utf8_texts, word_hashes
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize

BYTES_PER_MINHASH = 4
# Process shingles in batches to bound matrix size regardless of text length.
SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection.

    With the defaults (25 bands of 5 values), a pair at the threshold becomes a candidate with probability 0.99995.

    Texts are never truncated. A text shorter than the shingle size forms a single shingle. Null texts and texts with
    no words are treated as identical.
    """

    shingle_words: int = 5
    min_jaccard: float = 0.8
    permutations: int = 128
    band_places: int = 5
    block_rows: int = 128
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Return the MinHash signature of a text, using four bytes per permutation."""
        return make_text_udf(self._signature, BinaryType())(text)

    def signatures(self, *texts: Column | str) -> Column:
        """Return an array with one signature per text column, reusing cached signatures from the previous row."""
        cache: dict[bytes, bytes] = {}

        def compute_signatures(*row: bytes) -> list[bytes]:
            nonlocal cache
            cache = {text: cache.get(text) or self._signature(text) for text in row}
            return [cache[text] for text in row]

        return make_text_udf(compute_signatures, ArrayType(BinaryType()))(*texts)

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
        starts = sequence(
            lit(1), lit(self.permutations * BYTES_PER_MINHASH), lit(BYTES_PER_MINHASH)
        )
        matches = F.filter(
            starts,
            lambda i: substring(a, i, BYTES_PER_MINHASH)
            == substring(b, i, BYTES_PER_MINHASH),
        )
        return size(matches) / self.permutations

    def with_classes(self, df: DataFrame, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` to ``df``: the smallest ``doc_id`` in each row's near-duplicate cluster within ``docs``.

        Rows with the same id are treated as one document. A null id matches nothing and gets a null ``class_id``. Other
        columns of ``df`` are preserved, except an existing ``class_id``, which is overwritten. Extra columns of
        ``docs`` are ignored. Empty input produces empty output.
        """
        components = connected_components(self.links(docs))
        joined = lookup_join(
            df.select(col("doc_id").alias("node"), struct("*").alias("row")),
            components,
            "node",
        )
        labelled_row = col("row").withField("class_id", coalesce("component", "node"))
        return joined.select(labelled_row.alias("row")).select("row.*")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return enough verified id pairs ``(a, b)`` to yield the same connected components as all verified pairs."""
        texts = docs.select(col("doc_id").cast("bigint").alias("node"), "text").filter(
            col("node").isNotNull()
        )
        digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
        bands = make_text_udf(self._band_keys, ArrayType(LongType()))("text").alias(
            "bands"
        )
        banded = materialize(texts.select("node", digest, bands), "bands")
        with_first_id = lookup_join(
            banded, _find_duplicate_keys(banded, "digest"), "digest"
        )
        is_duplicate = coalesce(col("first") < col("node"), lit(False))
        duplicate_edges = with_first_id.filter(is_duplicate).select(
            col("first").alias("a"), col("node").alias("b")
        )

        bucketed = with_first_id.filter(~is_duplicate).select(
            explode("bands").alias("bucket"), "node"
        )
        members = materialize(
            lookup_join(
                bucketed, _find_duplicate_keys(bucketed, "bucket"), "bucket", "inner"
            ),
            "candidates",
        )
        star_members = members.select(
            col("first").alias("bucket"),
            "node",
            (col("first") < col("node")).alias("settled"),
        )
        star_edges = self._verified(star_members, texts)
        remaining_edges = self._verified(
            _get_unresolved_members(members, connected_components(star_edges)), texts
        )
        return duplicate_edges.union(star_edges).union(remaining_edges)

    def _verified(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = materialize(
            assign_tiles(members.distinct(), self.block_rows, col("settled")), "tiles"
        )
        edges = compare_tiles(
            lookup_join(texts, tiles, "node", "inner"), self._compare, EDGE_SCHEMA
        )
        return materialize(edges, "verified-links")

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        """Multiply-add-shift hash coefficients (Dietzfelbinger, 1996). An odd multiplier permutes the 64-bit values."""
        multipliers, offsets = np.random.PCG64(self.seed).random_raw(
            (2, self.permutations, 1)
        )
        return multipliers | np.uint64(1), offsets

    def _shingles(self, text: bytes) -> np.ndarray:
        words = word_hashes(text)
        return ngram_hashes(words, min(self.shingle_words, len(words)))

    def _signature(self, text: bytes) -> bytes:
        multipliers, offsets = self._functions
        shingles = self._shingles(text)
        min_hashes = np.full(self.permutations, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[start : start + SHINGLES_PER_BATCH]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(">u4").tobytes()

    def _band_keys(self, text: bytes) -> np.ndarray:
        signature = self._signature(text)
        band_bytes = self.band_places * BYTES_PER_MINHASH
        starts = range(0, len(signature) - band_bytes + 1, band_bytes)
        keys = [
            xxhash.xxh3_64_intdigest(signature[start : start + band_bytes], start)
            for start in starts
        ]
        return np.array(keys, np.uint64).view(np.int64)

    def _compare(self, tile: Tile) -> pa.RecordBatch:
        """Return a spanning forest of the tile's pairs whose exact Jaccard similarity is at least ``min_jaccard``.

        Intersection sizes come from products of the document-shingle incidence matrix, restricted to shared shingles.
        """
        shingle_sets = [
            np.unique_counts(self._shingles(text)).values
            for text in utf8_texts(tile.rows["text"])
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
            np.argsort(shingles)
        ]
        counts = np.unique_counts(shingles).counts
        doc_indices = doc_indices[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        shingle_indices = np.repeat(np.arange(len(counts)), counts)
        size_sums = sizes[tile.left, None] + sizes[tile.right]
        intersections = np.zeros(size_sums.shape)
        for start in range(0, len(counts), SHINGLES_PER_BATCH):
            batch = slice(
                *np.searchsorted(shingle_indices, [start, start + SHINGLES_PER_BATCH])
            )
            incidence = np.zeros((len(shingle_sets), SHINGLES_PER_BATCH), np.float32)
            incidence[doc_indices[batch], shingle_indices[batch] - start] = 1
            intersections += incidence[tile.left] @ incidence[tile.right].T
        return tile.forest(
            *tile.pairs(intersections / (size_sums - intersections) >= self.min_jaccard)
        )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in multiple rows, each with its minimum node id as ``first``."""
    groups = df.groupBy(key).agg(
        F.min("node").alias("first"), count("*").alias("members")
    )
    return materialize(
        groups.filter(col("members") > 1).drop("members"), f"shared-{key}s"
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, marking each bucket's largest component ``settled``.

    Buckets are re-keyed by a hash of their members, so identical buckets from different bands are compared only once.
    """
    labelled = lookup_join(members, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    largest = F.max(struct("size", "component")).alias("largest")
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(count("*").alias("classes"), largest, bit_xor("roll").alias("roll"))
        .filter(col("classes") > 1)
    )
    return lookup_join(
        labelled, materialize(unresolved_buckets, "mixed-buckets"), "bucket", "inner"
    ).select(
        col("roll").alias("bucket"),
        "node",
        (col("component") == col("largest.component")).alias("settled"),
    )
