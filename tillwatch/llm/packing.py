"""Pack sequences into token-budget batches, using length buckets that minimize padding.

Every sequence is padded to the length of its bucket. Dynamic programming over the length histogram finds the bucket
lengths that minimize total padding. Only this histogram is collected to the driver, and it has at most ``max_length``
rows regardless of corpus size. Planning shuffles only ids and lengths, never texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillwatch.llm.shuffling import seeded_uniform, with_prefix_sum
from tillwatch.llm.tokens import Tokenizer
from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize


def optimal_buckets(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to ``num_buckets`` bucket lengths, in ascending order, that minimize total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    num_buckets = min(num_buckets, len(lengths))
    # min_cost[k, i] is the minimum token count, including padding, for the i shortest lengths in k buckets.
    min_cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    bucket_lengths, end = [], len(lengths)
    for remaining in range(num_buckets, 0, -1):
        bucket_lengths.append(int(lengths[end - 1]))
        end = backpointers[remaining, end]
    return bucket_lengths[::-1]


@dataclass(frozen=True)
class BucketPacker:
    """Pack sequences of up to ``max_length`` tokens into batches of up to ``batch_tokens``, including padding."""

    max_length: int = 2048
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.batch_tokens:
            raise ValueError(
                "There must be a bucket, and a batch must have room for the longest sequence"
            )

    def plan(self, docs: DataFrame, n_tokens: Column) -> DataFrame:
        """Return one row per sequence with its ``doc_id``, token range, bucket, batch, slot and padding.

        Long documents are split into consecutive sequences without dropping tokens. A document with a null or
        non-positive token count gets an unbatched row of ``length`` 0. Rows with the same id and count, such as
        repeated epochs, are numbered by ``copy``; null is treated as a regular id. Within a bucket, sequences are
        assigned to batches in a seeded random order, which also breaks ties, and only the last batch may be partial.
        Other columns are ignored. Empty input produces empty output.
        """
        sequences = materialize(
            self._sequences(docs.select("doc_id", n_tokens.alias("n_tokens"))),
            "sequences",
        )
        non_empty = sequences.filter(col("length") > 0)
        histogram = dict(non_empty.groupBy("length").count().collect())
        bucket_lengths = optimal_buckets(histogram, self.buckets) or [self.max_length]
        batch_sizes = [
            self.batch_tokens // bucket_length for bucket_length in bucket_lengths
        ]
        bucket_counts = [
            sum(count for length, count in histogram.items() if low < length <= high)
            for low, high in itertools.pairwise([0, *bucket_lengths])
        ]
        batch_offsets = [
            0,
            *itertools.accumulate(
                -(-count // size) for count, size in zip(bucket_counts, batch_sizes)
            ),
        ]

        bucketed = non_empty.select(
            "*",
            F.size(F.filter(lit(bucket_lengths), lambda x: x < col("length"))).alias(
                "bucket"
            ),
            seeded_uniform(self.seed, "doc_id", "n_tokens", "copy", "start").alias(
                "draw"
            ),
        )
        bucket_length, batch_size, batch_offset = (
            lit(values)[col("bucket")]
            for values in (bucket_lengths, batch_sizes, batch_offsets)
        )
        batched = with_prefix_sum(bucketed, "bucket", lit(1)).select(
            *sequences.columns,
            bucket_length.alias("bucket_length"),
            (batch_offset + call_function("div", col("before"), batch_size)).alias(
                "batch_id"
            ),
            (col("before") % batch_size).cast("int").alias("slot"),
            (bucket_length - col("length")).alias("padding"),
        )
        return batched.unionByName(
            sequences.filter(col("length") == 0), allowMissingColumns=True
        )

    def pack(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Return the ``plan`` with padded ``input_ids`` (null for unbatched rows), so the texts are no longer needed.

        Every row is tokenized once and keeps its own tokens, even if another text has the same id and token count.
        """
        tokenized = docs.select("doc_id", tokenizer.ids("text").alias("ids"))
        metadata = {"n_tokens": F.size("ids").cast("bigint"), "digest": xxhash64("ids")}
        encoded = materialize(
            tokenized.withColumns({**metadata, "row": monotonically_increasing_id()}),
            "token-ids",
        )
        plan = self.plan(encoded, col("n_tokens"))
        join_key = struct("doc_id", "n_tokens", "copy").alias("key")
        copy_index = (
            row_number().over(
                Window.partitionBy("doc_id", "n_tokens").orderBy("digest", "row")
            )
            - 1
        )
        row_ids = encoded.withColumn("copy", copy_index.cast("bigint")).select(
            join_key, "row"
        )
        assignments = materialize(
            plan.select("*", join_key).join(row_ids, "key").drop("key"),
            "placed-sequences",
        )
        with_tokens = lookup_join(
            encoded.select("row", "ids"), assignments, "row", "inner"
        )
        return with_tokens.select(*plan.columns, _input_ids(tokenizer))

    def _sequences(self, token_counts: DataFrame) -> DataFrame:
        n_tokens = col("n_tokens")
        starts = sequence(lit(0), greatest(n_tokens - 1, lit(0)), lit(self.max_length))
        return (
            token_counts.groupBy(
                "doc_id", greatest(n_tokens.cast("bigint"), lit(0)).alias("n_tokens")
            )
            .count()
            .select(
                "doc_id",
                explode(sequence(lit(0), col("count") - 1)).alias("copy"),
                "n_tokens",
            )
            .withColumn("start", explode(starts))
            .withColumn(
                "length",
                least(n_tokens - col("start"), lit(self.max_length)).cast("int"),
            )
        )


def build_padded_sequences(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the batched rows of ``plan`` with padded ``input_ids``. The plan must have been built with ``tokenizer``.

    Each ``doc_id`` must identify a single text: rows with the same id and token count get the same tokens.
    """
    encoded = (
        docs.select("doc_id", "text")
        .distinct()
        .select("doc_id", tokenizer.ids("text").alias("ids"))
    )
    join_key = struct("doc_id", F.size("ids").cast("bigint").alias("n_tokens")).alias(
        "key"
    )
    batched = plan.filter(col("length") > 0).withColumn(
        "key", struct("doc_id", "n_tokens")
    )
    return lookup_join(
        batched, encoded.groupBy(join_key).agg(F.min("ids").alias("ids")), "key"
    ).select(*plan.columns, _input_ids(tokenizer))


def _input_ids(tokenizer: Tokenizer) -> Column:
    token_ids = F.slice("ids", (col("start") + 1).cast("int"), col("length"))
    return concat(
        token_ids, array_repeat(lit(tokenizer.end_of_text), col("padding"))
    ).alias("input_ids")
