"""Test the helper functions shared by several operators."""

import itertools
import operator
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.support import reference_words
from tests.support import create_df, collect_sorted_tuples
from tillwatch.llm.arrays import prefix_scan
from tillwatch.llm.shuffling import seeded_uniform, with_prefix_sum
from tillwatch.llm.tiles import assign_tiles
from tillwatch.llm.words import split_words


@given(st.text(alphabet="aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0 "))
def test_word_splitting_and_lowercasing_are_ascii_only(text):
    assert [word.decode() for word in split_words(text.encode())] == reference_words(
        text
    )


def test_prefix_scan_sums_arrays_of_any_length(spark):
    arrays_df = create_df(
        spark, [(list(range(1, size + 1)),) for size in range(19)], "values array<int>"
    )
    for values, sums in collect_sorted_tuples(
        arrays_df.withColumn("sums", prefix_scan(col("values"), operator.add))
    ):
        assert sums == list(itertools.accumulate(values))


def test_prefix_sum_in_seeded_order_matches_sequential_sum(spark):
    key = when(col("id") < 900, 0).otherwise(col("id") % 7).alias("key")
    df = spark.range(1000).select(
        key, seeded_uniform(3, "id").alias("draw"), (col("id") % 5).alias("amount")
    )
    running_totals = Counter()
    for key, _, amount, prefix_sum in collect_sorted_tuples(
        with_prefix_sum(df, "key", col("amount"))
    ):
        assert prefix_sum == running_totals[key]
        running_totals[key] += amount
    assert running_totals.total() == 2000


def test_tiles_have_bounded_size_and_cover_each_unresolved_pair_once(spark):
    members = [(0, node) for node in range(120)] + [(1, node) for node in range(4)]
    tiled_df = assign_tiles(
        create_df(spark, members, "bucket bigint, node bigint"),
        10,
        settled=col("node") >= 25,
    )
    tiles = defaultdict(lambda: ([], []))
    for bucket, node, low_block, high_block, on_right in collect_sorted_tuples(
        tiled_df
    ):
        tiles[bucket, low_block, high_block][on_right].append(node)
    pair_counts = Counter(
        (bucket, *sorted(pair))
        for (bucket, low_block, high_block), (left, right) in tiles.items()
        for pair in (
            itertools.combinations(left, 2)
            if low_block == high_block
            else itertools.product(left, right)
        )
    )
    expected_pairs = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0] and a[1] < 25
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(len(left + right) for left, right in tiles.values()) <= 35
