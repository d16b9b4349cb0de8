"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest
import xxhash

from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    kept_own_columns,
    create_documents_df,
    prose,
    reference_shingles,
    reference_components,
    stored,
    with_clashing_columns,
    reference_words,
)
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm import simhash
from tillwatch.llm.queries import simhash_groups
from tillwatch.llm.simhash import SimHash


def fingerprint(text):
    hashes = (
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in reference_shingles(text, 4)
        ]
        if reference_words(text)
        else []
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def expected_groups(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    group_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    )


def test_sample_groups_match_reference(spark, data_dir):
    expected = expected_groups(
        {row["doc_id"]: row["text"] for row in stored(data_dir, "documents")}
    )
    assert collect_sorted_tuples(simhash_groups(spark, data_dir)) == expected


def test_handles_tied_bits_and_null_empty_short_and_long_texts(spark):
    long_text = prose("long", 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "Two WORDS",
        "two\nwords",
        "É é",
        "é é",
        "five words tie some bits",
        long_text,
        replace_words(long_text, 7),
    ]
    groups = collect_sorted_tuples(
        SimHash().groups(
            with_clashing_columns(
                create_documents_df(spark, texts), "fingerprint", "kept"
            )
        )
    )
    assert groups == expected_groups(dict(enumerate(texts)))
    assert [group[2] for group in groups] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 8]


@pytest.mark.parametrize(
    "segment_bits, distance, shuffle_cost", [(2, 4, 500), (2, 4, 0.01), (8, 3, 500)]
)
def test_grid_layouts_preserve_connected_components(
    spark, monkeypatch, segment_bits, distance, shuffle_cost
):
    monkeypatch.setattr(simhash, "PAIRS_PER_SHUFFLED_POINT", shuffle_cost)
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    by_node = {value - (value >> 63 << 64): value for value in fingerprints}
    search = SimHash(max_distance=distance, segment_bits=segment_bits, block_rows=8)
    edges = collect_sorted_tuples(
        search.links(create_df(spark, zip(by_node), "node bigint"))
    )
    assert reference_components(by_node, edges) == reference_components(
        by_node, find_pairs_within_distance(by_node, distance)
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (prose(seed, 900) for seed in range(3))
    rows = [
        (5, replace_words(first, 3)),
        (2, first),
        (2, first),
        (None, first),
        (7, second),
        (None, third),
        (9, None),
        (8, ""),
    ]
    deduplicated = SimHash().deduplicate(
        with_clashing_columns(create_df(spark, rows, DOCS_SCHEMA))
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, third),
        (2, first),
        (7, second),
        (8, ""),
    ]
    assert all(map(kept_own_columns, records(deduplicated)))


def test_handles_empty_input(spark):
    assert SimHash().groups(create_documents_df(spark, [])).isEmpty()


def test_segment_count_must_exceed_max_distance():
    with pytest.raises(ValueError, match="Segments"):
        SimHash(segment_bits=16)
