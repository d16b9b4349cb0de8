"""Test MinHash signatures and near-duplicate classes against exact pairwise Jaccard similarity."""

import itertools
import random

import pytest
from pyspark.sql.functions import array

from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    jaccard,
    kept_own_columns,
    create_documents_df,
    prose,
    reference_shingles,
    reference_components,
    with_clashing_columns,
)
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm.minhash import MinHash


def test_signatures_estimate_jaccard_similarity_of_full_texts(spark):
    long_text = prose("long", 40_000)
    pairs = [
        (None, ""),
        ("One Two", "one\ttwo"),
        ("one two", "two one"),
        ("", "x"),
        (long_text, long_text + " " + prose(0, 40_000)),
    ]
    pairs += [
        (prose(step, 600), replace_words(prose(step, 600), *range(0, 600, step)))
        for step in (4, 10, 30, 100)
    ]
    minhash = MinHash()
    signatures_df = create_df(spark, pairs, "a string, b string").withColumns(
        {f"of_{side}": minhash.signature(side) for side in "ab"}
    )
    assert signatures_df.filter(
        minhash.signatures("a", "b") != array("of_a", "of_b")
    ).isEmpty()
    for a, b, estimate in collect_sorted_tuples(
        signatures_df.select("a", "b", minhash.likeness("of_a", "of_b"))
    ):
        exact = jaccard(reference_shingles(a, 5), reference_shingles(b, 5))
        assert estimate == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 128) ** 0.5
        )


def test_classes_match_brute_force_when_bucket_representative_is_false_positive(spark):
    rng = random.Random(0)
    base_text = prose("base", 200)
    # The first text shares most LSH buckets with the others, but falls below the similarity threshold for all of them.
    texts = [replace_words(base_text, 20, 60, 100, 140, 180)]
    texts += [
        replace_words(
            base_text, *rng.sample(range(200), rng.randint(1, 5)), word=f"w{n}"
        )
        for n in range(70)
    ]
    texts += [
        " ".join(prose("chain", 400).split()[start : start + 200])
        for start in range(0, 200, 15)
    ]
    texts += [texts[9]] * 30 + [prose(seed, 50) for seed in range(20)] + [None, "", " "]
    shingles = [reference_shingles(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    docs = create_documents_df(spark, texts)
    classes = collect_sorted_tuples(
        MinHash(block_rows=8).with_classes(docs, docs), "doc_id", "class_id"
    )
    assert dict(classes) == reference_components(range(len(texts)), edges)


def test_handles_threshold_boundary_null_ids_duplicates_and_column_conflicts(spark):
    words = prose(0, 104).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
    ]
    docs = with_clashing_columns(
        create_df(spark, rows, DOCS_SCHEMA), "class_id", "component"
    )
    classes_df = MinHash().with_classes(docs, docs)
    assert collect_sorted_tuples(classes_df, "doc_id", "class_id") == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert classes_df.columns == docs.columns and all(
        map(kept_own_columns, records(classes_df))
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert MinHash().with_classes(docs, docs).isEmpty()
