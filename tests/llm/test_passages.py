"""Tests for repeated passage search, using sliding-window minima and an exhaustive window lookup as references."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    kept_own_columns,
    create_documents_df,
    prose,
    reference_shingles,
    stored,
    with_clashing_columns,
    reference_words,
)
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm import passages
from tillwatch.llm.compact_windows import build_compact_windows, find_similar_ranges
from tillwatch.llm.passages import PassageSearch
from tillwatch.llm.queries import repeated_passages
from tillwatch.operators import joins
from tillwatch.workspace import get_checkpoint_dir


def surround_passage(seed, passage):
    """Pad the passage with 30 seed-specific words on each side."""
    return f"{prose((seed, 'before'), 30)} {passage} {prose((seed, 'after'), 30)}"


def get_removed_spans(row):
    return [
        (span["start"], span["end"], span["source_id"]) for span in row["removed_spans"]
    ]


def max_minhash_matches(text, source):
    """Return the maximum number of MinHash values shared by windows at the same offset in the text and the source."""
    votes = np.zeros(len(text.split()), int)
    for windows in PassageSearch()._windows(
        [pa.record_batch({"doc_id": [0, 1], "text": [text, source]})]
    ):
        keys = [{}, {}]
        for window in windows.to_pylist():
            keys[window["doc_id"]].update(
                dict.fromkeys(range(window["first"], window["last"] + 1), window["key"])
            )
        votes[[start for start, _ in keys[0].items() & keys[1].items()]] += 1
    return votes.max()


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_each_sliding_window_maps_to_one_compact_window_with_pivot_at_minimum(
    texts, width
):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    windows = build_compact_windows(
        hashes, np.array([len(text) for text in texts]), width
    )
    actual = [
        (text, start, pivot)
        for text, pivot, first, last in zip(*windows)
        for start in range(first, last + 1)
    ]
    assert [row[:2] for row in actual] == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    for text, start, pivot in actual:
        assert start <= pivot < start + width and texts[text][pivot] == min(
            texts[text][start : start + width]
        )


def test_aligns_passage_when_source_repeats_its_prefix():
    passage = np.arange(100, 146)
    source = np.concatenate([passage[:2], np.arange(20), passage, np.arange(20, 30)])
    assert find_similar_ranges(passage, source, width=46, min_jaccard=0.8) == [
        [0, 45, 22, 67]
    ]


def test_removes_all_exact_duplicates_and_keeps_unique_text_in_sample(spark, data_dir):
    cleaned = {
        row["doc_id"]: row for row in records(repeated_passages(spark, data_dir))
    }
    seen_window_hashes = set()
    seen_shingles = set()
    duplicate_count = 0
    for doc in sorted(stored(data_dir, "documents"), key=lambda doc: doc["doc_id"]):
        row, words, shingles = (
            cleaned.pop(doc["doc_id"]),
            reference_words(doc["text"]),
            reference_shingles(doc["text"], 5),
        )
        window_hashes = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        removed = {
            position
            for start, end, _ in get_removed_spans(row)
            for position in range(start, end)
        }
        for start in (
            start
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen_window_hashes
        ):
            assert removed.issuperset(range(start, start + 50))
            duplicate_count += 1
        for start, end, source_id in get_removed_spans(row):
            assert end - start >= 50 and source_id < doc["doc_id"]
            assert (
                np.mean(
                    [shingle in seen_shingles for shingle in shingles[start : end - 4]]
                )
                >= 0.8
            )
        assert reference_words(row["text"]) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert row["removed_words"] == len(removed)
        seen_window_hashes.update(window_hashes)
        seen_shingles.update(shingles)
    assert duplicate_count > 1000 and not cleaned


@pytest.mark.usefixtures("tiny_slices")
def test_handles_near_duplicate_short_shadowed_and_frequent_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "EXCERPTS_PER_VISIT", 4)
    near = prose("near", 240)
    short = prose("short", 49)
    shadowed = prose("hidden", 50)
    frequent = prose("popular", 70)
    texts = [
        surround_passage(0, near),
        surround_passage(1, replace_words(near, 60, 120, 180)),
        surround_passage(2, replace_words(near, *range(0, 240, 12))),
    ]
    texts += [surround_passage(3, short), surround_passage(4, short)]
    # Every shingle of the passage first occurs in document 5 or 6, but neither contains the whole passage.
    texts += [
        surround_passage(5, " ".join(shadowed.split()[:30])),
        surround_passage(6, " ".join(shadowed.split()[20:])),
    ]
    texts += [surround_passage(7, shadowed), surround_passage(8, shadowed)] + [
        surround_passage(doc_id, frequent) for doc_id in range(9, 40)
    ]
    rows = records(PassageSearch().remove(create_documents_df(spark, texts)))
    expected = {
        1: [(30, 270, 0)],
        8: [(30, 80, 7)],
        **dict.fromkeys(range(10, 40), [(30, 100, 9)]),
    }
    assert {
        row["doc_id"]: get_removed_spans(row) for row in rows if row["removed_words"]
    } == expected
    assert {row["doc_id"] for row in rows if row["shares_passage"]} == {
        0,
        7,
        9,
        *expected,
    }
    assert all(
        row["text"] == texts[row["doc_id"]] for row in rows if not row["removed_words"]
    )


def test_finds_near_duplicates_when_all_shingles_occur_in_earlier_documents(spark):
    originals = [prose(("original", i), 120) for i in range(20)]
    # Each earlier document contains seven words of an original; together they cover all of its shingles.
    phrases = [
        " ".join(text.split()[start : start + 7])
        for text in originals
        for start in range(116)
    ]
    near_duplicates = [replace_words(text, 40, 85) for text in originals]
    texts = [
        surround_passage(seed, text)
        for seed, text in enumerate(phrases + originals + near_duplicates)
    ]
    rows = records(PassageSearch().remove(create_documents_df(spark, texts)))
    source_ids = range(len(phrases), len(phrases) + len(originals))
    expected = {
        source_id + len(originals): [(30, 150, source_id)] for source_id in source_ids
    }
    assert {
        row["doc_id"]: get_removed_spans(row) for row in rows if row["removed_words"]
    } == expected


@pytest.mark.parametrize("block", [2048, 2], ids=["one tile", "crowded buckets"])
def test_finds_near_duplicates_after_less_similar_template_variants(
    spark, monkeypatch, block
):
    monkeypatch.setattr(passages, "EXCERPTS_PER_BLOCK", block, raising=False)
    texts, expected = [], {}
    for template in range(12):
        head = prose((template, "head"), 30)
        tail = prose((template, "tail"), 30)
        # All variants contain every shingle shared by the last two, but only those two meet the similarity threshold.
        for variant, slot_words in enumerate([6, 6, 6, 3, 1, 1]):
            texts.append(f"{head} {prose((template, variant), slot_words)} {tail}")
        if max_minhash_matches(*texts[-2:]) >= PassageSearch().min_votes:
            expected[len(texts) - 1] = [(0, 61, len(texts) - 2)]
    # At the threshold, about 3% of pairs share too few MinHash values to become candidates, including one pair here.
    assert len(expected) == 11
    rows = records(PassageSearch().remove(create_documents_df(spark, texts)))
    assert {
        row["doc_id"]: get_removed_spans(row) for row in rows if row["removed_words"]
    } == expected


def test_handles_nulls_duplicate_rows_and_long_or_repetitive_texts(spark):
    passage = prose("passage", 60)
    long_text = prose("long", 60_000)
    repetitive_text = "la " * 30_000
    cases = [
        (None, passage, passage),
        (1, f"{passage}\n{passage}", f"{passage}\n{passage}"),
        (1, f"{passage}\n{passage}", f"{passage}\n{passage}"),
        (
            2,
            f"Kept  🙂\t{passage.replace('a', 'A')}\n\nalso kept ",
            "Kept  🙂\talso kept ",
        ),
        (
            2,
            f"Kept  🙂\t{passage.replace('a', 'A')}\n\nalso kept ",
            "Kept  🙂\talso kept ",
        ),
        (3, long_text, long_text),
        (4, f"{long_text} new", "new"),
        (5, repetitive_text, repetitive_text),
        (6, f"oh {repetitive_text}", "oh "),
        (7, "", ""),
        (8, None, None),
    ]
    docs = with_clashing_columns(
        create_df(spark, [case[:2] for case in cases], DOCS_SCHEMA), "removed_words"
    )
    cleaned = PassageSearch().remove(docs)
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        case[::2] for case in cases
    ]
    assert cleaned.columns.count("removed_words") == 1 and all(
        map(kept_own_columns, records(cleaned))
    )


def test_handles_empty_input(spark):
    assert PassageSearch().remove(create_documents_df(spark, [])).isEmpty()


def test_shuffle_join_removes_same_spans_and_retains_only_passage_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    checkpoint_dir = get_checkpoint_dir(spark)
    os.makedirs(checkpoint_dir, exist_ok=True)
    existing_checkpoints = set(os.listdir(checkpoint_dir))
    passage = prose("passage", 60)
    rows = records(
        PassageSearch().remove(
            create_documents_df(
                spark,
                [
                    surround_passage(0, passage),
                    prose(1, 80),
                    surround_passage(2, passage),
                ],
            )
        )
    )
    assert {row["doc_id"]: get_removed_spans(row) for row in rows} == {
        0: [],
        1: [],
        2: [(30, 90, 0)],
    }
    new_checkpoints = {
        name.rpartition("-")[0]
        for name in set(os.listdir(checkpoint_dir)) - existing_checkpoints
    }
    assert new_checkpoints == {
        "verified-passages",
        "recovered-passages",
        "other-matches",
        "cuts",
    }
