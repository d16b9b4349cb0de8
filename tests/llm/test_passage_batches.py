"""Test that the vectorized passage search operations give the same results in batches as on individual texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from tillwatch.llm import passages
from tillwatch.llm.compact_windows import (
    _make_ngram_similarity,
    batch_find_similar_ranges,
    find_similar_ranges,
)
from tillwatch.llm.passages import PassageSearch
from tillwatch.llm.words import batch_word_hashes, utf8_texts, word_hashes

HASH_ARRAYS = st.lists(st.integers(0, 12), max_size=16).map(
    lambda values: np.array(values, np.uint64)
)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ🙂 \t\n\x0b\x0c\r\x1c\x85\xa0\0", max_size=12)),
    st.integers(0, 20),
)
def test_batch_word_hashes_match_per_text_hashes_for_any_slice(texts, skipped_pairs):
    batch = pa.array(["Earlier text", None] * skipped_pairs + texts, pa.string())[
        2 * skipped_pairs :
    ]
    hashes, counts = batch_word_hashes(batch)
    expected = [word_hashes(text).tolist() for text in utf8_texts(batch)]
    assert hashes.tolist() == [
        value for text_hashes in expected for value in text_hashes
    ] and counts.tolist() == list(map(len, expected))


@settings(deadline=None)
@given(
    st.lists(st.tuples(HASH_ARRAYS, HASH_ARRAYS), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_batch_verification_matches_per_pair_results(pairs, width):
    query, source = (
        (np.concatenate(hash_arrays), np.array(list(map(len, hash_arrays))))
        for hash_arrays in zip(*pairs)
    )
    expected = [
        [i, *matched_range]
        for i, pair in enumerate(pairs)
        for matched_range in find_similar_ranges(*pair, width, 0.5)
    ]
    assert batch_find_similar_ranges(*query, *source, width, 0.5).tolist() == expected


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 12), min_size=4, max_size=12)] * 2)
def test_ngram_similarity_matches_set_jaccard(query, source):
    query_starts, source_starts = np.indices((len(query) - 3, len(source) - 3)).reshape(
        2, -1
    )
    set_pairs = [
        (set(query[i : i + 4]), set(source[j : j + 4]))
        for i, j in zip(query_starts, source_starts)
    ]
    similarity = _make_ngram_similarity(
        np.array(query), np.array(source), count=13, width=4
    )
    assert similarity(query_starts, source_starts).tolist() == [
        len(a & b) / len(a | b) for a, b in set_pairs
    ]


def test_indexes_sources_only_in_tiles_with_candidate_excerpt_matches(monkeypatch):
    index_calls, sources_cls = [], passages.Sources
    monkeypatch.setattr(
        passages,
        "Sources",
        lambda hash_arrays, *args: index_calls.append(hash_arrays)
        or sources_cls(hash_arrays, *args),
    )
    monkeypatch.setattr(passages, "EXCERPTS_PER_STEP", 7)
    # The three excerpts in each bucket share a phrase; those in the last bucket are identical.
    texts = [
        f"{prose((n // 3, 'phrase'), 20)} {prose(min(n, 57), 40)}" for n in range(60)
    ]
    common_fields = {
        "block": 0,
        "source_block": 0,
        "wanted": True,
        "holds": True,
        "start": 10,
        "cut": [{"start": 0, "end": 5}],
    }
    rows = [
        {**common_fields, "bucket": n // 3, "doc_id": n, "words": text.encode()}
        for n, text in enumerate(texts)
    ]
    batches = PassageSearch()._search_tiles([pa.RecordBatch.from_pylist(rows)])
    matches = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert matches == [(58, 10, 70, 57, 10, 70), (59, 10, 70, 57, 10, 70)]
    assert list(map(len, index_calls)) == [1]
