"""Vectorised routines for passage search: batched compact window generation and candidate verification."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.words import ngram_starts

# Multiplicative hash for 32-bit positions. The multiplier is odd, so its modular inverse recovers the position.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_GROUP_STRIDE = np.uint64(0xD6E8FEB86659FD93)
NGRAMS_PER_BATCH = 8192
SOURCES_PER_BATCH = 256


class CompactWindows(NamedTuple):
    """In each ``text``, all n-grams starting from ``first`` to ``last`` have their minimum hash at ``pivot``."""

    text: np.ndarray
    pivot: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> CompactWindows:
    """Build the compact windows for n-grams of ``width`` hashes in concatenated texts of the given ``lengths``.

    Windows are the nodes of each text's Cartesian tree that span at least ``width``: a range's minimum hash is its
    root, and the ranges on either side are its subtrees. All trees are built together, one level per iteration. Ties
    are broken by hashed position, which keeps the tree shallow for repetitive text.
    """
    offsets = np.cumsum(lengths) - lengths
    positions = (np.arange(len(hashes)) - np.repeat(offsets, lengths)).astype(np.uint64)
    ranks = np.append(
        hashes & ~_LOW_32_BITS_MASK | positions * _HASH_MULTIPLIER & _LOW_32_BITS_MASK,
        _LOW_32_BITS_MASK,
    )
    text_ids = np.arange(len(lengths))
    low = np.zeros_like(lengths)
    high = lengths
    levels = [np.empty((4, 0), np.int64)]
    while (is_active := high - low >= width).any():
        text_ids = text_ids[is_active]
        low = low[is_active]
        high = high[is_active]
        min_ranks = np.minimum.reduceat(
            ranks, _interleave(offsets[text_ids] + low, offsets[text_ids] + high)
        )[::2]
        pivot = (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        levels.append(
            np.stack(
                [
                    text_ids,
                    pivot,
                    np.maximum(low, pivot - width + 1),
                    np.minimum(pivot, high - width),
                ]
            )
        )
        text_ids = np.repeat(text_ids, 2)
        low = _interleave(low, pivot + 1)
        high = _interleave(pivot, high)
    windows = np.concatenate(levels, axis=1)
    return CompactWindows(*windows[:, np.lexsort(windows[1::-1])])


def find_similar_ranges(
    query: np.ndarray, source: np.ndarray, width: int, min_jaccard: float
) -> list[list[int]]:
    """Return each near-duplicate range as its first and last position in ``query``, then in ``source``.

    Each n-gram of ``width`` hashes is aligned to the source on its first shared hash, and matches if the Jaccard
    similarity is at least ``min_jaccard``. That hash may also occur elsewhere in the source, so unmatched n-grams are
    retried on their last and middle shared hashes. Matches are trimmed to their shared hashes and merged.
    """
    lengths = np.array([len(query)])
    source_lengths = np.array([len(source)])
    return batch_find_similar_ranges(
        query, lengths, source, source_lengths, width, min_jaccard
    )[:, 1:].tolist()


def batch_find_similar_ranges(
    query: np.ndarray,
    lengths: np.ndarray,
    source: np.ndarray,
    source_lengths: np.ndarray,
    width: int,
    min_jaccard: float,
) -> np.ndarray:
    """Batch version of ``find_similar_ranges`` for concatenated inputs. Each output row starts with its pair index."""
    pair_ids = np.arange(len(lengths))
    query_pairs = np.repeat(pair_ids, lengths)
    source_pairs = np.repeat(pair_ids, source_lengths)
    offsets = np.cumsum(lengths) - lengths
    source_offsets = np.cumsum(source_lengths) - source_lengths
    codes, count = _factorize_hashes(
        np.append(query, source), np.append(query_pairs, source_pairs)
    )
    codes, source_codes = codes[: len(query)], codes[len(query) :]
    source_positions = _first_occurrences(source_codes, count)[codes]
    shared = np.flatnonzero(source_positions >= 0)
    prefix_sums = np.append(0, np.cumsum(source_positions >= 0))
    starts, _ = ngram_starts(lengths, width)
    low = prefix_sums[starts]
    high = prefix_sums[starts + width]
    is_candidate = (
        (high - low >= min_jaccard * width)
        & (high > low)
        & (source_lengths >= width)[query_pairs[starts]]
    )
    if not is_candidate.any():
        return np.empty((0, 5), np.int64)
    starts = starts[is_candidate]
    low = low[is_candidate]
    high = high[is_candidate]
    pair = query_pairs[starts]
    first = shared[low]
    last = shared[high - 1]
    middle = shared[(low + high) // 2]
    min_start = source_offsets[pair]
    max_start = (source_offsets + source_lengths - width)[pair]
    compute_similarity = _make_ngram_similarity(codes, source_codes, count, width)
    is_match = np.zeros(len(starts), bool)
    source_starts = np.full(len(starts), -1)
    for anchor in (first, last, middle):
        aligned_starts = (source_positions[anchor] - (anchor - starts)).clip(
            min_start, max_start
        )
        pending = np.flatnonzero(~is_match & (aligned_starts != source_starts))
        source_starts[pending] = aligned_starts[pending]
        is_match[pending] = (
            compute_similarity(starts[pending], source_starts[pending]) >= min_jaccard
        )
    pair = pair[is_match]
    first = first[is_match] - offsets[pair]
    last = last[is_match] - offsets[pair]
    shift = (source_starts - starts)[is_match] - (source_offsets - offsets)[pair]
    range_starts = np.flatnonzero(
        (first > np.append(-2, last)[:-1] + 1) | (pair != np.append(-1, pair)[:-1])
    )
    bounds = [
        (np.minimum, first),
        (np.maximum, last),
        (np.minimum, first + shift),
        (np.maximum, last + shift),
    ]
    return np.column_stack(
        [
            pair[range_starts],
            *(op.reduceat(positions, range_starts) for op, positions in bounds),
        ]
    )


def has_earlier_occurrence(
    hashes: np.ndarray, groups: np.ndarray, ids: np.ndarray, is_source: np.ndarray
) -> np.ndarray:
    """Return whether each hash also occurs at an ``is_source`` position with the same group and a smaller id."""
    codes, count = _factorize_hashes(hashes, groups)
    min_ids = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes[is_source], ids[is_source])
    return min_ids[codes] < ids


def find_candidate_texts(
    is_known: np.ndarray,
    is_target: np.ndarray,
    lengths: np.ndarray,
    width: int,
    min_fraction: float,
) -> np.ndarray:
    """Return indices of texts with an n-gram that is at least ``min_fraction`` known and has a target position."""
    starts, ngram_counts = ngram_starts(lengths, width)
    is_candidate = (_sliding_window_counts(is_known, width) >= min_fraction * width) & (
        _sliding_window_counts(is_target, width) > 0
    )
    return np.unique(
        np.repeat(np.arange(len(lengths)), ngram_counts)[is_candidate[starts]]
    )


class Sources:
    """Inverted index over hash sequences, used to prune sources that ``find_similar_ranges`` would reject."""

    def __init__(
        self, sequences: Sequence[np.ndarray], width: int, min_jaccard: float
    ) -> None:
        self._width = width
        self._min_jaccard = min_jaccard
        lengths = np.array([len(sequence) for sequence in sequences])
        hashes = np.concatenate(sequences)
        source_ids = np.repeat(np.arange(len(sequences)), lengths)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        source_ids = source_ids[order]
        is_first = np.append(
            True, (hashes[1:] != hashes[:-1]) | (source_ids[1:] != source_ids[:-1])
        )
        self._hashes = hashes[is_first]
        self._owners = source_ids[is_first]
        self._repeats = lengths - np.bincount(self._owners, minlength=len(sequences))

    def likely(
        self, query: np.ndarray, is_target: np.ndarray, count: int
    ) -> np.ndarray:
        """Return source indices below ``count`` that may match a ``query`` n-gram and share a target hash in it."""
        values, columns = np.unique(query, return_inverse=True)
        low, high = (
            np.searchsorted(self._hashes, values, side) for side in ("left", "right")
        )
        posting_counts = high - low
        postings = np.arange(posting_counts.sum()) + np.repeat(
            high - np.cumsum(posting_counts), posting_counts
        )
        has_hash = np.zeros((len(self._repeats), len(values)), bool)
        has_hash[
            self._owners[postings], np.repeat(np.arange(len(values)), posting_counts)
        ] = True
        source_ids = np.flatnonzero(
            has_hash[
                :count, np.bincount(columns[is_target], minlength=len(values)) > 0
            ].any(axis=1)
        )
        has_candidate = np.zeros(len(source_ids), bool)
        for i in range(0, len(source_ids), SOURCES_PER_BATCH):
            batch = slice(i, i + SOURCES_PER_BATCH)
            is_shared = has_hash[source_ids[batch]][:, columns]
            # Lower bound on |A| + |B|, where A and B are the hash sets of the two n-grams.
            min_sizes = (
                2 * self._width
                - (len(query) - len(values))
                - self._repeats[source_ids[batch], None]
            )
            overlap = _sliding_window_counts(is_shared, self._width)
            is_candidate = (
                overlap / np.maximum(min_sizes - overlap, 1) >= self._min_jaccard
            )
            if is_candidate.any():
                has_candidate[batch] = (
                    is_candidate
                    & (_sliding_window_counts(is_shared & is_target, self._width) > 0)
                ).any(axis=1)
        return source_ids[has_candidate]


def _sliding_window_counts(mask: np.ndarray, width: int) -> np.ndarray:
    """Count the true values in each sliding window along the last axis of ``mask``."""
    prefix_sums = np.zeros((*mask.shape[:-1], mask.shape[-1] + 1), np.int32)
    mask.cumsum(axis=-1, dtype=np.int32, out=prefix_sums[..., 1:])
    return prefix_sums[..., width:] - prefix_sums[..., :-width]


def _factorize_hashes(hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode (hash, group) pairs, returning zero-based codes and the number of distinct codes."""
    encoded = pa.array(
        hashes.astype(np.uint64) + groups.astype(np.uint64) * _GROUP_STRIDE
    ).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _first_occurrences(codes: np.ndarray, count: int) -> np.ndarray:
    """Return the first index of each code below ``count``, or -1 if it is absent."""
    first_indices = np.full(count, len(codes), np.int32)
    np.minimum.at(first_indices, codes, np.arange(len(codes), dtype=np.int32))
    return np.where(first_indices < len(codes), first_indices, -1)


def _make_ngram_similarity(
    query: np.ndarray, source: np.ndarray, count: int, width: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function computing the Jaccard similarity of query and source n-grams at the given start positions.

    Fast path: if both n-grams contain only first occurrences, a code is shared when its source position falls within
    the source n-gram.
    """
    source_positions = _first_occurrences(source, count)[query]
    query_has_repeats, source_has_repeats = (
        _sliding_window_counts(
            _first_occurrences(codes, count)[codes] != np.arange(len(codes)), width
        )
        > 0
        for codes in (query, source)
    )
    query_ngrams, source_ngrams, ngram_positions = (
        sliding_window_view(arr, width) for arr in (query, source, source_positions)
    )

    def compute_similarity(starts: np.ndarray, source_starts: np.ndarray) -> np.ndarray:
        result = np.empty(len(starts))
        for i in range(0, len(starts), NGRAMS_PER_BATCH):
            query_idx, source_idx, out = (
                arr[i : i + NGRAMS_PER_BATCH] for arr in (starts, source_starts, result)
            )
            offsets = ngram_positions[query_idx] - source_idx[:, None].astype(np.int32)
            overlap = np.count_nonzero((offsets >= 0) & (offsets < width), axis=1)
            out[:] = overlap / (2 * width - overlap)
            if (
                has_repeats := query_has_repeats[query_idx]
                | source_has_repeats[source_idx]
            ).any():
                out[has_repeats] = _jaccard(
                    query_ngrams[query_idx[has_repeats]],
                    source_ngrams[source_idx[has_repeats]],
                )
        return result

    return compute_similarity


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise Jaccard similarity, treating each row as a set. Only rows that differ need sorting."""
    similarity = np.ones(len(a))
    is_different = (a != b).any(axis=1)
    a, b = a[is_different], b[is_different]
    union_size = _count_distinct_per_row(np.hstack([a, b]))
    similarity[is_different] = (
        _count_distinct_per_row(a) + _count_distinct_per_row(b) - union_size
    ) / union_size
    return similarity


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)


def _interleave(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([a, b]).ravel()
