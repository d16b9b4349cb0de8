"""Word tokenization and shingling. Text is split on ASCII whitespace, and only A to Z are lowercased."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercase words. On bytes, Python lowercases and splits by ASCII rules only."""
    return text.lower().split()


def word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``hashes``, or an empty array if there are fewer than ``n`` hashes."""
    ngrams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngrams += hashes[offset : offset + len(ngrams)]
        ngrams *= _HASH_MULTIPLIER
    return ngrams


def batch_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``word_hashes`` and the word count per text. Each distinct word is hashed once."""
    # Arrow's ascii_lower reads the wrong bytes unless the first text starts at byte 0, which the copy ensures.
    unvalidated_texts = (
        pa.concat_arrays([texts])
        .cast(pa.large_binary())
        .fill_null(b"")
        .view(pa.large_string())
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(unvalidated_texts))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
    offsets = token_lists.offsets.to_numpy()
    return hashes[np.delete(encoded.indices.to_numpy(), empty_indices)], np.diff(
        offsets - np.searchsorted(empty_indices, offsets)
    )


def ngram_starts(lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram start indices and per-text n-gram counts for concatenated texts of the given ``lengths``."""
    ngram_counts = np.maximum(lengths - n + 1, 0)
    skipped = lengths - ngram_counts
    return (
        np.arange(ngram_counts.sum())
        + np.repeat(np.cumsum(skipped) - skipped, ngram_counts),
        ngram_counts,
    )


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def make_text_udf(
    func: Callable[..., object], return_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's arguments as UTF-8 bytes."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(utf8_texts, columns))), arrow_type)

    return arrow_udf(process_batch, return_type)
