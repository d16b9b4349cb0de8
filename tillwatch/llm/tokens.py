"""Token ids and counts from a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tillwatch.llm.words import make_text_udf, utf8_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Whitespace is matched at most 65,536 characters at a time, because a
# lookahead after a run of a million overflows the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""
# Flush token ids to Spark at this threshold, so a task does not have to buffer them for an entire batch of texts.
TOKENS_PER_CHUNK = 2**18


class Tokenizer:
    """BPE tokenizer using the merge ranks in ``vocabulary``, a file read on the driver and serialized with the tasks.

    The default file is in the directory given by the ``TOKENIZER_DIR`` environment variable. Every encoded text ends
    with ``end_of_text``, the first unused id, except that null or empty text produces no tokens.
    """

    def __init__(self, vocabulary: str | Path | None = None) -> None:
        self._ranks = Path(
            vocabulary or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = len(self._ranks.splitlines())

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of the text, without truncation."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from self._pieces(texts)

        return arrow_udf(encode_batches, ArrayType(IntegerType()))(text)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the text."""
        return make_text_udf(lambda utf8: len(self._encode(utf8)), LongType())(text)

    def _pieces(self, texts: pa.Array) -> Iterator[pa.Array]:
        chunk, num_tokens = [], 0
        for row_number, text in enumerate(utf8_texts(texts), 1):
            chunk.append(np.array(self._encode(text), np.int32))
            num_tokens += len(chunk[-1])
            if num_tokens >= TOKENS_PER_CHUNK or row_number == len(texts):
                yield pa.array(chunk, pa.list_(pa.int32()))
                chunk, num_tokens = [], 0

    def _encode(self, text: bytes) -> list[int]:
        return (
            [
                *self._encoding.encode_ordinary(text.decode(errors="replace")),
                self.end_of_text,
            ]
            if text
            else []
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._ranks.splitlines())
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
