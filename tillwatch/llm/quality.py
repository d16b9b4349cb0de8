"""A compression-based document quality classifier.

One Zstandard dictionary is trained on good examples and one on bad ones. A text's margin is how many bytes the good
dictionary saves over the bad one, per byte of text. Texts are compressed in chunks of about a kilobyte, because a long
text would mostly back-reference itself instead of the dictionary, and its margin would shrink with its length.

The margin is converted to a probability by Platt scaling on out-of-fold examples. Highly repetitive text compresses
almost completely under both dictionaries, and very short text under neither. Both have a margin near zero, so the
calibration also uses the compression ratio as a feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tillwatch.llm.words import make_text_udf, utf8_texts
from tillwatch.workspace import materialize

CHUNK_BYTES = 1024
MIN_TRAINING_BYTES = 16 * CHUNK_BYTES
COMPRESSION_LEVEL = 3
NUM_FOLDS = 4
# Segment and match lengths for dictionary training. Setting them explicitly skips the trainer's parameter search.
SEGMENT_BYTES, MATCH_BYTES = 256, 8
RIDGE_PENALTY = 1e-4
NEWTON_STEPS = 50


class TrainingExample(NamedTuple):
    """A labelled text with its sample weight: the number of labelled texts of its class that it represents."""

    text: bytes
    good: bool
    weight: float


class CompressionDictionaries:
    """Zstandard dictionaries for the good and bad classes, used to compute compression features."""

    def __init__(
        self, examples: Sequence[TrainingExample], dictionary_bytes: int
    ) -> None:
        self.good = _train_dictionary(
            [example.text for example in examples if example.good], dictionary_bytes
        )
        self.bad = _train_dictionary(
            [example.text for example in examples if not example.good], dictionary_bytes
        )

    def evidence(self, text: bytes) -> tuple[float, float]:
        """Return the margin and the compression ratio. Empty text has margin 0 and ratio 1."""
        if not text:
            return 0.0, 1.0
        chunks = _pieces(text)
        good_size, bad_size = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        )
        return (bad_size - good_size) / len(text), min(
            good_size, bad_size, len(text)
        ) / len(text)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        ]


@dataclass(frozen=True)
class QualityClassifier:
    """Scores quality using only the bytes of the full text.

    Null text is scored as empty, and identical texts get identical scores. Rows are processed independently, so
    duplicate rows and other columns are preserved regardless of names or nulls. Empty input gives empty output.
    """

    dictionaries: CompressionDictionaries
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        max_bytes: int = 8 * 2**20,
        dictionary_bytes: int = 2**16,
    ) -> QualityClassifier:
        """Train on ``text`` from ``docs`` and ``quality`` (1 or 0) from ``labels``, joined on ``doc_id``.

        Only a deterministic sample is collected to the driver: at most ``max_examples`` untruncated texts and
        ``max_bytes`` per class. Null, unknown and conflicting labels are ignored. With no usable labels, every score
        is 0.5.
        """
        examples = _sample_examples(docs, labels, max_examples, max_bytes)
        # Assign folds by text hash so that duplicates of a held-out example cannot leak into the dictionary.
        folds = [zlib.crc32(example.text) % NUM_FOLDS for example in examples]
        fold_dictionaries = [
            CompressionDictionaries(
                [example for example, fold in zip(examples, folds) if fold != held_out],
                dictionary_bytes,
            )
            for held_out in range(NUM_FOLDS)
        ]
        features = [
            fold_dictionaries[fold].evidence(example.text)
            for example, fold in zip(examples, folds)
        ]
        return cls(
            CompressionDictionaries(examples, dictionary_bytes),
            _calibrate(features, examples),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality."""
        return make_text_udf(self._probability, DoubleType())(text)

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to the rows whose ``text`` scores at least ``min_score``."""
        return docs.filter(self.score("text") >= min_score)

    def _probability(self, text: bytes) -> float:
        return float(
            _logistic(
                np.dot(self.coefficients, (1.0, *self.dictionaries.evidence(text)))
            )
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[TrainingExample]:
    """Collect a weighted sample of each class. Ids are sampled first so that only the sampled texts are shuffled."""
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = materialize(
        mean_labels.filter(col("quality").isin(0, 1)).join(docs, "doc_id", "left_semi"),
        "labels",
    )
    id_hash = xxhash64("doc_id")
    bad_sample, good_sample = (
        valid_labels.filter(col("quality") == label)
        .orderBy(id_hash)
        .limit(max_examples)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(bad_sample.union(good_sample)), "doc_id"
    )
    text_bytes = coalesce(octet_length("text"), lit(0))
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("quality").orderBy(id_hash, "text")
    )
    capped_docs = (
        sampled_docs.filter(text_bytes <= max_bytes)
        .distinct()
        .withColumn("bytes", cumulative_bytes)
        .filter(col("bytes") <= max_bytes)
    )
    table = capped_docs.toArrow().sort_by(
        [("quality", "ascending"), ("bytes", "ascending")]
    )
    classes = table["quality"].to_pylist()
    class_counts = dict(valid_labels.groupBy("quality").count().collect())
    weights = {
        label: class_counts[label] / classes.count(label) for label in set(classes)
    }
    return [
        TrainingExample(text, label == 1, weights[label])
        for text, label in zip(utf8_texts(table["text"]), classes)
    ]


def _pieces(text: bytes) -> list[bytes]:
    num_chunks = max(1, round(len(text) / CHUNK_BYTES))
    return [
        text[len(text) * index // num_chunks : len(text) * (index + 1) // num_chunks]
        for index in range(num_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there is too little training data."""
    chunks = [chunk for text in dict.fromkeys(texts) for chunk in _pieces(text)]
    if sum(map(len, chunks)) < MIN_TRAINING_BYTES:
        return b"".join(chunks)[-dictionary_bytes:]
    return zstandard.train_dictionary(
        dictionary_bytes,
        chunks,
        k=SEGMENT_BYTES,
        d=MATCH_BYTES,
        level=COMPRESSION_LEVEL,
    ).as_bytes()


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(
    features: Sequence[tuple[float, float]], examples: Sequence[TrainingExample]
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps. Platt's smoothed targets prevent divergence on separable data."""
    design_matrix = np.array([(1.0, *values) for values in features]).reshape(-1, 3)
    is_good = np.array([example.good for example in examples], bool)
    weights = np.array([example.weight for example in examples])
    weights *= len(weights) / max(weights.sum(), 1)
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        scores = _logistic(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (weights * (scores - targets))
            + RIDGE_PENALTY * coefficients
        )
        hessian = (
            design_matrix.T * weights * scores * (1 - scores)
        ) @ design_matrix + RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return tuple(coefficients.tolist())
