"""Tests for the compression-based quality classifier on held-out labels and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    DOCS_SCHEMA,
    kept_own_columns,
    create_documents_df,
    prose,
    stored,
    with_clashing_columns,
)
from tests.support import area_under_roc, create_df, records, collect_sorted_tuples
from tillwatch.llm import quality
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.queries import is_held_out, quality_scores
from tillwatch.llm.tables import read_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed, words):
    """Generate synthetic low-quality text by uppercasing prose and inserting exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def sample_scores(spark, data_dir):
    return collect_sorted_tuples(quality_scores(spark, data_dir))


@pytest.fixture(scope="module")
def training(spark):
    docs = create_documents_df(
        spark,
        [(prose if doc_id % 2 else shouted)(doc_id, 150) for doc_id in range(80)]
        + [None, ""],
    )
    edge_case_labels = [
        (80, 0),
        (81, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (999, 0),
    ]
    return docs, create_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(80)), *edge_case_labels],
        LABELS_SCHEMA,
    )


def test_held_out_scores_meet_auc_accuracy_and_calibration_targets(
    sample_scores, data_dir
):
    labels = {row["doc_id"]: row["quality"] for row in stored(data_dir, "labels")}
    assert len(sample_scores) == len(stored(data_dir, "documents"))
    for doc_id, held_out, score, predicted in sample_scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    scores, y_true = np.array(
        [
            (row[2], labels[row[0]])
            for row in sample_scores
            if row[1] and row[0] in labels
        ]
    ).T
    assert area_under_roc(scores, y_true == 1) > 0.97
    assert np.mean((scores >= 0.5) == y_true) > 0.95
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.04)


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_scores, data_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_tuples(quality_scores(spark, str(tmp_path))) == sample_scores


def test_handles_invalid_labels_and_null_empty_duplicate_and_long_texts(
    spark, training
):
    classifier = QualityClassifier.fit(*map(with_clashing_columns, training))
    good_text = prose("new", 150)
    long_text = prose("long", 50_000)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, long_text),
        (3, shouted("new", 150)),
        (4, shouted("long", 50_000)),
    ]
    accepted = classifier.accepted(
        with_clashing_columns(create_df(spark, rows, DOCS_SCHEMA), "score", "quality")
    )
    assert collect_sorted_tuples(accepted, "doc_id", "text") == [
        (None, long_text),
        (1, good_text),
        (1, good_text),
    ]
    assert all(map(kept_own_columns, records(accepted)))
    (null_score,), (empty_score,) = collect_sorted_tuples(
        create_documents_df(spark, [None, ""]).select(classifier.score("text"))
    )
    assert 0 <= null_score == empty_score <= 1
    assert classifier.accepted(create_documents_df(spark, [])).isEmpty()


def test_sampled_examples_respect_per_class_size_limit(training):
    examples = quality._sample_examples(*training, max_examples=20, max_bytes=5000)
    for label in (True, False):
        assert (
            0
            < sum(len(example.text) for example in examples if example.good == label)
            <= 5000
        )


def test_fit_handles_single_class_or_no_labels(spark, training):
    docs, labels = training
    assert (
        QualityClassifier.fit(docs, labels.filter("quality = 1")).accepted(docs).count()
        == docs.count()
    )
    assert set(
        collect_sorted_tuples(
            docs.select(QualityClassifier.fit(docs, labels.limit(0)).score("text"))
        )
    ) == {(0.5,)}
