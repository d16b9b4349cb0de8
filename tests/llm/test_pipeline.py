"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import re

import corpus_pipeline
from tests.llm.support import (
    DOCS_SCHEMA,
    kept_own_columns,
    prose,
    stored,
    with_clashing_columns,
    reference_words,
)
from tests.support import create_df, records
from tillwatch.llm.tables import read_documents
from tillwatch.llm.tokens import Tokenizer
from tillwatch.workspace import materialize

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"


def run_stages(spark, docs, data_dir):
    outputs, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs.append(records(docs))
    return outputs


def ids(rows):
    return sorted((row["doc_id"] for row in rows), key=str)


def test_each_stage_transforms_sample_documents(spark, data_dir):
    accepted, deduplicated, redacted, mixed, packed = run_stages(
        spark, read_documents(spark, data_dir), data_dir
    )
    good_ids, bad_ids = (
        {row["doc_id"] for row in stored(data_dir, "labels") if row["quality"] == label}
        for label in (1, 0)
    )
    assert len(good_ids.intersection(ids(accepted))) > 0.97 * len(good_ids)
    assert len(bad_ids.intersection(ids(accepted))) < 0.15 * len(bad_ids)
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        < len({row["text"] for row in accepted})
        < len(accepted)
    )

    assert ids(redacted) == ids(deduplicated)
    pii_pattern = re.compile(r"\w@\w|\+1 \(")
    assert any(pii_pattern.search(row["text"]) for row in deduplicated)
    assert all(
        row["n_chars"] == len(row["text"]) and not pii_pattern.search(row["text"])
        for row in redacted
    )

    words_before, words_after = (
        sum(len(reference_words(row["text"])) for row in rows)
        for rows in (redacted, mixed)
    )
    assert set(ids(mixed)) < set(ids(redacted)) and len(set(ids(mixed))) < len(mixed)
    assert abs(words_after - words_before) < 0.02 * words_before
    assert ids(row for row in packed if row["start"] == 0) == ids(mixed)


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(spark, tmp_path):
    # The email address is synthetic.
    texts = [None, "", "write to ann@mail.test", prose("long", 40_000), "twice"]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = with_clashing_columns(
        create_df(spark, [*rows, rows[4], (None, "no id", "en", None, 0)], DOCUMENTS)
    )
    create_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    accepted, *_, mixed, packed = run_stages(spark, docs, str(tmp_path))
    assert (
        len(accepted) == 7
        and ids(mixed) == [0, 2, 3, 4, None]
        and all(map(kept_own_columns, mixed))
    )
    assert ("write to [EMAIL]", 16) in [(row["text"], row["n_chars"]) for row in mixed]
    assert ids(row for row in packed if row["start"] == 0) == ids(mixed)


def test_packed_batches_contain_tokens_of_redacted_texts(spark):
    # The email address is synthetic.
    texts = [(1, "write to ann@mail.test")] * 2 + [
        (2, prose("long", 2000)),
        (None, "one"),
        (None, "two"),
        (3, None),
    ]
    redacted, tokenizer = (
        corpus_pipeline.redact_personal_data(
            spark, create_df(spark, texts, DOCS_SCHEMA), ""
        ),
        Tokenizer(),
    )
    redacted, tokens_by_doc = materialize(redacted, "redacted"), {}
    for row in sorted(
        records(corpus_pipeline.pack_batches(spark, redacted, "")),
        key=lambda row: row["start"],
    ):
        padded_ids = row["input_ids"] or []
        assert padded_ids[row["length"] :] == [tokenizer.end_of_text] * (
            row["padding"] or 0
        )
        tokens_by_doc.setdefault((row["doc_id"], row["copy"]), []).extend(
            padded_ids[: row["length"]]
        )
    expected = [
        tuple(row) for row in redacted.select("doc_id", tokenizer.ids("text")).collect()
    ]
    assert sorted(
        ((doc_id, tokens) for (doc_id, _), tokens in tokens_by_doc.items()), key=str
    ) == sorted(expected, key=str)


def test_handles_empty_input(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS), ("labels", LABELS_SCHEMA)):
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
