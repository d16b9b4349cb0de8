"""Test length bucketing against an exhaustive boundary search, and batch packing with token round trips."""

import itertools
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import DOCS_SCHEMA, prose, with_clashing_columns
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm.packing import BucketPacker, optimal_buckets, build_padded_sequences
from tillwatch.llm.queries import packed_batches
from tillwatch.llm.tokens import Tokenizer

TOKEN_COUNTS_SCHEMA = "doc_id bigint, tokens bigint"


def padding(histogram, widths):
    return sum(
        count * (min(width for width in widths if width >= length) - length)
        for length, count in histogram.items()
    )


def assert_valid_packing_plan(rows, packer):
    """Assert that the plan satisfies the packing invariants.

    Each token is assigned exactly once, each sequence uses the smallest bucket that fits, and only the last batch of
    each bucket may be partial.
    """
    documents = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        documents[row["doc_id"], row["n_tokens"], row["copy"]].append(
            (row["start"], row["length"])
        )
        if row["length"]:
            batches[row["batch_id"]].append(row)
    for (_, n_tokens, _), chunks in documents.items():
        starts, lengths = zip(*sorted(chunks))
        assert [*starts, n_tokens] == [0, *itertools.accumulate(lengths)]
    widths = optimal_buckets(
        Counter(row["length"] for row in rows if row["length"]), packer.buckets
    )
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_widths = []
    for batch_rows in batches.values():
        [width] = {row["bucket_length"] for row in batch_rows}
        assert sorted(row["slot"] for row in batch_rows) == list(range(len(batch_rows)))
        assert all(
            row["length"] + row["padding"]
            == width
            == min(w for w in widths if w >= row["length"])
            for row in batch_rows
        )
        assert len(batch_rows) * width <= packer.batch_tokens
        partial_batch_widths += [width] * (
            len(batch_rows) < packer.batch_tokens // width
        )
    assert len(partial_batch_widths) == len(set(partial_batch_widths))


@given(
    st.dictionaries(
        st.integers(1, 4096), st.integers(1, 10**12), min_size=1, max_size=9
    ),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, max_buckets):
    widths = optimal_buckets(histogram, max_buckets)
    candidates = itertools.combinations(histogram, min(max_buckets, len(histogram)) - 1)
    assert len(widths) <= max_buckets and widths == sorted(set(widths))
    assert padding(histogram, widths) == min(
        padding(histogram, [*boundaries, max(histogram)]) for boundaries in candidates
    )


def test_packs_sample_documents_with_low_padding(spark, data_dir):
    rows = records(packed_batches(spark, data_dir))
    assert_valid_packing_plan(rows, BucketPacker())
    assert sum(row["padding"] for row in rows) < 0.06 * sum(
        row["length"] for row in rows
    )


def test_handles_length_skew_duplicates_nulls_and_long_documents(spark):
    token_counts = [(i, 7 if i % 2 else i % 45) for i in range(600)]
    token_counts += [
        (1, 7),
        (1, 7),
        (None, 5),
        (None, 5),
        (700, None),
        (701, -4),
        (702, 10_000),
    ]
    docs = with_clashing_columns(
        create_df(spark, token_counts, TOKEN_COUNTS_SCHEMA),
        "length",
        "copy",
        "n_tokens",
    )
    packer = BucketPacker(max_length=32, buckets=4, batch_tokens=100)
    plan_df = packer.plan(docs, col("tokens"))
    rows = records(plan_df)
    assert_valid_packing_plan(rows, packer)
    assert Counter(row["doc_id"] for row in rows if row["start"] == 0) == Counter(
        doc_id for doc_id, _ in token_counts
    )
    assert {
        (row["length"], row["batch_id"])
        for row in rows
        if row["doc_id"] in (0, 700, 701)
    } == {(0, None)}
    assert collect_sorted_tuples(
        packer.plan(docs.repartition(7), col("tokens"))
    ) == collect_sorted_tuples(plan_df)


def test_padded_sequences_round_trip_to_original_tokens(spark):
    tokenizer = Tokenizer()
    texts = [
        (0, "Hello world"),
        (0, "Hello world"),
        (1, prose(1, 300)),
        (None, "<|endoftext|> 🙂"),
        (3, None),
        (4, ""),
    ]
    docs = create_df(spark, texts, DOCS_SCHEMA)
    token_ids = dict(
        collect_sorted_tuples(docs.select("doc_id", tokenizer.ids("text")))
    )
    assert (
        token_ids[0] == [15496, 995, tokenizer.end_of_text]
        and token_ids[3] == token_ids[4] == []
    )
    plan_df = BucketPacker(max_length=64, buckets=2, batch_tokens=256).plan(
        docs, tokenizer.count("text")
    )
    restored = defaultdict(list)
    for row in sorted(
        records(build_padded_sequences(plan_df, docs, tokenizer)),
        key=lambda row: row["start"],
    ):
        assert (
            row["input_ids"][row["length"] :]
            == [tokenizer.end_of_text] * row["padding"]
        )
        restored[row["doc_id"], row["copy"]] += row["input_ids"][: row["length"]]
    assert restored == {
        (0, 0): token_ids[0],
        (0, 1): token_ids[0],
        (1, 0): token_ids[1],
        (None, 0): token_ids[None],
    }


def test_counts_all_tokens_in_long_whitespace_and_single_letter_runs(spark):
    tokenizer = Tokenizer()
    texts = [" " * 2_000_000 + "x", "\n" * 2_000_000, "a" * 2_000_000]
    counts_df = create_df(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", tokenizer.count("text")
    )
    # Each token encodes one space, two newlines or four "a" characters, and each text gets an end-of-text token.
    assert collect_sorted_tuples(counts_df) == [
        (0, 2_000_001),
        (1, 1_000_001),
        (2, 500_001),
    ]


def test_batch_tokenization_peak_memory_is_below_output_size(monkeypatch):
    texts = pa.array(["Hello world" + " again" * 997] * 2000 + [None, ""])
    tokenizer = Tokenizer()
    expected = tokenizer._encode(texts[0].as_py().encode())
    monkeypatch.setattr(F, "arrow_udf", lambda func, return_type: func)
    tracemalloc.start()
    try:
        chunks = list(tokenizer.ids([texts]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    token_ids = pa.concat_arrays(chunks)
    assert token_ids.equals(
        pa.array([expected] * 2000 + [[], []], pa.list_(pa.int32()))
    )
    assert max(peak_bytes, *(chunk.nbytes for chunk in chunks)) < token_ids.nbytes / 4


def test_empty_input(spark):
    assert (
        BucketPacker()
        .plan(create_df(spark, [], TOKEN_COUNTS_SCHEMA), col("tokens"))
        .isEmpty()
    )


def test_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="room"):
        BucketPacker(max_length=100, batch_tokens=99)
