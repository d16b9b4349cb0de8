"""Test source mixing against an iterative water-filling reference implementation."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    kept_own_columns,
    prose,
    uses_python_udf,
    stored,
    with_clashing_columns,
    reference_words,
)
from tests.support import create_df, records, collect_sorted_tuples
from tillwatch.llm.mixing import Mixture, cyclic_weights
from tillwatch.llm.queries import source_mix, standard_mixture

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def water_filling_targets(sizes, weights, budget, max_epochs=3):
    targets = {}
    while len(targets) < len(sizes):
        remaining_sources = [source for source in sizes if source not in targets]
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in remaining_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weights[source] for source in remaining_sources
        }
    return targets


def check_standard_mix(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_filling_targets(
        sizes,
        dict(zip(sorted_sources, itertools.cycle([1, 2, 3]))),
        sum(sizes.values()),
    )
    for source, source_rows in by_source.items():
        epochs = targets[source] / max(sizes[source], 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert math.floor(epochs) <= row["repeats"] <= math.ceil(epochs) <= 3
            assert row["taken"] == row["repeats"] * row["size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
    return {source: targets[source] / max(sizes[source], 1) for source in sizes}


@pytest.fixture(scope="module")
def skewed(spark):
    sources = (
        ["hot"] * 400
        + [f"s{i:02d}" for i in range(30) for _ in range(i + 1)]
        + ["Z", "é", "", None]
    )
    rows = [(i, source, prose(i, 1 + i % 40)) for i, source in enumerate(sources)]
    edge_cases = [
        rows[0],
        rows[0],
        (None, "hot", "no id"),
        (-1, "wordless", None),
        (-2, "wordless", " "),
        (-3, "hot", prose(0, 9000)),
    ]
    return with_clashing_columns(
        create_df(spark, rows + edge_cases, DOCS_SCHEMA), "weight", "target"
    )


def test_sample_documents_mix_matches_reference(spark, data_dir):
    mix_df = source_mix(spark, data_dir)
    expected_sizes = sorted(
        (row["doc_id"], len(reference_words(row["text"])))
        for row in stored(data_dir, "documents")
    )
    assert collect_sorted_tuples(
        mix_df, "doc_id", "size"
    ) == expected_sizes and not uses_python_udf(mix_df)
    check_standard_mix(records(mix_df))


@pytest.mark.usefixtures("tiny_slices")
def test_epoch_caps_cascade_on_skewed_sources_and_mix_matches_allocation(skewed):
    allocations = records(standard_mixture(skewed).allot(skewed))
    epochs = check_standard_mix(allocations)
    assert epochs[None] == epochs["s02"] == 3 and epochs["hot"] < 1
    assert any(1 < value < 3 for value in epochs.values())
    mixed_rows = records(standard_mixture(skewed).mix(skewed.repartition(5)))
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        row["doc_id"] for row in allocations for _ in range(row["repeats"])
    )
    assert all(map(kept_own_columns, mixed_rows))


def test_invalid_weights_allocate_zero_and_excess_budget_is_capped(spark):
    docs = create_df(
        spark, [(i, "abcde"[i % 5], "two words") for i in range(50)], DOCS_SCHEMA
    )
    weights_df = create_df(
        spark,
        [("a", 1.0), ("b", 0.0), ("c", None), ("d", math.nan), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    allocations_df = Mixture(weights_df, max_epochs=2.5, budget=1e9).allot(docs)
    assert collect_sorted_tuples(allocations_df.groupBy("source").sum("taken")) == [
        ("a", 50),
        ("b", 0),
        ("c", 0),
        ("d", 0),
        ("e", 0),
    ]


def test_empty_input(spark):
    docs = create_df(spark, [], DOCS_SCHEMA)
    assert Mixture(cyclic_weights(docs, [1])).allot(docs).isEmpty()
