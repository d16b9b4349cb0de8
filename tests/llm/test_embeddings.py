"""Test embedding grouping against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_components, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples
from tillwatch.llm.embeddings import HyperplaneSearch

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def table(spark, vectors):
    return create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)


def generate_vector_pairs(cosine, num_pairs, seed):
    """Generate vectors where rows 2i and 2i + 1 have the given cosine similarity."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_pairs, 64, 2))
    )[0]
    return np.stack(
        [bases[..., 0], bases @ [cosine, math.sqrt(1 - cosine**2)]], axis=1
    ).reshape(-1, 64)


def test_groups_match_brute_force_for_dense_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(64) + np.linspace(0.02, 0.3, 200)[
        :, None
    ] * rng.standard_normal((200, 64))
    chain = np.zeros((8, 64))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(8) / 4), np.sin(np.arange(8) / 4)
    vectors = np.vstack(
        [
            rng.standard_normal((100, 64)),
            cluster,
            chain,
            np.repeat(cluster[[0, -1]], 40, axis=0),
            3 * chain[:1],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]
    search = HyperplaneSearch(block_rows=32, recall=0.999999)
    assert collect_sorted_tuples(search.groups(table(spark, vectors))) == expected


def test_groups_large_near_duplicate_cluster_without_all_pairs_tiling(
    spark, monkeypatch
):
    tiled_dfs = []
    original_sort = type(spark.range(0)).sortWithinPartitions
    monkeypatch.setattr(
        type(spark.range(0)),
        original_sort.__name__,
        lambda df, *cols: tiled_dfs.append(df) or original_sort(df, *cols),
    )
    rng = np.random.default_rng(0)
    near_duplicates = rng.standard_normal(64) + 0.05 * rng.standard_normal((3000, 64))
    search = HyperplaneSearch(block_rows=100)
    groups = collect_sorted_tuples(
        search.groups(
            table(spark, np.vstack([near_duplicates, rng.standard_normal((500, 64))]))
        )
    )
    assert [group[1:3] for group in groups] == [(2999, 0)] * 3000 + [
        (0, vec_id) for vec_id in range(3000, 3500)
    ]
    num_tables, _ = search.layout(len(groups))
    assert 0 < sum(df.count() for df in tiled_dfs) < 2 * num_tables * len(groups)


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    vectors = np.vstack(
        [
            generate_vector_pairs(0.9501, 1000, seed=1),
            generate_vector_pairs(0.9499, 200, seed=2),
        ]
    )
    link_counts = [
        count
        for _, count in collect_sorted_tuples(
            HyperplaneSearch().groups(table(spark, vectors)), "vec_id", "n_links"
        )
    ]
    assert (
        np.mean(link_counts[:2000]) >= 0.99
        and max(link_counts) == 1
        and not any(link_counts[2000:])
    )


def test_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTORS_SCHEMA
        ),
        "digest",
        "n_links",
    )
    expected_invalid = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(len(invalid_vectors)))
    ]
    expected_valid = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
    ]
    assert (
        collect_sorted_tuples(HyperplaneSearch().groups(vectors_df))
        == expected_invalid + expected_valid
    )


def test_empty_input(spark):
    assert HyperplaneSearch().groups(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_layout_meets_recall_and_bucket_size_targets_at_any_scale(vectors):
    num_tables, num_planes = HyperplaneSearch().layout(vectors)
    assert vectors / 2**num_planes <= 128
    assert (1 - (1 - math.acos(0.95) / math.pi) ** num_planes) ** num_tables <= 0.001
