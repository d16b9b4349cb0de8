"""Graph algorithms using joins and aggregations. Each pass is written to the shared folder to truncate lineage."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.workspace import materialize, release

# Searching for long chains costs about as much as this many peeling passes, so it only runs at this interval.
PEELS_PER_CHAIN_SEARCH = 12
# Maximum number of Arrow edge batches that a task searches for components at a time.
BATCHES_PER_SEARCH = 100
# The task count is reduced as the graph shrinks, so each task still has enough edges to merge nodes locally.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node of its ``component``.

    Each pass contracts the graph by merging every node into a nearby one, chosen by pseudo-random priority (based on
    Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018). The number of passes
    grows with the logarithm of component size rather than with chain length. High-degree nodes are handled by partial
    aggregation instead of adjacency lists. Nodes that have only self-loops are excluded.
    """
    edges = _to_star_graph(edges, seed=0)
    label_mappings = []
    while edge_count := edges.count():
        label_mappings.append(
            materialize(_merge_step(edges, seed=len(label_mappings)), "merges")
        )
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
        contracted = _to_star_graph(
            relabeled,
            seed=len(label_mappings),
            tasks=math.ceil(edge_count / EDGES_PER_TASK),
        )
        release(edges)
        edges = contracted
    labels = label_mappings[-1] if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings[:-1]):
        labels = _relabel_nodes(mapping, "label", labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    components = materialize(
        lookup_join(labels, component_ids, "label").select("node", "component"),
        "components",
    )
    release(edges, *label_mappings)
    return components


def two_core(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return the distinct edges of a bipartite graph's 2-core by repeatedly removing nodes of degree less than two.

    Adds ``left_links`` and ``right_links``, the degree of each endpoint in the remaining graph.
    """
    columns = edges.columns
    is_leaf_edge = least("left_links", "right_links") < 2
    to_release = []
    for iteration in itertools.count(1):
        with_degrees = edges
        for endpoint, degree_col in ((left, "left_links"), (right, "right_links")):
            with_degrees = lookup_join(
                with_degrees,
                edges.groupBy(endpoint).agg(count("*").alias(degree_col)),
                endpoint,
            )
        with_degrees = materialize(with_degrees, "links")
        release(*to_release)
        to_release = [with_degrees]
        if with_degrees.filter(is_leaf_edge).isEmpty():
            return with_degrees
        if iteration % PEELS_PER_CHAIN_SEARCH == 0:
            with_degrees = _prune_dangling_chains(with_degrees, left, right)
        edges = with_degrees.filter(~is_leaf_edge).select(*columns)


def find_local_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Map each node in ``range(node_count)`` to the smallest node reachable through a task's edges ``(a, b)``."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _prune_dangling_chains(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Remove all unbranched chains that end in a leaf. Peeling would only shorten them by one edge per pass."""
    left_node, right_node = (
        concat(lit(f"{endpoint}:"), col(endpoint).cast("string"))
        for endpoint in (left, right)
    )
    unbranched = edges.filter(greatest("left_links", "right_links") <= 2)
    chains = connected_components(
        unbranched.select(left_node.alias("a"), right_node.alias("b"))
    )
    chain_edges = unbranched.withColumn("node", left_node).join(chains, "node")
    leaf_edges = chain_edges.filter(least("left_links", "right_links") == 1)
    return edges.join(
        chain_edges.join(leaf_edges, "component", "left_semi"),
        [left, right],
        "left_anti",
    )


def _to_star_graph(edges: DataFrame, seed: int, tasks: int | None = None) -> DataFrame:
    """Rewrite each task-local component as a star rooted at its first node by priority, preserving connectivity.

    Like a combiner, this is only an optimization: it saves the final passes once the graph fits in a few partitions.
    """
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    ranked = canonical_edges.distinct().select(
        "a",
        "b",
        *(_priority(endpoint, seed).alias(f"{endpoint}_priority") for endpoint in "ab"),
    )
    ranked = ranked.coalesce(tasks) if tasks else ranked
    return materialize(
        ranked.mapInArrow(_build_local_stars, canonical_edges.schema), "edges"
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in itertools.batched(batches, BATCHES_PER_SEARCH):
        edges = pa.Table.from_batches(group)
        endpoints = pa.chunked_array(
            edges["a"].chunks + edges["b"].chunks
        ).combine_chunks()
        order = np.argsort(np.concatenate([edges["a_priority"], edges["b_priority"]]))
        # Index the nodes in priority order so the smallest index can represent each local component.
        encoded = endpoints.take(order).dictionary_encode()
        a, b = np.split(encoded.indices.to_numpy()[np.argsort(order)], 2)
        root = find_local_roots(a, b, len(encoded.dictionary))
        leaves = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch(
            {
                "a": encoded.dictionary.take(root[leaves]),
                "b": encoded.dictionary.take(leaves),
            }
        )


def _priority(endpoint: str, seed: int) -> Column:
    return xxhash64(lit(seed), endpoint)


def _merge_step(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the first by priority among itself and its neighbours, then apply one pointer-jumping step."""
    min_endpoint = least(
        *(
            struct(
                _priority(endpoint, seed).alias("priority"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    parents = candidates.groupBy("node").agg(
        min_by("offer.id", "offer.priority").alias("label")
    )
    return _relabel_nodes(parents, "label", parents)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving nodes without a label unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    return (
        lookup_join(df, mapping, column)
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
