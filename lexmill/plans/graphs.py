"""Algorithms for undirected graphs represented as edge lists (`a`, `b`)."""

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import drop_materialized, frees_scratch, materialize

_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000
_MIN_TASKS = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (`a`, `b`) into two rows (`node`, `neighbour`), keeping other columns."""
    directed_edges = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    return edges.select("*", F.inline(directed_edges)).drop("a", "b")


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each integer `node` in `edges` with its `component`, the ID of a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    minimum-hash node that any task can reach from it. Rehashing in every step shrinks the graph by
    a constant factor regardless of topology, so long chains take a logarithmic number of steps.
    """
    mappings = []
    edges = materialize(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    for step in count():
        hashes = {
            f"hash_{endpoint}": F.xxhash64(F.lit(step), endpoint) for endpoint in "ab"
        }
        # Coalesce because larger partitions let each task contract more of the graph.
        mapping = materialize(
            edges.coalesce(_MIN_TASKS + edges.count() // _EDGES_PER_TASK)
            .withColumns(hashes)
            .mapInArrow(_find_local_roots, "node bigint, root bigint, root_hash bigint")
            .groupBy("node")
            .agg(F.min_by("root", "root_hash").alias("component"))
        )
        mappings.append(mapping)
        relabelled = skew_join(edges, mapping.toDF("a", "new_a"), "a")
        contracted = materialize(
            skew_join(relabelled, mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        drop_materialized(edges)
        edges = contracted
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find, where `roots[i]` is the smallest node connected to i."""
    while (roots[a] != roots[b]).any():
        roots = roots.copy()
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its component's minimum-hash node within each bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        all_hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
        hashes, first_idx, endpoints = np.unique(
            all_hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["a"], edges["b"]])[first_idx]
        roots = merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "root_hash": hashes[roots]}
        )
