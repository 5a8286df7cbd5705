"""Find near-duplicate embeddings with an exact range join in a metric space.

For unit vectors, cosine similarity >= t is equivalent to distance <= r = sqrt(2 - 2t). Each vector
is assigned to the Voronoi cell of its nearest pivot and replicated to every lower-numbered cell
that may be within r by the triangle inequality. Every matching pair is therefore compared in
exactly one cell.

Pivot pruning works well on clustered data. Uniformly distributed high-dimensional vectors are
close to every cell boundary, so the exact join becomes quadratic, though tile size stays bounded.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import is_finite
from lexmill.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_lists
from lexmill.llm.batches import with_arrow_columns
from lexmill.llm.links import (
    LINK_SCHEMA,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
    fingerprint,
    summarize_links,
)
from lexmill.llm.tiles import Tiles, map_tiles
from lexmill.plans.scratch import frees_scratch, materialize

_COMPONENTS_PER_BLOCK = 1 << 21
_MIN_PIVOTS = 8
_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 512
_SAMPLES_PER_PIVOT = 4


@frees_scratch
def cosine_join(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 8192,
    max_pivots: int = 1024,
) -> DataFrame:
    """Link all pairs of rows (`vec_id`, `embedding`) with cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (the number of other vectors directly linked),
    `component_id` (the minimum ID in its connected component) and `kept` (whether it has that ID).

    Similarities use double precision. Null vectors, zero vectors and vectors with a null or
    non-finite component never match, nor do vectors of different dimensions. Repeated rows count
    as duplicates. `block_rows` and `max_pivots` bound memory use and do not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}")
    vector = F.col("embedding")
    is_valid = F.forall(vector, is_finite) & F.exists(
        vector, lambda component: component != 0
    )
    members = vectors.select(
        F.col("vec_id").alias("id"),
        fingerprint(vector).alias("fingerprint"),
        F.coalesce(is_valid, F.lit(False)).alias("linkable"),
        vector,
    )
    distinct_df = deduplicate_by_fingerprint(members)
    valid_df = distinct_df.filter("linkable")
    pivots = _select_pivots(
        valid_df, min(max_pivots, _MIN_PIVOTS + valid_df.count() // block_rows)
    )
    block_rows = min(block_rows, 1 + _COMPONENTS_PER_BLOCK // pivots.shape[1])

    assign_cells = partial(
        _assign_cells, pivots=pivots, radius=math.sqrt(2 - 2 * threshold)
    )
    assigned_df = with_arrow_columns(
        valid_df, vector, assign_cells, "home bigint, cells array<bigint>"
    )
    replicated_df = (
        materialize(assigned_df.select("key", "copies", "embedding", "home", "cells"))
        .withColumn("group", F.explode("cells"))
        .withColumn("is_guest", F.col("group") != F.col("home"))
        .drop("home", "cells")
    )
    # One row per pivot, so this is small enough to broadcast.
    block_counts = replicated_df.groupBy("group").agg(
        F.ceil(F.count_if(~F.col("is_guest")) / block_rows).alias("blocks"),
        F.ceil(F.count_if("is_guest") / block_rows).alias("guest_blocks"),
    )
    nonempty_cells = F.broadcast(block_counts.filter(F.col("blocks") > 0))
    compare = partial(_compare_vectors, threshold=threshold)
    links = map_tiles(replicated_df.join(nonempty_cells, "group"), compare, LINK_SCHEMA)
    return assign_duplicate_classes(members, distinct_df, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def _select_pivots(vectors: DataFrame, max_pivots: int) -> np.ndarray:
    """Select up to `max_pivots` unit vectors from a random sample by farthest-first traversal."""
    sample = (
        vectors.orderBy("fingerprint")
        .limit(_SAMPLES_PER_PIVOT * max_pivots)
        .select("embedding")
    )
    candidates = _l2_normalize(
        _to_scaled_matrix(sample.toArrow()["embedding"].combine_chunks())
    )
    max_similarity = np.full(len(candidates), -np.inf)
    selected = []
    while (
        len(selected) < max_pivots
        and max_similarity.min(initial=1) < 1 - _ROUNDING_TOLERANCE
    ):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def _assign_cells(vectors: pa.Array, pivots: np.ndarray, radius: float) -> dict:
    """Return each vector's primary cell (`home`) and all `cells` it must be compared in.

    A path from x to another cell crosses the hyperplane bisecting the two pivots, so its length is
    at least (d(x, other)^2 - d(x, home)^2) / (2 d(home, other)). This tightens the triangle
    inequality bound (d(x, other) - d(x, home)) / 2 for Euclidean space.
    """
    unit_vectors = _l2_normalize(_to_scaled_matrix(vectors))
    n_dims = min(unit_vectors.shape[1], pivots.shape[1])
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    primary_cells, cells = [], []
    for start in range(0, len(unit_vectors), _ROWS_PER_PRODUCT):
        sq_distances = (
            2
            - 2
            * unit_vectors[start : start + _ROWS_PER_PRODUCT, :n_dims]
            @ pivots[:, :n_dims].T
        )
        nearest_pivot = sq_distances.argmin(axis=1)
        margins = sq_distances - sq_distances.min(axis=1, keepdims=True)
        cell_mask = (
            margins <= 2 * radius * pivot_distances[nearest_pivot] + _ROUNDING_TOLERANCE
        )
        cell_mask &= np.arange(len(pivots)) <= nearest_pivot[:, None]
        primary_cells.append(nearest_pivot)
        cells.append(
            to_lists(cell_mask.nonzero()[1], lengths_to_offsets(cell_mask.sum(axis=1)))
        )
    return {"home": np.concatenate(primary_cells), "cells": pa.concat_arrays(cells)}


def _compare_vectors(tiles: Tiles, threshold: float) -> pa.RecordBatch:
    vectors = _to_scaled_matrix(tiles.rows["embedding"])
    lengths = tiles.rows["embedding"].value_lengths().to_numpy()
    unit_vectors = _l2_normalize(vectors)
    sq_norms = np.square(vectors).sum(axis=1)

    def compute_match_mask(left: slice, right: slice) -> np.ndarray:
        is_match = (
            unit_vectors[left] @ unit_vectors[right].T
            >= threshold - _ROUNDING_TOLERANCE
        )
        if left == right:
            np.fill_diagonal(is_match, False)
        # Normalization adds rounding error, so recheck the few candidates on unnormalized vectors.
        candidates = np.flatnonzero(is_match.any(axis=1))
        cosines = vectors[left][candidates] @ vectors[right].T
        cosines /= np.sqrt(np.outer(sq_norms[left][candidates], sq_norms[right]))
        is_match[candidates] = (cosines >= threshold) & (
            lengths[left][candidates, None] == lengths[right]
        )
        return is_match

    return summarize_links(tiles, compute_match_mask)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    rows = offsets_to_row_indices(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
