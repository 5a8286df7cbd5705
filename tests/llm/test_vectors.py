"""Tests for the embedding cosine similarity join against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm import vectors
from tests.llm import made_up
from tests.support import table

SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a, b):
    if (
        not a
        or not b
        or len(a) != len(b)
        or None in a + b
        or not all(map(math.isfinite, a + b))
    ):
        return -2
    a, b = ([x / 2 ** math.frexp(max(map(abs, v)))[1] for x in v] for v in (a, b))
    sq_norm_product = math.sumprod(a, a) * math.sumprod(b, b)
    return math.sumprod(a, b) / math.sqrt(sq_norm_product) if sq_norm_product else -2


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    background = rng.normal(size=(200, 4))
    cluster = rng.normal([3, 0, 1, 0], 0.5, (120, 4))
    at_threshold = [[1.0, 0, 0, 0, 0], [9.0, 3, 3, 1, 0], [0.0, 0, 0, 0, 1]]
    invalid = [
        None,
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 1, 1],
    ]
    extreme = [[math.inf, 1, 1, 1], [1e300, 1e300], [1e-300, 1e-300], [1.0, 1, 0]]
    points = [*background.tolist(), *cluster.tolist(), *[cluster[0].tolist()] * 100]
    points += at_threshold + invalid + extreme
    rows = list(zip(rng.permutation(len(points)).tolist(), points))
    return [*rows, rows[3], (None, points[5])]


@pytest.mark.parametrize(
    ("session", "block_rows"), [("scattered", 12), ("spark", 2048)]
)
def test_cosine_join_matches_brute_force(request, rows, session, block_rows):
    embeddings_df = table(request.getfixturevalue(session), SCHEMA, rows).repartition(3)
    embeddings_df = made_up.with_conflicting_columns(
        embeddings_df, "home", "cells", "kept"
    )
    actual = vectors.cosine_join(embeddings_df, block_rows=block_rows).collect()
    index_pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in index_pairs
        if cosine_similarity(rows[i][1], rows[j][1]) >= 0.9
    ]
    expected = made_up.compute_equivalence_classes(
        [vec_id for vec_id, _ in rows], edges
    )
    assert Counter((r.vec_id, r.component_id, r.n_links) for r in actual) == Counter(
        expected
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_link_counts_are_exact_for_large_dense_cluster(spark):
    points = np.random.default_rng(3).normal([4, 0, 0], 0.9, (12_000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    expected = [np.count_nonzero(points @ point >= 0.995) - 1 for point in points]
    result_df = vectors.cosine_join(
        table(spark, SCHEMA, enumerate(points.tolist())), 0.995
    )
    assert [row.n_links for row in result_df.orderBy("vec_id").collect()] == expected


def test_only_vectors_near_cell_boundary_are_replicated():
    points = pa.array([[0.0, 1, 0.1], [0.9, 1, 0], [1, 0.9, 0], [0.9, 0.9, 1]])
    assignments = vectors._assign_cells(points, np.eye(3), math.sqrt(0.2))
    assert assignments["home"].tolist() == [1, 1, 0, 2]
    assert assignments["cells"].to_pylist() == [[1], [0, 1], [0], [0, 1, 2]]


@pytest.mark.parametrize("given", [[], [(7, None)]])
def test_empty_or_null_input_produces_no_links(spark, given):
    actual = vectors.cosine_join(table(spark, SCHEMA, given)).collect()
    assert actual == [(vec_id, 0, vec_id, True) for vec_id, _ in given]
