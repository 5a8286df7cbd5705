"""Embeddings for frequent terms, where terms used in similar contexts have similar vectors.

A term's vector is a seeded random projection of its positive pointwise mutual information (PMI)
with all other terms. Vectors stay in a DataFrame and are hashed into buckets. Each bucket pair is
one tile of an exact nearest-neighbor search: memory is bounded, and the work is quadratic in the
vocabulary size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, TermRules, explode_sliding_windows
from lexmill.operators import meetings
from lexmill.plans.ordered import top_k
from lexmill.plans.scratch import frees_scratch, materialize

_CONTEXT_SMOOTHING = 0.75
_MAX_BUCKET_GROWTH = 64
_TERMS_PER_PRODUCT = 1024
_VECTOR_SLICE_SCHEMA = pa.schema(
    {"term": pa.string(), "first_column": pa.int32(), "cells": pa.binary()}
)


@dataclass(frozen=True)
class EmbeddingConfig:
    """Embedding settings. A frequent term occurs at least `min_count` times, at any corpus size.

    A bucket holds about `bucket_terms` terms, or up to 64 times as many once there are enough tiles
    for all cores. Larger buckets use more memory and shuffle less data; the result is the same.
    """

    min_count: int = 10
    reach: int = 4
    dimensions: int = 512
    bucket_terms: int = 1024
    seed: int = 0


DEFAULT_EMBEDDING_CONFIG = EmbeddingConfig()


@frees_scratch
def related_terms(
    lines: DataFrame,
    k: int = 10,
    embedding: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `k` nearest neighbors of each frequent `term` that co-occurs with another term.

    Neighbors are ranked by exact cosine `similarity`, with ties broken by ascending term.
    """
    vectors = materialize(term_vectors(lines, embedding, rules))
    spark = lines.sparkSession
    buckets_for_size = max(math.ceil(vectors.count() / embedding.bucket_terms), 1)
    buckets_for_cores = math.isqrt(2 * spark.sparkContext.defaultParallelism) + 1
    n_buckets = max(
        min(buckets_for_size, buckets_for_cores),
        math.ceil(buckets_for_size / _MAX_BUCKET_GROWTH),
    )
    bucket = F.pmod(F.xxhash64("term"), F.lit(n_buckets))
    schema = "term string, related_term string, similarity double"
    candidates = (
        meetings.replicate_to_tiles(vectors.withColumn("bucket", bucket), n_buckets)
        .groupBy(*meetings.TILE_KEYS)
        .applyInArrow(lambda tile: _search_tile(tile, k), schema)
    )
    neighbors = top_k(
        candidates, ["term"], [F.desc("similarity"), "related_term"], k, "related_rank"
    )
    return neighbors.select("term", "related_rank", "related_term", "similarity")


def term_vectors(
    lines: DataFrame,
    embedding: EmbeddingConfig = DEFAULT_EMBEDDING_CONFIG,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute a unit `vector` for each frequent `term`, packed as 16-bit floats.

    Context terms that hash to the same dimension share a bucket. The tile that sums their
    co-occurrences with a term can therefore compute that vector component in full, so no pair is
    shuffled twice.
    """

    def hash_term(term: Column | str) -> Column:
        return F.xxhash64(F.lit(embedding.seed), term)

    def hash_to_dimension(term: Column | str) -> Column:
        return F.pmod(hash_term(term), F.lit(embedding.dimensions)).cast("int")

    tokenized = materialize(lines.select(rules.terms("text").alias("terms")))
    n_buckets = min(
        meetings.estimate_bucket_count(tokenized, embedding.reach), embedding.dimensions
    )
    marginals = materialize(_marginal_counts(tokenized, embedding))
    smoothed_total = marginals.agg(
        F.sum(F.col("margin") ** _CONTEXT_SMOOTHING)
    ).first()[0]
    vocabulary = marginals.withColumns(
        {
            "sign": F.signum(hash_term("term")).cast("byte"),
            "column": hash_to_dimension("term"),
            "bucket": hash_to_dimension("term") % n_buckets,
        }
    )
    width = math.ceil(embedding.dimensions / n_buckets)

    def project_tile(blocks: pa.Table, tile_vocabulary: pa.Table) -> pa.Table:
        if not len(blocks):
            return _VECTOR_SLICE_SCHEMA.empty_table()
        return _project(
            meetings.merge_cooccurrence_blocks(blocks),
            tile_vocabulary,
            smoothed_total,
            n_buckets,
            width,
        )

    def assemble_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["pieces"].value_parent_indices()
            slices = batch["pieces"].flatten()
            components = np.frombuffer(
                b"".join(slices.field("cells").to_pylist()), np.float32
            )
            vectors = np.zeros((len(batch), width, n_buckets), np.float32)
            first_columns = slices.field("first_column").to_numpy()
            vectors[rows.to_numpy(), :, first_columns] = components.reshape(-1, width)
            vectors = vectors.reshape(len(batch), -1)[:, : embedding.dimensions]
            packed = [
                vector.tobytes() for vector in _l2_normalize(vectors).astype(np.float16)
            ]
            yield pa.record_batch({"term": batch["term"], "vector": packed})

    return (
        meetings.build_cooccurrence_blocks(
            tokenized, embedding.reach, hash_to_dimension, n_buckets
        )
        .groupBy("tile")
        .cogroup(meetings.replicate_to_tiles(vocabulary, n_buckets).groupBy("tile"))
        .applyInArrow(project_tile, "term string, first_column int, cells binary")
        .repartition("term")
        .groupBy("term")
        .agg(F.collect_list(F.struct("first_column", "cells")).alias("pieces"))
        .mapInArrow(assemble_vectors, "term string, vector binary")
    )


def _marginal_counts(tokenized: DataFrame, embedding: EmbeddingConfig) -> DataFrame:
    """Return each co-occurring `term` with its marginal count (`margin`) and `is_frequent` flag."""
    next_cols = [f"next_{distance}" for distance in range(1, embedding.reach + 1)]
    cooccurs = {
        name: F.when(F.col(name) != F.col("term"), 1).otherwise(0) for name in next_cols
    }
    stack_exprs = [F.col("term"), F.lit(1), sum(cooccurs.values())]
    for name in next_cols:
        stack_exprs += [F.col(name), F.lit(0), cooccurs[name]]
    return (
        tokenized.select(explode_sliding_windows("terms", "term", *next_cols))
        .select(
            F.stack(F.lit(len(next_cols) + 1), *stack_exprs).alias(
                "term", "n", "margin"
            )
        )
        .groupBy("term")
        .agg(F.sum("margin"), F.sum("n") >= embedding.min_count)
        .toDF("term", "margin", "is_frequent")
        .filter(F.col("margin") > 0)
    )


def _project(
    pairs: meetings.CooccurrenceCounts,
    vocabulary: pa.Table,
    smoothed_total: float,
    n_buckets: int,
    width: int,
) -> pa.Table:
    """Compute a tile's slice of each frequent term's vector: every `n_buckets`-th dimension.

    Each context contributes its positive PMI with the term, weighted by their log-scaled
    co-occurrence count.
    """
    vocabulary = vocabulary.take(pc.index_in(pairs.terms, vocabulary["term"]))
    marginal, is_frequent, sign, dimension = (
        vocabulary[name].to_numpy()
        for name in ("margin", "is_frequent", "sign", "column")
    )
    context_prob = marginal**_CONTEXT_SMOOTHING / smoothed_total
    frequent = vocabulary.filter(is_frequent)
    row_index = is_frequent.cumsum() - 1
    components = np.zeros(len(frequent) * width)
    has_components = np.zeros(len(frequent), bool)
    for term, context in ((pairs.a, pairs.b), (pairs.b, pairs.a)):
        pmi = np.log(pairs.weight / marginal[term] / context_prob[context])
        mask = is_frequent[term] & (pmi > 0)
        rows = row_index[term[mask]]
        context = context[mask]
        values = sign[context] * pmi[mask] * np.log1p(pairs.weight[mask])
        np.add.at(components, rows * width + dimension[context] // n_buckets, values)
        has_components[rows] = True
    other_bucket = pc.subtract(
        pc.add(frequent["low"], frequent["high"]), frequent["bucket"]
    )
    packed = [row.tobytes() for row in components.astype(np.float32).reshape(-1, width)]
    return pa.table(
        [frequent["term"], other_bucket, packed], schema=_VECTOR_SLICE_SCHEMA
    ).filter(has_components)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each term's `k` nearest neighbors in the other bucket, or its own on a diagonal tile.

    Only the two batches of vectors being compared are unpacked at a time.
    """
    tile = tile.sort_by([("bucket", "ascending"), ("term", "ascending")])
    n_low = pc.sum(pc.equal(tile["bucket"], tile["low"])).as_py()
    low = _runs(0, n_low)
    high = _runs(n_low, len(tile))
    is_diagonal = tile["low"][0] == tile["high"][0]
    top_scores = np.full((len(tile), k), -np.inf)
    top_indices = np.zeros((len(tile), k), int)
    for left, right in (
        combinations_with_replacement(low, 2) if is_diagonal else product(low, high)
    ):
        (vectors, norms), (targets, target_norms) = _unpack_vectors(
            tile[left]
        ), _unpack_vectors(tile[right])
        cosines = vectors @ targets.T
        cosines /= np.outer(norms, target_norms)
        cosines.clip(-1, 1, out=cosines)
        if left == right:
            np.fill_diagonal(cosines, -np.inf)
        else:
            _merge_top_k(top_scores[right], top_indices[right], cosines.T, left.start)
        _merge_top_k(top_scores[left], top_indices[left], cosines, right.start)
    is_valid = np.isfinite(top_scores)
    terms = tile["term"]
    columns = [
        terms.take(is_valid.nonzero()[0]),
        terms.take(top_indices[is_valid]),
        top_scores[is_valid],
    ]
    return pa.table(columns, ["term", "related_term", "similarity"])


def _runs(start: int, stop: int) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise([*range(start, stop, _TERMS_PER_PRODUCT), stop])
    ]


def _merge_top_k(
    top_scores: np.ndarray, top_indices: np.ndarray, cosines: np.ndarray, offset: int
) -> None:
    """Merge terms starting at `offset` into each row's top k, in place. Ties favor earlier terms."""
    n_rows, k = top_scores.shape
    is_candidate = cosines > top_scores.min(axis=1, keepdims=True, initial=np.inf)
    if np.count_nonzero(is_candidate) > 2 * top_scores.size:
        is_candidate &= cosines >= np.partition(cosines, -k)[:, [-k]]
    rows, columns = is_candidate.nonzero()
    scores = np.concatenate([top_scores.ravel(), cosines[rows, columns]])
    columns = np.concatenate([top_indices.ravel(), offset + columns])
    rows = np.concatenate([np.arange(n_rows).repeat(k), rows])
    order = np.lexsort((-scores, rows))
    selected = order[
        rows[order].searchsorted(np.arange(n_rows))[:, None] + np.arange(k)
    ]
    top_scores[:], top_indices[:] = scores[selected], columns[selected]


def _unpack_vectors(terms: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    # Dot products of 16-bit unit vectors are exact in doubles, so ties do not depend on the tiling.
    packed = np.frombuffer(b"".join(terms["vector"].to_pylist()), np.float16)
    vectors = packed.reshape(len(terms), -1).astype(float)
    return vectors, np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
