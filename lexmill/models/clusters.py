"""Cluster documents by vocabulary and derive a topic from each cluster.

Uses spherical k-means (Dhillon and Modha, 2001) on TF-IDF vectors. Feature hashing lets every term
contribute while keeping the centroid size independent of the corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.evaluation import evaluate_once
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.models.sparse import SparseBatch, to_sparse_rows, sum_over_rows
from lexmill.operators.term_statistics import (
    document_count,
    compute_term_frequencies,
    aggregate_term_totals,
)
from lexmill.plans.joins import lookup_join
from lexmill.plans.scratch import materialize

_TOLERANCE = 1e-5
_UPDATES_PER_BATCH = 32


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. Training stops at `max_steps` or when cohesion converges.

    Convergence means the relative gain is at most `min_gain` and gains are no longer increasing.
    """

    n_groups: int = 10
    n_features: int = 1 << 17
    max_steps: int = 30
    min_gain: float = 0.005
    seed: int = 0


DEFAULT_KMEANS_CONFIG = KMeansConfig()


def document_clusters(
    records: DataFrame,
    config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a cluster (`group_id`) to each document sharing a term with some but not all others."""
    return _assign_clusters(_informative_term_frequencies(records, rules), config)


def corpus_topics(
    records: DataFrame,
    config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    smoothing: float = 0.02,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Return (`topic`, `term`, `weight`), weighting terms by relative frequency in each cluster.

    The corpus-wide distribution is mixed into each topic with weight `smoothing` to avoid zero
    weights. Only terms that occur in at least two documents, but not in all, are included.
    """
    frequencies = _informative_term_frequencies(records, rules)
    assignments = materialize(_assign_clusters(frequencies, config))
    topic_counts = F.array(
        *(
            F.sum(F.when(F.col("group_id") == topic, F.col("tf")).otherwise(0))
            for topic in range(config.n_groups)
        )
    )
    counts = materialize(
        lookup_join(frequencies, assignments, "doc_id")
        .groupBy("term")
        .agg(F.sum("tf").alias("overall"), topic_counts.alias("per_topic"))
    ).select("term", "overall", F.posexplode("per_topic").alias("topic", "n"))
    topic_sizes = counts.groupBy("topic").agg(
        F.sum("n").alias("size"), F.sum("overall").alias("total")
    )
    background_prob = F.col("overall") / F.col("total")
    term_prob = F.coalesce(F.try_divide("n", "size"), background_prob)
    weight = (1 - smoothing) * term_prob + smoothing * background_prob
    broadcast_sizes = F.broadcast(topic_sizes)
    return counts.join(broadcast_sizes, "topic").select(
        "topic", "term", weight.alias("weight")
    )


def _informative_term_frequencies(records: DataFrame, rules: TermRules) -> DataFrame:
    """Return (`doc_id`, `term`, `tf`, `idf`) for terms in at least two documents, but not in all."""
    frequencies = materialize(compute_term_frequencies(records, rules))
    doc_freq = F.col("n_docs")
    total_docs = document_count(records)
    vocabulary = materialize(
        aggregate_term_totals(frequencies)
        .filter((doc_freq >= 2) & (doc_freq < total_docs))
        .select("term", doc_freq, F.log(total_docs / doc_freq).alias("idf"))
    )
    return lookup_join(frequencies, vocabulary, "term", load="n_docs").drop("n_docs")


def _assign_clusters(frequencies: DataFrame, config: KMeansConfig) -> DataFrame:
    vectors = materialize(_unit_vectors(frequencies, config))
    sums = _train(vectors, config)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    centroids = vectors.sparkSession.sparkContext.broadcast(
        sums / np.maximum(norms, _TOLERANCE)
    )

    def assign_nearest_centroid(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = SparseBatch(batch).dot(centroids.value).argmax(axis=0)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "group_id": assignments.astype("int32")}
            )

    return vectors.mapInArrow(assign_nearest_centroid, "doc_id string, group_id int")


def _unit_vectors(frequencies: DataFrame, config: KMeansConfig) -> DataFrame:
    """Build L2-normalized TF-IDF vectors, with initial clusters from a seeded hash of the indices."""
    feature = F.pmod(F.hash("term"), F.lit(config.n_features)).alias("column")
    tfidf_df = frequencies.groupBy("doc_id", feature).agg(
        F.sum(F.col("tf") * F.col("idf")).alias("value")
    )
    norm = F.sqrt(F.aggregate("entries.value", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.transform(
        "entries",
        lambda e: e.withField("value", (e["value"] / F.col("length")).cast("float")),
    )
    initial_cluster = F.pmod(
        F.hash(F.lit(config.seed), "entries.column"), F.lit(config.n_groups)
    )
    return (
        to_sparse_rows(tfidf_df, "doc_id")
        .withColumn("length", evaluate_once(norm))
        .select(
            "doc_id", normalized.alias("entries"), initial_cluster.alias("first_group")
        )
    )


def _train(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Return per-cluster vector sums, trained to maximize cohesion (the sum of their norms)."""

    def compute_cohesion(sums: np.ndarray) -> float:
        return np.linalg.norm(sums, axis=1).sum()

    sums = sum_over_rows(
        vectors,
        np.zeros((config.n_groups, config.n_features), bool),
        _initial_cluster_sums,
    )
    best_sums, prev_gain = sums, 0.0
    for _ in range(config.max_steps):
        prev_cohesion = compute_cohesion(sums)
        sums = sum_over_rows(vectors, sums.astype("float32"), _reassign_in_minibatches)
        best_sums = max(best_sums, sums, key=compute_cohesion)
        gain = compute_cohesion(sums) - prev_cohesion
        # Random clusters of a large corpus are nearly identical, so gains start small and then grow.
        if gain <= min(config.min_gain * prev_cohesion, prev_gain):
            break
        prev_gain = gain
    return best_sums


def _initial_cluster_sums(vectors: SparseBatch, sums: np.ndarray) -> np.ndarray:
    return _cluster_sums(vectors, vectors.batch["first_group"].to_numpy(), sums.shape)


def _reassign_in_minibatches(vectors: SparseBatch, sums: np.ndarray) -> np.ndarray:
    """Reassign documents in mini-batches, each using the cluster sums updated by earlier ones."""
    running_sums = sums.astype(float)
    assignments = [
        _hartigan_step(minibatch, running_sums)
        for minibatch in vectors.split(_UPDATES_PER_BATCH)
    ]
    return _cluster_sums(vectors, np.concatenate(assignments), sums.shape)


def _hartigan_step(vectors: SparseBatch, sums: np.ndarray) -> np.ndarray:
    """Reassign each document to the cluster with the largest cohesion gain; mutates `sums`.

    Hartigan's rule first removes the document from its current cluster. With nearest-centroid
    assignment, a short document's own rare terms would keep it in its initial cluster. Assignments
    are not stored between steps: the current cluster is inferred as the nearest one whose sum is
    at least the document's vector in every component.
    """
    dot_products = vectors.dot(sums)
    sq_norms = np.einsum("ij,ij->i", sums, sums)[:, None]
    n_uncovered = [
        vectors.row_sums(cluster_sum[vectors.columns] < vectors.values - _TOLERANCE)
        for cluster_sum in sums
    ]
    similarity = np.where(
        np.array(n_uncovered) == 0, dot_products / np.sqrt(sq_norms + _TOLERANCE), 0
    )
    current_clusters = similarity.argmax(axis=0)
    is_member = (np.arange(len(sums))[:, None] == current_clusters) & (similarity > 0)

    sq_norms_without_doc = np.maximum(sq_norms - is_member * (2 * dot_products - 1), 0)
    assignments = np.argmax(
        np.sqrt(sq_norms_without_doc + 2 * (dot_products - is_member) + 1)
        - np.sqrt(sq_norms_without_doc),
        axis=0,
    )
    removed_values = vectors.values * is_member.any(axis=0)[vectors.rows]
    np.subtract.at(
        sums, (current_clusters[vectors.rows], vectors.columns), removed_values
    )
    np.add.at(sums, (assignments[vectors.rows], vectors.columns), vectors.values)
    return assignments


def _cluster_sums(
    vectors: SparseBatch, assignments: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    flat_indices = np.ravel_multi_index(
        (assignments[vectors.rows], vectors.columns), shape
    )
    return np.bincount(flat_indices, vectors.values, shape[0] * shape[1]).reshape(shape)
