"""Weighted PageRank on an undirected graph.

Adjacency lists are salted into rows of bounded size and partitioned once, which spreads the edges
of high-degree nodes across tasks. Each iteration joins the scores to these lists and sums the
contributions with map-side partial aggregation.

The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration (Golub
and Varga, 1961) applies. It needs under a third as many iterations as plain power iteration.
"""

from collections.abc import Iterator
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.graphs import symmetrize_edges
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import drop_materialized, frees_scratch, materialize
from lexmill.plans.sizes import get_shuffle_partitions

_EDGES_PER_TASK = 1_000_000
_MIN_TASKS = 4
_CHECKPOINT_INTERVAL = 4
# Relative floating-point error allowed when summing millions of contributions to one node.
_NUMERICAL_TOLERANCE = 1e-12


@frees_scratch
def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_row: int = 4096,
    max_iterations: int = 800,
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node`.

    `edges` has columns (`a`, `b`, `weight`) and must not contain duplicates or self-loops.
    Scores average 1, and the relative error of each is at most `tolerance`.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    n_salts = F.ceil(F.col("degree") / links_per_row)
    nodes = materialize(
        directed_edges.groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumns({"id": F.monotonically_increasing_id(), "salts": n_salts})
    )
    n_edges, mean_strength = (
        nodes.agg(F.sum("degree"), F.avg("strength")).fillna(1).first()
    )
    n_partitions = min(
        _MIN_TASKS + n_edges // _EDGES_PER_TASK,
        get_shuffle_partitions(edges.sparkSession),
    )

    # The relative error of any score is bounded by max(residual) / (1 - damping).
    residual_threshold = tolerance * (1 - damping)
    # The undamped stationary distribution is proportional to node strength (weighted degree),
    # which makes it a good initial estimate.
    initial_score = 1 - damping + damping * F.col("strength") / mean_strength
    state = materialize(
        nodes.select(
            "id", "salts", initial_score.alias("previous"), initial_score.alias("score")
        )
    )
    adjacency_lists = _build_adjacency_lists(
        directed_edges, nodes, n_partitions
    ).persist()
    try:
        for weights in batched(
            islice(_chebyshev_weights(damping), max_iterations), _CHECKPOINT_INTERVAL
        ):
            previous_checkpoint = state
            for weight in weights:
                state = _run_iteration(
                    state, adjacency_lists, n_partitions, damping, weight
                )
            state = materialize(state)
            drop_materialized(previous_checkpoint)
            if state.filter(F.col("residual") > residual_threshold).isEmpty():
                score = F.col("previous").alias("score")
                return nodes.join(state, "id").select("node", "degree", score)
    finally:
        adjacency_lists.unpersist()
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_iterations} steps"
    )


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Build salted adjacency lists (`id`, `salt`, `links`) in `width` partitions.

    Each link holds a target and the share of the node's score that it receives. Each node also
    gets a zero-weight self-loop, which preserves its state across an iteration.
    """
    targets = nodes.select("node", "id", "degree").toDF(
        "neighbour", "target", "in_degree"
    )
    edges = skew_join(edges, nodes, "node", load="degree")
    edges = skew_join(edges, targets, "neighbour", load="in_degree").select(
        "id",
        F.pmod(F.xxhash64("target"), "salts").alias("salt"),
        "target",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    return (
        materialize(edges.union(nodes.select("id", F.lit(0), "id", F.lit(0.0))))
        .repartition(width, "id", "salt")
        .groupBy("id", "salt")
        .agg(F.collect_list(F.struct("target", "share")).alias("links"))
    )


def _run_iteration(
    state: DataFrame,
    adjacency_lists: DataFrame,
    width: int,
    damping: float,
    weight: float,
) -> DataFrame:
    """Compute each node's next `score` and the `residual` of its old score, now in `previous`."""
    is_self_loop = F.col("target") == F.col("id")
    state_cols = ("salts", "previous", "score")
    state_aggs = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name) for name in state_cols
    ]
    propagated_score = 1 - damping + damping * F.col("inflow")
    score = F.col("score")
    return (
        state.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        .repartition(width, "id", "salt")
        .hint("shuffle_hash")
        .join(adjacency_lists, ["id", "salt"])
        .select("id", *state_cols, F.inline("links"))
        .groupBy("target")
        .agg(F.sum(F.col("share") * score).alias("inflow"), *state_aggs)
        .select(
            F.col("target").alias("id"),
            "salts",
            score.alias("previous"),
            (weight * propagated_score + (1 - weight) * F.col("previous")).alias(
                "score"
            ),
            (
                F.abs(propagated_score - score)
                - _NUMERICAL_TOLERANCE * F.abs(propagated_score)
            ).alias("residual"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * damping**2 / 4)
        yield weight
