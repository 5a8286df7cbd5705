"""Shared helpers for similarity joins: exact deduplication and clustering of linked items."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.tiles import Tiles
from lexmill.plans.graphs import connected_components, merge_components
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import materialize

LINK_SCHEMA = "key bigint, root bigint, n_links bigint"


def fingerprint(content: Column) -> Column:
    """Return the SHA-256 digest of a column cast to string, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce(content.cast("string"), F.lit("")), 256))


def deduplicate_by_fingerprint(records_df: DataFrame) -> DataFrame:
    """Materialize one row per `fingerprint`, with a unique `key`, `copies` count and `first_id`.

    Columns other than `id` are preserved and must be functionally dependent on the fingerprint.
    """
    content_aggs = [
        F.first(name).alias(name)
        for name in records_df.drop("id", "fingerprint").columns
    ]
    return materialize(
        records_df.groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), *content_aggs)
        .withColumn("key", F.monotonically_increasing_id())
    )


def summarize_links(
    tiles: Tiles, compute_adjacency: Callable[[slice, slice], np.ndarray]
) -> pa.RecordBatch:
    """Reduce each tile's adjacency matrix to one row per linked item.

    Each row holds the total `copies` of the item's neighbors and the `root` of its local component.
    """
    keys, copies = (tiles.rows[name].to_numpy() for name in ("key", "copies"))
    counts = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    for left, right in tiles.sides():
        adjacency = compute_adjacency(left, right)
        src, dst = np.divmod(np.flatnonzero(adjacency), adjacency.shape[1])
        src, dst = src + left.start, dst + right.start
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(counts, src, copies[dst])
        np.add.at(counts, dst, copies[src])
        roots = merge_components(roots, src, dst)
    return pa.record_batch(
        {"key": keys, "root": keys[roots], "n_links": counts}
    ).filter(counts > 0)


def assign_duplicate_classes(
    records_df: DataFrame, items_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Assign `copies`, `n_links` and `class_id` to each record (`id`, `fingerprint`).

    The class id is the minimum id in the connected component. `component` distinguishes classes
    even with duplicate or null ids. Copies of a non-`linkable` item are not linked to each other.
    """
    links_df = materialize(links_df)
    edges_df = (
        links_df.filter(F.col("key") != F.col("root"))
        .select("key", "root")
        .toDF("a", "b")
    )
    components_df = connected_components(edges_df.distinct()).toDF("key", "component")
    neighbor_counts_df = links_df.groupBy("key").agg(F.sum("n_links").alias("partners"))
    clustered_df = materialize(
        items_df.select("key", "fingerprint", "first_id", "copies", "linkable")
        .join(components_df.join(neighbor_counts_df, "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    min_ids_df = clustered_df.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    item_classes_df = skew_join(clustered_df, min_ids_df, "component")
    return skew_join(
        records_df.select("id", "fingerprint"), item_classes_df, "fingerprint"
    ).select(
        "id",
        "fingerprint",
        "copies",
        "component",
        F.when(F.col("linkable"), n_links).otherwise(0).alias("n_links"),
        F.when(F.col("linkable"), F.col("least_id"))
        .otherwise(F.col("id"))
        .alias("class_id"),
    )
