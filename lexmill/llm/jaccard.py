"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts.
2. Cluster candidates into groups with an LSH forest, using only their signatures.
3. Compute exact similarities within each group. This also finds links between texts that the
   forest connected only transitively.

Only texts with a candidate are shuffled. Large subtrees and groups are split into tiles across
tasks. Texts close to the same pivot need not be compared with each other; only the remaining
texts require quadratic work, since each of their links is counted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from lexmill.llm.batches import (
    CHUNK_BYTES,
    temp_column_name,
    sanitize_text,
    with_arrow_columns,
)
from lexmill.llm.forest import LSHForest
from lexmill.llm.links import (
    LINK_SCHEMA,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
    fingerprint,
    summarize_links,
)
from lexmill.llm.selections import split_by_bitmap_filter
from lexmill.llm.tiles import Tiles, block_count, map_tiles, split_dense_cores
from lexmill.llm.words import split_words
from lexmill.plans.graphs import connected_components
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import drop_materialized, frees_scratch, materialize

_MATRIX_CELLS = 1 << 22
_ROUNDING = 1e-9


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose similarity is at least the forest's threshold.

    Returns one row per document: `doc_id`, `class_id` (the minimum id in its connected component),
    `n_links` (the number of other documents linked directly) and `kept` (`doc_id` is `class_id`).

    Text is split on ASCII whitespace with A-Z lowercased; shingles are compared by 64-bit hash.
    A text shorter than a shingle counts as one shingle, and a text without words has no links.
    Repeated rows are exact duplicates. `class_id` is null only if the class has no non-null id.
    """
    classes = _find_duplicate_classes(docs, forest, shingle_words, block_rows)
    is_representative = F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
    return classes.select(
        F.col("id").alias("doc_id"), "class_id", "n_links", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = 5,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_join` class, preserving all columns."""
    classes = _find_duplicate_classes(
        docs, forest, shingle_words, block_rows
    ).withColumnRenamed("id", "doc_id")
    duplicates = classes.filter((F.col("n_links") > 0) | (F.col("copies") > 1))
    candidate_docs, unique_docs = split_by_bitmap_filter(docs, duplicates, "doc_id")
    component_col = temp_column_name()
    representatives = (
        classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
        .select("doc_id", "fingerprint", F.col("component").alias(component_col))
        .distinct()
    )
    deduplicated = _join_on_id_and_fingerprint(
        candidate_docs, representatives
    ).dropDuplicates([component_col, "doc_id"])
    return unique_docs.unionByName(deduplicated.drop(component_col))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, duplicates included, and per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths()
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.ids]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[position : position + len(window_hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(window_hashes[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(
        counts
    )


@frees_scratch
def _find_duplicate_classes(
    docs: DataFrame, forest: LSHForest, width: int, block_rows: int
) -> DataFrame:
    docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    signatures = with_arrow_columns(
        docs,
        F.col("text"),
        lambda texts: forest.sign(*hash_shingles(texts, width)),
        "signature binary, subtrees array<bigint>",
    )
    signatures = materialize(
        signatures.select(
            F.col("doc_id").alias("id"),
            fingerprint(F.col("text")).alias("fingerprint"),
            F.octet_length("text").alias("n_bytes"),
            (F.size("subtrees") > 0).alias("linkable"),
            "signature",
            "subtrees",
        )
    )
    members = materialize(signatures.select("id", "fingerprint"))
    items = deduplicate_by_fingerprint(signatures)
    drop_materialized(signatures)
    candidate_groups = _find_candidate_groups(items, forest, block_rows).join(
        items, "key"
    )
    return assign_duplicate_classes(
        members,
        items,
        _find_exact_links(docs, candidate_groups, forest.threshold, width, block_rows),
    )


@frees_scratch
def _find_candidate_groups(
    items: DataFrame, forest: LSHForest, block_rows: int
) -> DataFrame:
    """Return the `key` and connected component (`group`) of each item in a candidate pair."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_rows)

    leaves = items.select("key", F.explode("subtrees").alias("group"))
    shared_subtrees = materialize(
        leaves.groupBy("group")
        .agg(F.count("*").alias("size"), F.min("key").alias("pivot"))
        .filter(F.col("size") > 1)
        .select("group", "pivot", F.ceil(F.col("size") / block_rows).alias("blocks"))
    )
    leaves = skew_join(leaves, shared_subtrees, "group").join(
        items.select("key", "signature"), "key"
    )
    leaves = split_dense_cores(materialize(leaves), forest.near_first, count_blocks)
    edges = (
        map_tiles(leaves.drop("pivot"), forest.walk, "a bigint, b bigint")
        .union(leaves.filter("is_guest").select("key", "pivot"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    return connected_components(edges.distinct()).toDF("key", "group")


def _find_exact_links(
    docs: DataFrame,
    candidate_groups: DataFrame,
    threshold: float,
    width: int,
    block_rows: int,
) -> DataFrame:
    """Return the exact links within each candidate group as `LINK_SCHEMA` rows."""

    def count_blocks(condition: Column) -> Column:
        n_rows = F.count_if(condition)
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        blocks_by_bytes = F.least(F.ceil(n_bytes / CHUNK_BYTES), n_rows)
        return F.greatest(
            block_count(docs.sparkSession, n_rows, block_rows), blocks_by_bytes
        )

    # Use the most duplicated text as the pivot, since it is most likely the original.
    pivot = F.max(F.struct("copies", "key"))["key"].alias("pivot")
    group_stats = candidate_groups.groupBy("group").agg(
        count_blocks(F.lit(True)).alias("blocks"), pivot
    )
    candidates = candidate_groups.withColumnRenamed("first_id", "doc_id").drop(
        "signature", "subtrees"
    )
    candidates = materialize(skew_join(candidates, group_stats, "group"))
    candidate_docs, _ = split_by_bitmap_filter(docs, candidates, "doc_id")
    texts = materialize(
        _join_on_id_and_fingerprint(candidate_docs, candidates)
        .drop("doc_id")
        .dropDuplicates(["key"])
    )

    # By the triangle inequality, texts within half the max Jaccard distance of the pivot all link.
    near_pivot = partial(
        _is_near_pivot, width=width, threshold=(1 + threshold) / 2 + _ROUNDING
    )
    texts = split_dense_cores(texts, near_pivot, count_blocks)
    cores = texts.filter("is_guest").select("key", "pivot", "copies")
    totals = cores.groupBy("pivot").agg(F.sum("copies").alias("total"))
    implied_links = skew_join(cores, totals, "pivot").selectExpr(
        "key", "pivot", "total - copies"
    )
    verify = partial(_verify_candidates, width=width, threshold=threshold)
    return map_tiles(texts, verify, LINK_SCHEMA).union(implied_links)


def _join_on_id_and_fingerprint(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join documents to `lookup` on `doc_id` (null-safe) and `fingerprint`."""
    join_key = temp_column_name()
    doc_key = F.struct(
        "doc_id", fingerprint(sanitize_text("text")).alias("fingerprint")
    )
    lookup = lookup.withColumn(join_key, F.struct("doc_id", "fingerprint"))
    lookup = lookup.drop("doc_id", "fingerprint")
    return skew_join(docs.withColumn(join_key, doc_key), lookup, join_key).drop(
        join_key
    )


def _verify_candidates(tiles: Tiles, width: int, threshold: float) -> pa.RecordBatch:
    similarity_fn = partial(
        _jaccard_similarities, *hash_shingles(tiles.rows["text"], width)
    )
    return summarize_links(
        tiles, lambda left, right: similarity_fn(left, right) >= threshold
    )


def _is_near_pivot(tiles: Tiles, width: int, threshold: float) -> np.ndarray:
    similarity_fn = partial(
        _jaccard_similarities, *hash_shingles(tiles.rows["text"], width)
    )
    is_near = np.ones(len(tiles.rows), bool)
    for pivot, others in tiles.sides():
        is_near[others] = similarity_fn(pivot, others)[0] >= threshold
    return is_near


def _jaccard_similarities(
    hashes: np.ndarray, offsets: np.ndarray, *sides: slice
) -> np.ndarray:
    """Compute pairwise Jaccard similarity of two ranges of sets via incidence matrix products."""
    origin = sides[0].start
    left, right = (slice(side.start - origin, side.stop - origin) for side in sides)
    offsets = offsets[origin : sides[1].stop + 1]
    elements = hashes[offsets[0] : offsets[-1]]
    set_ids = offsets_to_row_indices(offsets)
    order = np.argsort(elements, kind="stable")
    order = order[run_start_mask(elements[order], set_ids[order])]
    elements = elements[order]
    set_ids = set_ids[order]
    set_sizes = np.bincount(set_ids, minlength=right.stop)

    is_first = run_start_mask(elements)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = np.count_nonzero(is_first & is_shared)
    step = max(1, _MATRIX_CELLS // right.stop)
    intersection_sizes = np.zeros((left.stop - left.start, right.stop - right.start))
    for start in range(0, n_columns, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((right.stop, min(step, n_columns - start)), np.float32)
        incidence[set_ids[cells], columns[cells] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
