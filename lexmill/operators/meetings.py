"""Term co-occurrence counts, computed in tiles of bounded size.

Terms are hashed into buckets, and a pair belongs to the tile (`low`, `high`) of its two buckets.
A task processes one chunk of text at a time and emits one block of partial counts per tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.plans import packing

TILE_KEYS = ("tile", "low", "high")

_TERMS_PER_STRETCH = 1 << 19
_MEETINGS_PER_TILE = 1 << 22
_BLOCK_SCHEMA = "low int, high int, terms binary, steps binary, weights binary"


class CooccurrenceCounts(NamedTuple):
    """Counts of distinct pairs. `a` and `b` index into `terms`, and the term at `a` sorts first."""

    terms: pa.Array
    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray


def estimate_bucket_count(tokenized: DataFrame, max_distance: int) -> int:
    """Estimate from the `terms` arrays how many buckets keep tiles small and all cores busy."""
    n_pairs = max_distance * (
        tokenized.agg(F.sum(F.array_size("terms"))).first()[0] or 0
    )
    n_tiles = max(
        n_pairs // _MEETINGS_PER_TILE,
        tokenized.sparkSession.sparkContext.defaultParallelism,
    )
    return math.isqrt(2 * n_tiles) + 1


def partition_by_tile(df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign a `tile` id to each (`low`, `high`) pair and repartition to one partition per tile."""
    tile_id = F.shiftright(F.col("high") * (F.col("high") + 1), 1) + F.col("low")
    tiled = df.withColumn("tile", tile_id.cast("int"))
    return tiled.repartitionById(n_buckets * (n_buckets + 1) // 2, "tile")


def replicate_to_tiles(df: DataFrame, n_buckets: int) -> DataFrame:
    """Replicate each row to every tile that includes its `bucket`."""
    tile_cols = {
        "low": F.least("bucket", "partner"),
        "high": F.greatest("bucket", "partner"),
    }
    replicated = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return partition_by_tile(
        replicated.withColumns(tile_cols).drop("partner"), n_buckets
    )


def build_cooccurrence_blocks(
    tokenized: DataFrame,
    max_distance: int,
    hash_fn: Callable[[Column], Column],
    n_buckets: int,
) -> DataFrame:
    """Build per-tile blocks of counts for pairs of different `terms` at most `max_distance` apart.

    A term's bucket is `hash_fn(term)` modulo `n_buckets`. Use `merge_cooccurrence_blocks` to sum
    the blocks of a tile.
    """
    chunk_size = _TERMS_PER_STRETCH

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in packing.coalesce_batches(batches, "terms", chunk_size):
            yield from _count_chunk_cooccurrences(chunk, max_distance, n_buckets)

    buckets = F.transform(
        "terms", lambda term: F.pmod(hash_fn(term), F.lit(n_buckets)).cast("int")
    )
    blocks = tokenized.select("terms", buckets.alias("buckets")).mapInArrow(
        count_partition, _BLOCK_SCHEMA
    )
    return partition_by_tile(blocks, n_buckets)


def merge_cooccurrence_blocks(blocks: pa.Table) -> CooccurrenceCounts:
    """Sum the partial co-occurrence counts of one or more blocks."""
    term_lists = packing.decompress_words(blocks["terms"])
    encoded = term_lists.flatten().dictionary_encode()
    ids_by_block = np.split(
        encoded.indices.to_numpy().astype(np.int64), term_lists.offsets.to_numpy()[1:-1]
    )
    n_terms, pairs = len(encoded.dictionary), []
    for term_ids, deltas in zip(ids_by_block, blocks["steps"].to_pylist()):
        a, b = np.divmod(packing.decompress_integers(deltas).cumsum(), len(term_ids))
        pairs.append(term_ids[a] * n_terms + term_ids[b])
    pairs, group_ids = np.unique(np.concatenate(pairs), return_inverse=True)
    weights = np.concatenate(
        [packing.decompress_integers(w) for w in blocks["weights"].to_pylist()]
    )
    totals = np.bincount(group_ids, weights).astype(np.int64)
    return CooccurrenceCounts(encoded.dictionary, *np.divmod(pairs, n_terms), totals)


def _count_chunk_cooccurrences(
    chunk: pa.RecordBatch, max_distance: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    words = chunk["terms"].flatten()
    terms = words.unique().sort()
    term_ids = pc.index_in(words, terms).to_numpy().astype(np.int64)
    row_ids = chunk["terms"].value_parent_indices().to_numpy()
    pairs = []
    for distance in range(1, max_distance + 1):
        left = term_ids[:-distance]
        right = term_ids[distance:]
        cooccurs = (row_ids[:-distance] == row_ids[distance:]) & (left != right)
        pairs.append(
            (np.minimum(left, right) * len(terms) + np.maximum(left, right))[cooccurs]
        )
    pairs, weights = np.unique(np.concatenate(pairs), return_counts=True)
    if not len(pairs):
        return

    buckets = np.zeros(len(terms), np.int32)
    buckets[term_ids] = chunk["buckets"].flatten().to_numpy()
    pair_terms = np.stack(np.divmod(pairs, len(terms)))
    low = buckets[pair_terms].min(axis=0)
    high = buckets[pair_terms].max(axis=0)
    order = np.lexsort((low, high))
    tile_boundaries = np.flatnonzero(np.diff(low[order]) | np.diff(high[order])) + 1
    blocks = []
    for tile in np.split(order, tile_boundaries):
        used_ids, local_ids = np.unique(pair_terms[:, tile], return_inverse=True)
        a, b = local_ids.reshape(2, -1)
        block = {
            "low": low[tile[:1]],
            "high": high[tile[:1]],
            "terms": packing.compress_words(
                pa.ListArray.from_arrays([0, len(used_ids)], terms.take(used_ids))
            ),
            "steps": [
                packing.compress_integers(np.diff(a * len(used_ids) + b, prepend=0))
            ],
            "weights": [packing.compress_integers(weights[tile])],
        }
        blocks.append(pa.record_batch(block))
    yield pa.concat_batches(blocks)
