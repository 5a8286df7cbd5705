"""Blocked pairwise comparison within groups of any size, using tasks of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile processed by one
task. A group may also have probe-only "guest" rows, which are compared with its regular members
but not with each other. Candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide
from lexmill.llm.arrays import run_start_mask
from lexmill.llm.batches import iter_chunks
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import get_shuffle_partitions

_TILE_KEYS = ("group", "low", "high")
_MAX_SHRINKAGE = 8
_STRIP_ROWS = 1280


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles, where tile i starts at row `offsets[i]`."""

    rows: pa.RecordBatch
    offsets: np.ndarray

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield pairs of bounded row slices to compare. The first equals or precedes the second."""
        blocks, low, high = (
            self.rows[name].to_numpy() for name in ("block", "low", "high")
        )
        for start, stop in pairwise(self.offsets.tolist()):
            if low[start] == high[start]:
                yield from combinations_with_replacement(_strip_slices(start, stop), 2)
            else:
                boundary = start + int(np.searchsorted(blocks[start:stop], high[start]))
                yield from product(
                    _strip_slices(start, boundary), _strip_slices(boundary, stop)
                )


def block_count(spark: SparkSession, n_rows: Column, block_rows: int) -> Column:
    """Return the block count for `n_rows`, shrinking blocks below `block_rows` for parallelism."""
    blocks_for_parallelism = F.lit(math.isqrt(2 * get_shuffle_partitions(spark)))
    max_blocks = F.ceil(n_rows * _MAX_SHRINKAGE / block_rows)
    return F.greatest(
        F.ceil(n_rows / block_rows), F.least(max_blocks, blocks_for_parallelism)
    )


def split_dense_cores(
    df: DataFrame,
    is_near_pivot: Callable[[Tiles], np.ndarray],
    count_blocks: Callable[[Column], Column],
) -> DataFrame:
    """Prepare a materialized `df` for `map_tiles` so dense near-duplicate clusters take linear time.

    In groups with multiple `blocks`, each row is first compared only with the row whose key equals
    its `pivot`. That row comes first in every tile passed to `is_near_pivot`. Rows near the pivot
    are known to match each other, so they are marked as guests. `count_blocks` builds an aggregate
    expression for the number of blocks needed by the rows matching a condition.
    """
    is_guest = F.col("is_guest")
    is_large_group = F.col("blocks") > 1
    small_groups = df.filter(~is_large_group).withColumns(
        {"is_guest": is_large_group, "guest_blocks": F.lit(0)}
    )
    if df.filter(is_large_group).isEmpty():
        return small_groups
    schema = small_groups.drop("blocks", "guest_blocks").schema

    def mark_guests(tiles: Tiles) -> pa.RecordBatch:
        marked = tiles.rows.append_column("is_guest", pa.array(is_near_pivot(tiles)))
        block, high = (tiles.rows[name].to_numpy() for name in ("block", "high"))
        return marked.select(schema.names).filter((block > 0) | (high == 1))

    guest_columns = {
        "is_guest": F.col("key") != F.col("pivot"),
        "guest_blocks": F.col("blocks"),
    }
    pivot_groups = df.filter(is_large_group).withColumns(
        guest_columns | {"blocks": F.lit(1)}
    )
    large_groups = materialize(
        map_tiles(pivot_groups, mark_guests, schema.toNullable().toDDL())
    )
    block_counts = large_groups.groupBy("group").agg(
        count_blocks(~is_guest).alias("blocks"),
        count_blocks(is_guest).alias("guest_blocks"),
    )
    return small_groups.unionByName(skew_join(large_groups, block_counts, "group"))


def map_tiles(
    df: DataFrame, compare: Callable[[Tiles], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compare` to the tiles of all groups.

    `df` must have `key`, `group` and `is_guest` columns, plus the per-group counts `blocks` and
    `guest_blocks`. Any other columns are passed through to `compare` unchanged.
    """
    blocks, guest_blocks, is_guest = map(F.col, ("blocks", "guest_blocks", "is_guest"))
    key_hash = F.xxhash64("key")
    block = F.when(is_guest, blocks + F.pmod(key_hash, guest_blocks)).otherwise(
        F.pmod(key_hash, blocks)
    )
    n_partner_blocks = F.when(is_guest, blocks).otherwise(blocks + guest_blocks)
    # Consecutive indices spread a group's tiles evenly across partitions, which hashing would not.
    triangle_size = F.least("high", blocks)
    tile_index = (
        integer_divide(triangle_size * (triangle_size + 1), 2)
        + (F.col("high") - triangle_size) * blocks
        + F.col("low")
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.filter(blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .withColumn(
            "task",
            F.pmod(F.hash("group") + tile_index, F.lit(n_partitions)).cast("int"),
        )
        .drop("partner", "blocks", "guest_blocks", "is_guest")
        .repartitionById(n_partitions, "task")
        .sortWithinPartitions(*_TILE_KEYS, "block", "key")
        .mapInArrow(lambda batches: map(compare, _rebatch_by_tile(batches)), schema)
    )


def _strip_slices(start: int, stop: int) -> list[slice]:
    return [
        slice(i, min(i + _STRIP_ROWS, stop)) for i in range(start, stop, _STRIP_ROWS)
    ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    """Rebatch sorted rows on tile boundaries so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        for chunk in iter_chunks(batch):
            rows = pa.concat_batches([*pending, chunk])
            starts = np.flatnonzero(
                run_start_mask(*(rows[name].to_numpy() for name in _TILE_KEYS))
            )
            if len(starts) > 1:
                yield Tiles(rows[: starts[-1]], starts)
            pending = [rows[starts[-1] :]]
    for rows in pending:
        yield Tiles(rows, np.array([0, len(rows)]))
