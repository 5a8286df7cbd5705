"""Operations between a distributed sparse matrix and a fixed-shape dense matrix.

Each sparse row is stored in the `entries` column as an array of (`column`, `value`) structs.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.sizes import get_shuffle_partitions

_CELLS_PER_BLOCK = 1 << 15
_BLOCK_SCHEMA = "start bigint, cells binary"


class SparseBatch:
    """The sparse rows of one Arrow batch in coordinate (COO) format."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        entries = batch["entries"].flatten()
        self.batch = batch
        self.rows = pc.list_parent_indices(batch["entries"]).to_numpy()
        self.columns = entries.field("column").to_numpy()
        self.values = entries.field("value").to_numpy().astype(float)

    def split(self, n_parts: int) -> Iterator["SparseBatch"]:
        """Split the batch into at most `n_parts` contiguous slices."""
        slice_size = math.ceil(self.batch.num_rows / n_parts)
        for start in range(0, self.batch.num_rows, slice_size):
            yield SparseBatch(self.batch.slice(start, slice_size))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which has one value per sparse entry, by row."""
        return np.bincount(self.rows, entry_values, self.batch.num_rows)

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each dense vector with each row, shaped (n_vectors, n_rows)."""
        return np.stack(
            [self.row_sums(self.values * vector[self.columns]) for vector in vectors]
        )

    def combine(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Return one weighted sum of the rows per row of `weights`, shaped (len(weights), width)."""
        return np.stack(
            [
                np.bincount(self.columns, self.values * row_weights[self.rows], width)
                for row_weights in weights
            ]
        )


def to_sparse_rows(cells: DataFrame, row_col: str) -> DataFrame:
    """Group distinct (`row_col`, `column`, `value`) cells into rows. Matrix width bounds row size."""
    entries = F.sort_array(F.collect_list(F.struct("column", "value")))
    return cells.groupBy(row_col).agg(entries.alias("entries"))


def sum_over_rows(
    df: DataFrame,
    dense: np.ndarray,
    batch_fn: Callable[[SparseBatch, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `batch_fn(batch, dense)` over all batches. Each result must have the shape of `dense`.

    Partial sums are reduced by block in a shuffle, so only one matrix is collected to the driver.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    broadcast_dense = df.sparkSession.sparkContext.broadcast(dense)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_dense.value.size)
        for batch in batches:
            total += batch_fn(SparseBatch(batch), broadcast_dense.value).ravel()
        for start in range(0, total.size, _CELLS_PER_BLOCK):
            yield _pack_block(start, total[start : start + _CELLS_PER_BLOCK])

    blocks = (
        df.coalesce(n_partitions)
        .mapInArrow(sum_partition, _BLOCK_SCHEMA)
        .repartition(n_partitions, "start")
        .mapInArrow(_sum_blocks, _BLOCK_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    broadcast_dense.destroy()
    return _unpack_cells(b"".join(blocks["cells"].to_pylist())).reshape(dense.shape)


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for block in batch.to_pylist():
            totals[block["start"]] += _unpack_cells(block["cells"])
    for start, cells in totals.items():
        yield _pack_block(start, cells)


def _pack_block(start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "cells": [cells.astype("float32").tobytes()]}
    )


def _unpack_cells(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "float32").astype(float)
