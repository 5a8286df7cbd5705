"""Batching and compression helpers for map-side aggregation that packs many counts into one row.

Most phrases and term pairs are rare, so shuffling one row for each would take several times the
size of the input text.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], words_col: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until rows plus `words_col` elements reach `target_size`."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += len(batch) + len(batch[words_col].flatten())
        if buffered_size >= target_size:
            yield pa.concat_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.concat_batches(buffer)


def compress_words(word_lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Compress each list of words. Lists must be non-empty and words must not contain newlines."""
    texts = pc.binary_join(word_lists, "\n").cast(pa.binary()).to_pylist()
    return pa.array([zlib.compress(text, 4) for text in texts], pa.binary())


def decompress_words(compressed: pa.ChunkedArray) -> pa.ListArray:
    """Decompress word lists encoded by `compress_words`."""
    return pc.split_pattern(
        pa.array(map(zlib.decompress, compressed.to_pylist()), pa.string()), "\n"
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress mostly small integers, first grouping their bytes by significance (byte shuffle)."""
    return zlib.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decompress integers encoded by `compress_integers`."""
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").ravel()
