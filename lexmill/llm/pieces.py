"""Encode texts as their n most likely SentencePiece id sequences, and decode ids back to text.

Texts are split at boundaries that no piece can span, and each distinct segment is tokenized once.
Segments are independent, so the n-best paths of a text differ only in the n - 1 segments with the
smallest margin between their best and second-best paths. Texts are not normalized, so decoding
restores them exactly.
"""

import heapq
from functools import cache, partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_bytes,
    to_lists,
)
from lexmill.llm.batches import sanitize_text, with_arrow_columns
from lexmill.llm.lattice import COST_UNIT, Lattice, Vocabulary

_ENCODING_SCHEMA = (
    "ids array<int>, log_prob double, alternatives array<struct<log_prob double, "
    "edits array<struct<start int, length int, ids array<int>>>>>, round_trip boolean"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add the best segmentation's `ids` and `log_prob`, plus up to `n_best - 1` `alternatives`.

    Log probabilities use the natural log. Alternatives are sorted best first and stored as edits
    to `ids`; use `nth_best` to apply them. `round_trip` is true if `ids` decodes to the original
    text, which always holds if the vocabulary has byte pieces. Null or empty texts produce no ids
    and no alternatives. Does not trigger a shuffle.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be at least 1, not {n_best}")
    encode_batch = partial(_encode, vocabulary=vocabulary, n_best=n_best)
    return with_arrow_columns(
        docs, sanitize_text(text_col), encode_batch, _ENCODING_SCHEMA
    )


def nth_best(rank: int) -> Column:
    """Return the token ids of the segmentation at zero-based `rank`, or null if there is none."""
    if rank == 0:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), F.col("ids"), apply_edit
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode arrays of token ids into a `text` column.

    Null arrays are treated as empty. Control pieces, null ids and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.coalesce(
        F.col(ids_col).try_cast("array<int>"), F.array().cast("array<int>")
    )
    decoded = with_arrow_columns(
        df, ids, lambda x: {"text": _decode(x, vocabulary)}, "text binary"
    )
    return decoded.withColumn("text", sanitize_text("text"))


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> dict:
    unique_segments, segment_ids, text_offsets = _split_segments(texts, vocabulary)
    lattice = Lattice(vocabulary, *to_bytes(unique_segments))
    token_counts = np.diff(lattice.id_offsets)[segment_ids]
    token_offsets = lengths_to_offsets(token_counts)
    margins = lattice.margins[segment_ids]
    ids = to_lists(
        lattice.ids[concat_ranges(lattice.id_offsets[segment_ids], token_counts)],
        token_offsets[text_offsets],
    )
    costs = row_sums(lattice.costs[segment_ids], text_offsets)
    get_paths = cache(partial(lattice.n_best, n=n_best))

    def find_alternatives(first: int, stop: int, best_cost: int) -> list[tuple]:
        beam = [(best_cost, [])]
        for idx in sorted(
            first + np.argsort(margins[first:stop], kind="stable")[: n_best - 1]
        ):
            (base_cost, base_ids), *alt_paths = get_paths(segment_ids.item(idx))
            start = token_offsets.item(idx) - token_offsets.item(first)
            beam += [
                (total + cost - base_cost, [*edits, (start, len(base_ids), alt_ids)])
                for total, edits in beam
                for cost, alt_ids in alt_paths
            ]
            beam = heapq.nsmallest(n_best, beam, key=itemgetter(0))
        return [(-total * COST_UNIT, edits) for total, edits in beam[1:]]

    spans = pairwise(text_offsets.tolist())
    return {
        "ids": ids,
        "log_prob": -costs * COST_UNIT,
        "alternatives": [
            find_alternatives(*span, cost) for span, cost in zip(spans, costs.tolist())
        ],
        "round_trip": pc.equal(_decode(ids, vocabulary), texts.cast(pa.binary())),
    }


def _split_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into segments and return (distinct segments, segment ids, per-text offsets)."""
    content, offsets = to_bytes(texts)
    if vocabulary.adds_space:
        non_empty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_bytes(content, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.spellings))
    content, piece_offsets = to_bytes(vocabulary.spellings.take(ids[in_vocabulary]))
    counts = row_sums(
        in_vocabulary, lengths_to_offsets(id_lists.value_lengths().to_numpy())
    )
    decoded = from_bytes(content, piece_offsets[lengths_to_offsets(counts)])
    if not vocabulary.adds_space:
        return decoded
    without_space = pc.binary_replace_slice(decoded, 0, 1, "")
    return pc.if_else(pc.starts_with(decoded, " "), without_space, decoded)
