"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with eight MinHash values, and the sorted labels form the leaves of a prefix
trie. The common prefix of two leaves shrinks as their distance in sort order grows.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lexmill.llm.arrays import (
    from_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_ends,
    to_bytes,
    to_lists,
)
from lexmill.llm.tiles import Tiles
from lexmill.plans.graphs import merge_components

_DIGITS = 8
_MAX_TREES = 128
_FALSE_REJECTION_RATE = 1e-9


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds a pair of similarity `threshold` with probability at least `recall`.

    Prefix length adapts to the local density around each leaf. A leaf's scan stops once it has
    both reached the target recall and covered `neighbours` other leaves. Leaves in dense regions,
    such as boilerplate, use the longest prefix the target allows; isolated ones use shorter ones.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    neighbours: int = 16

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.trees <= _MAX_TREES
        ):
            raise ValueError(f"A setting is out of range in {self}")
        if self.chance_to_meet(np.ones(self.trees)) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def chance_to_meet(self, prefix_lengths: np.ndarray) -> float:
        """Return the probability that a pair at the threshold collides in at least one tree."""
        return 1 - np.prod(1 - self.threshold**prefix_lengths)

    @cached_property
    def prefixes(self) -> np.ndarray:
        """Prefix length per tree, shortened round-robin until the target recall is reached."""
        lengths = np.full(self.trees, _DIGITS)
        while self.chance_to_meet(lengths) < self.recall:
            lengths[lengths.argmax()] -= 1
        return lengths

    @cached_property
    def subtree_depth(self) -> int:
        """Minimum prefix length for a match. Tries are partitioned across tasks at this depth."""
        shortest = int(self.prefixes.min())
        return shortest - 1 if shortest > _DIGITS // 2 else shortest

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching digits across all trees, for a false rejection rate of at most 1e-9."""
        n, p = self.trees * _DIGITS, self.threshold
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(tail <= _FALSE_REJECTION_RATE for tail in tails)

    def sign(self, elements: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Compute the MinHash `signature` (all tree labels) and `subtrees` for each set of hashes.

        Empty sets are not assigned to any subtree.
        """
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = (elements >> 32).astype(np.uint32)
        multipliers = mix64(np.arange(self.trees * _DIGITS)).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, m, permuted), starts)
            for m in multipliers
        ]
        hashes = mix64(np.stack(min_hashes, axis=1)).reshape(
            len(starts), self.trees, _DIGITS
        )
        subtrees = mix64(hashes[:, :, : self.subtree_depth].sum(axis=2)).view(np.int64)
        subtrees = subtrees * _MAX_TREES + np.arange(self.trees)
        row_offsets = lengths_to_offsets(non_empty) * self.trees
        return {
            "signature": from_bytes(
                hashes.astype(np.uint8).ravel(), row_offsets * _DIGITS
            ),
            "subtrees": to_lists(subtrees.ravel(), row_offsets),
        }

    def near_first(self, tiles: Tiles) -> np.ndarray:
        """Return whether each leaf forms a candidate pair with the first leaf in its tile."""
        signatures = _unpack_signatures(tiles)
        return self._agree(
            signatures, signatures[tiles.offsets[offsets_to_row_indices(tiles.offsets)]]
        )

    def walk(self, tiles: Tiles) -> pa.RecordBatch:
        """Return edges (`a`, `b`) spanning candidates among subtree leaves (`key`, `signature`).

        Colliding leaves are a candidate pair unless their full signatures rule out the threshold.
        """
        leaves = np.arange(len(tiles.rows))
        tile_ids = offsets_to_row_indices(tiles.offsets)
        tree_ids = tiles.rows["group"].to_numpy() % _MAX_TREES
        signatures = _unpack_signatures(tiles)
        labels = signatures.view(">u8")[leaves, tree_ids].astype(np.uint64)
        order = np.lexsort((labels, tile_ids))
        keys = tiles.rows["key"].to_numpy()[order]
        signatures = signatures[order]
        label_prefixes = labels[order] >> (
            8 * (_DIGITS - self.prefixes[tree_ids])
        ).astype(np.uint64)
        scan_ends = np.clip(
            leaves + 1 + self.neighbours,
            run_ends(tile_ids, label_prefixes),
            run_ends(tile_ids),
        )

        roots = leaves
        active = leaves
        cursors = leaves + 1
        component_run_ends = leaves + 1
        while (in_range := cursors < scan_ends[active]).any():
            active = active[in_range]
            cursors = cursors[in_range]
            is_match = self._agree(signatures[active], signatures[cursors])
            if (roots[active[is_match]] != roots[cursors[is_match]]).any():
                roots = merge_components(roots, active[is_match], cursors[is_match])
                component_run_ends = run_ends(roots)
            cursors = np.where(
                roots[active] == roots[cursors],
                component_run_ends[cursors],
                cursors + 1,
            )
        return pa.record_batch({"a": keys, "b": keys[roots]}).filter(roots != leaves)

    def _agree(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        matching_digits = np.bitwise_count(
            (signatures == other_signatures).view(np.uint64)
        ).sum(axis=1)
        return matching_digits >= self.least_agreement


def _unpack_signatures(tiles: Tiles) -> np.ndarray:
    return to_bytes(tiles.rows["signature"])[0].reshape(len(tiles.rows), -1)
