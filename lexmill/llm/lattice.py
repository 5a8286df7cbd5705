"""Segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

import heapq
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from lexmill.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Costs are fixed-point negative log probabilities, so that sums and ties are exact.
COST_UNIT = 1e-6
UNREACHABLE_COST = 1 << 62

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_EXTRA_HYPOTHESES = 256


@dataclass(frozen=True)
class Vocabulary:
    """A model's UTF-8 pieces and their costs, indexed by id, with a trie for prefix matching."""

    spellings: pa.Array
    costs: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool
    # The next trie state is the position of `256 * state + byte` in this index, plus one.
    transitions: pd.Index
    piece_of_state: np.ndarray
    # Whether two bytes can be adjacent within a piece, indexed by `256 * first + second`.
    joins: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> Self:
        """Load the vocabulary from a local model file.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so their
        probabilities are derived from the ranks using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        piece_bytes = [_piece_to_bytes(model, piece_id) for piece_id in ids]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )

        transitions = {}
        piece_of_state = [-1]
        byte_adjacency = np.zeros((256, 256), bool)
        byte_adjacency[:, 0x80:0xC0] = True
        for piece_id in (
            i for i in ids if not any(check(i) for check in special_checks)
        ):
            state = 0
            for byte in piece_bytes[piece_id]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
                piece_of_state += [-1] * (state == len(piece_of_state))
            piece_of_state[state] = piece_id
            for pair in pairwise(piece_bytes[piece_id]):
                byte_adjacency[pair] = True
        return cls(
            spellings=pa.array(piece_bytes, pa.binary()),
            costs=np.rint(-scores / COST_UNIT).astype(np.int64),
            byte_ids=np.array(
                [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
            ),
            adds_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
            transitions=pd.Index(np.array(list(transitions), np.int32)),
            piece_of_state=np.array(piece_of_state, np.int32),
            joins=byte_adjacency.ravel(),
        )


class Lattice:
    """Lattices and best paths for a batch of text segments, given as a ragged byte array.

    Node p follows byte p - 1, and node 0 is the start of every segment. Each edge is a piece.

    `ids` holds the best path of each segment, delimited by `id_offsets`. `costs` holds the costs of
    these paths, and `margins` the additional cost of each second-best path.
    """

    def __init__(
        self, vocabulary: Vocabulary, content: np.ndarray, offsets: np.ndarray
    ) -> None:
        segment_ids = offsets_to_row_indices(offsets)
        start, end, self._piece = _find_edges(
            vocabulary, content, offsets[1:][segment_ids]
        )
        segment_start = offsets[:-1].astype(np.int32)[segment_ids][start]
        self._source = np.where(start == segment_start, 0, start)
        self._cost = vocabulary.costs[self._piece]
        self._into = lengths_to_offsets(np.bincount(end, minlength=len(content) + 1))
        self._last = offsets[1:]
        self._forward = self._viterbi(end, end - segment_start)

        slack = self._forward[self._source] + self._cost - self._forward[end]
        tight_edges = np.flatnonzero(slack == 0)
        best_edge = np.full(len(content) + 1, len(end))
        np.minimum.at(best_edge, end[tight_edges], tight_edges)
        on_path = np.zeros(len(content) + 1, bool)
        nodes = self._last
        while len(nodes):
            on_path[nodes] = True
            nodes = self._source[best_edge[nodes]]
            nodes = nodes[nodes > 0]
        path = np.flatnonzero(on_path)
        self.ids = self._piece[best_edge[path]]
        self.id_offsets = np.searchsorted(path, offsets, side="right")
        self.costs = self._forward[self._last]

        slack[best_edge[path]] = UNREACHABLE_COST
        candidate_edges = np.flatnonzero(on_path[end])
        self.margins = np.full(len(self._last), UNREACHABLE_COST)
        np.minimum.at(
            self.margins, segment_ids[start[candidate_edges]], slack[candidate_edges]
        )

    def n_best(self, segment_id: int, n: int) -> list[tuple[int, list[int]]]:
        """Return up to `n` lowest-cost paths as (cost, piece ids), starting with the one in `ids`.

        Runs A* backward from the end of the segment. A node's forward score is an exact heuristic
        for the remaining cost, so only suffixes of the n results are expanded, and hypotheses
        outside the top n can safely be pruned.
        """
        end_node = int(self._last[segment_id])
        paths = []
        heap = [(int(self._forward[end_node]), end_node, 0, 0, None)]
        tiebreaker = count(1)
        while heap and len(paths) < n:
            total_cost, node, _, suffix_cost, suffix = heapq.heappop(heap)
            if node == 0:
                piece_ids = []
                while suffix:
                    piece_id, suffix = suffix
                    piece_ids.append(piece_id)
                paths.append((total_cost, piece_ids))
            for edge in range(self._into.item(node), self._into.item(node + 1)):
                source = self._source.item(edge)
                cost = suffix_cost + self._cost.item(edge)
                estimate = cost + self._forward.item(source)
                new_suffix = (self._piece.item(edge), suffix)
                heapq.heappush(
                    heap, (estimate, source, next(tiebreaker), cost, new_suffix)
                )
            if len(heap) > _EXTRA_HYPOTHESES + n:
                heap = heapq.nsmallest(n, heap)
        return paths

    def _viterbi(self, end: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Compute the minimum cost to reach each node, byte by byte, vectorized across segments."""
        forward = np.full(len(self._into) - 1, UNREACHABLE_COST)
        forward[0] = 0
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for start, stop in pairwise(lengths_to_offsets(np.bincount(depth))):
            edges = depth_order[start:stop]
            np.minimum.at(
                forward, end[edges], forward[self._source[edges]] + self._cost[edges]
            )
        return forward


def _find_edges(
    vocabulary: Vocabulary, content: np.ndarray, segment_ends: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and id of every piece matched within a segment, sorted by end."""
    matches = []
    starts = np.arange(len(content), dtype=np.int32)
    states = np.zeros(len(content), np.int32)
    for length in count(1):
        transition_keys = 256 * states + content[starts + (length - 1)]
        states = (
            vocabulary.transitions.get_indexer(transition_keys).astype(np.int32) + 1
        )
        piece_ids = vocabulary.piece_of_state[states]
        match_idx = np.flatnonzero(piece_ids >= 0)
        matches.append(
            (starts[match_idx], starts[match_idx] + length, piece_ids[match_idx])
        )
        active_idx = np.flatnonzero(
            (states > 0) & (starts + length < segment_ends[starts])
        )
        if not len(active_idx):
            break
        starts = starts[active_idx]
        states = states[active_idx]

    # Add byte-fallback edges for characters that have no single-character piece.
    char_idx = np.cumsum((content & 0xC0) != 0x80, dtype=np.int32)
    is_piece = np.zeros(len(content) + 1, bool)
    for start, end, _ in matches[:4]:
        first_char = char_idx[start]
        is_piece[first_char[first_char == char_idx[end - 1]]] = True
    fallback_idx = np.flatnonzero(~is_piece[char_idx]).astype(np.int32)
    matches = [
        *reversed(matches),
        (fallback_idx, fallback_idx + 1, vocabulary.byte_ids[content[fallback_idx]]),
    ]

    columns = [np.concatenate(column) for column in zip(*matches)]
    end_order = np.argsort(columns[1], kind="stable")
    return [column[end_order] for column in columns]


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_unknown(piece_id):
        return "\N{REPLACEMENT CHARACTER}".encode()
    return (
        b"" if model.is_control(piece_id) else piece.replace(_SPACE_MARK, " ").encode()
    )
