"""Sparse linear classifier over word stems, trained on soft labels.

A stem is a prefix of four to eight characters of a lowercased run of letters with a space appended,
so "scum " matches the exact word and "scum" matches any word with that prefix. Its feature value
(strength) is its count in the text. Counts are scaled down by the square root of the length for
texts over 300 words, since longer texts contain more incidental matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    sigmoid,
    to_lists,
)
from lexmill.llm.batches import (
    iter_chunks,
    sum_by_key,
    sanitize_text,
    with_arrow_columns,
)
from lexmill.llm.selections import sample_labelled_texts
from lexmill.llm.words import TokenizedTexts, split_letter_words
from lexmill.plans.scratch import short_lived_scratch

_STEM_LENGTHS = range(4, 9)
_SATURATION_COUNT = 3
_REFERENCE_LENGTH = 300
_DESCENT_ITERATIONS = 30
_MIN_LIFT = 3


@dataclass(frozen=True)
class StemClassifier:
    """Logistic regression on the strengths of `stems`, with non-negative weights."""

    stems: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1. Null or empty texts get the minimum score."""
        return with_arrow_columns(
            docs, sanitize_text(text_col), self._score, "score double"
        )

    def decisive(self) -> list[str]:
        """Return the stems whose words alone, at maximum strength, yield a positive prediction."""

        def sum_prefix_weights(stem: str) -> float:
            return self.weights[
                [stem.startswith(prefix) for prefix in self.stems]
            ].sum()

        return [
            s
            for s in self.stems
            if self.bias + _SATURATION_COUNT * sum_prefix_weights(s) > 0
        ]

    def _score(self, texts: pa.Array) -> dict:
        rows, columns, values = _build_sparse_features(
            split_letter_words(texts), self.stems
        )
        logits = np.bincount(rows, values * self.weights[columns], len(texts))
        return {"score": sigmoid(logits + self.bias)}


def fit_stem_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_stems: int = 1000,
    l1_penalty: float = 0.5,
) -> StemClassifier:
    """Train on a random sample of up to `max_documents` documents with a soft `label` in [0, 1].

    Spark counts all stems in the sample and selects the `max_stems` most associated with label 1.
    Only those features are collected to the driver, where `l1_penalty` prunes redundant stems.
    """
    with short_lived_scratch(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, max_documents)
        stems = _select_candidate_stems(sample, max_stems)
        schema = "columns array<bigint>, values array<double>"
        features_df = with_arrow_columns(
            sample, F.col("text"), partial(_extract_features, stems), schema
        )
        table = features_df.drop("text").toArrow().sort_by("doc_id").combine_chunks()
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    weights, bias = _fit_logistic_regression(
        rows, columns, values, table["label"].to_numpy(), len(stems), l1_penalty
    )
    nonzero = np.flatnonzero(weights)
    return StemClassifier(
        tuple(stems[column] for column in nonzero), weights[nonzero], bias
    )


def _stems_by_length(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the stems of all vocabulary words for each length, with null for words too short."""
    padded_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
    padded_lengths = pc.utf8_length(padded_words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(padded_words, 0, length)
        yield pc.if_else(pc.greater_equal(padded_lengths, length), stems, None)


def strength(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Normalize term counts by text length and cap them at `_SATURATION_COUNT`."""
    scale = np.sqrt(np.maximum(n_words / _REFERENCE_LENGTH, 1))
    return np.minimum(counts / scale, _SATURATION_COUNT)


def _compute_strengths(
    words: TokenizedTexts, word_to_column: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse (text index, column, strength) arrays, skipping words mapped to column -1."""
    columns = word_to_column[words.ids]
    positions = np.flatnonzero(columns >= 0)
    rows = offsets_to_row_indices(np.searchsorted(positions, words.offsets))
    packed_keys, counts = np.unique(rows << 32 | columns[positions], return_counts=True)
    return (
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        strength(counts, words.lengths()[packed_keys >> 32]),
    )


def _build_sparse_features(
    words: TokenizedTexts, stems: tuple[str, ...]
) -> list[np.ndarray]:
    feature_stems = pa.array(stems, pa.string())
    entries_by_length = (
        _compute_strengths(
            words, pc.index_in(word_stems, feature_stems).fill_null(-1).to_numpy()
        )
        for word_stems in _stems_by_length(words)
    )
    return [np.concatenate(arrays) for arrays in zip(*entries_by_length)]


def _extract_features(stems: tuple[str, ...], texts: pa.Array) -> dict:
    rows, columns, values = _build_sparse_features(split_letter_words(texts), stems)
    order = np.argsort(rows)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    entries = {"columns": columns, "values": values}
    return {name: to_lists(flat[order], offsets) for name, flat in entries.items()}


def _select_candidate_stems(sample: DataFrame, max_stems: int) -> tuple[str, ...]:
    """Select stems that occur in multiple positive texts, far more often than expected by chance."""
    prior = sample.agg((F.sum("label") + 1) / (F.count("*") + 2)).first()[0] or 0.5
    schema = "stem string, total double, positive double"
    total = F.col("total")
    positive = F.col("positive")
    positive_rate = (positive + prior) / (total + 1)
    ranked = (
        sum_by_key(sample, _stem_totals, schema, ["stem"])
        .filter(positive_rate * (1 - prior) >= _MIN_LIFT * prior * (1 - positive_rate))
        .filter(positive > _SATURATION_COUNT)
        .orderBy(F.round(positive * F.log(positive_rate / prior), 6).desc(), "stem")
    )
    totals = {row["stem"]: row["total"] for row in ranked.take(max_stems)}
    # Drop prefixes seen with only one continuation: there is no evidence they generalize to others.
    redundant = {
        stem[:-1]
        for stem, n in totals.items()
        if math.isclose(totals.get(stem[:-1], 0), n)
    }
    return tuple(stem for stem in totals if stem not in redundant)


def _stem_totals(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for chunk in iter_chunks(batch):
        words, labels = split_letter_words(chunk["text"]), chunk["label"].to_numpy()
        for stems in _stems_by_length(words):
            encoded = stems.dictionary_encode()
            rows, columns, values = _compute_strengths(
                words, encoded.indices.fill_null(-1).to_numpy()
            )
            if len(rows):
                total, positive = (
                    np.bincount(columns, v) for v in (values, values * labels[rows])
                )
                yield pa.table(
                    {"stem": encoded.dictionary, "total": total, "positive": positive}
                )


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_columns: int,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit on a sparse COO matrix using coordinate descent with clipped Newton steps."""
    order = np.argsort(columns, kind="stable")
    spans = pairwise(lengths_to_offsets(np.bincount(columns, minlength=n_columns)))
    features = [
        (rows[order[start:stop]], values[order[start:stop]]) for start, stop in spans
    ]
    weights = np.zeros(n_columns)
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1)))
    logits = np.full(len(labels), bias)

    def compute_newton_step(
        row_indices: np.ndarray | slice, x: np.ndarray | float, penalty: float
    ) -> float:
        probs = sigmoid(logits[row_indices])
        gradient = np.sum((labels[row_indices] - probs) * x) - penalty
        return min(max(gradient / (np.sum(probs * (1 - probs) * x * x) + 0.1), -1), 1)

    for _ in range(_DESCENT_ITERATIONS):
        for column, (row_indices, x) in enumerate(features):
            delta = max(
                compute_newton_step(row_indices, x, l1_penalty), -weights[column]
            )
            weights[column] += delta
            logits[row_indices] += delta * x
        delta = compute_newton_step(slice(None), 1.0, 0)
        bias, logits = bias + delta, logits + delta
    return weights, bias
