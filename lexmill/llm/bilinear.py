"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (NCE).

Context embeddings are combined linearly into a predicted vector, whose dot product with a
candidate's embedding is added to that candidate's log prior (Mnih and Teh, 2012). A two-level
hierarchical softmax (class, then symbol within the class) normalizes the scores exactly.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from lexmill.llm.arrays import lengths_to_offsets, sigmoid

_SCORING_BATCH_ROWS = 2048
# Logits up to this magnitude can be exponentiated safely in float32.
_MAX_SAFE_LOGIT = 50


@dataclass(frozen=True)
class LogBilinear:
    """A model with `fan_out` classes of `fan_out` symbols; symbol s is in class `s // fan_out`.

    `weights` stacks the symbol output embeddings, the class output embeddings, the symbol context
    embeddings, and one square matrix per context position. `log_priors` aligns with the first two
    blocks: log P(symbol | class), followed by log P(class).
    """

    fan_out: int
    log_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ) -> Self:
        """Initialize a model that predicts the unigram distribution given by `frequencies`."""
        fan_out = math.isqrt(len(frequencies))
        class_totals = frequencies.reshape(fan_out, fan_out).sum(axis=1)
        priors = np.concatenate(
            [
                frequencies / class_totals.repeat(fan_out),
                class_totals / class_totals.sum(),
            ]
        )
        blocks = [
            np.zeros((len(priors), dimensions)),
            np.random.default_rng(seed).normal(0, 0.1, (len(frequencies), dimensions)),
            np.tile(np.eye(dimensions) / context**0.5, (context, 1)),
        ]
        return cls(
            fan_out,
            np.log(priors).astype(np.float32),
            np.vstack(blocks, dtype=np.float32),
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of context symbols."""
        n = self.fan_out
        log_probs = np.zeros(len(targets))
        classes = (targets // n).astype(np.uint16)
        class_order = np.argsort(classes, kind="stable")
        for class_id, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            for batch_start in range(start, stop, _SCORING_BATCH_ROWS):
                rows = class_order[
                    batch_start : min(batch_start + _SCORING_BATCH_ROWS, stop)
                ]
                predicted = (
                    self._context_vectors(contexts.take(rows, axis=0)) @ self._mixing
                )
                class_log_probs = self._log_softmax(predicted, n * n, class_id)
                log_probs[rows] = class_log_probs + self._log_softmax(
                    predicted, class_id * n, targets[rows] % n
                )
        return log_probs

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the NCE ascent gradient, using `n_noise` uniform samples per softmax level."""
        n = self.fan_out
        dimensions = self.weights.shape[1]
        noise_samples = rng.integers(0, n, (len(targets), 2 * n_noise))
        noise_samples[:, :n_noise] += (targets - targets % n)[:, None]
        noise_samples[:, n_noise:] += n * n
        candidates = np.column_stack([targets, n * n + targets // n, noise_samples])

        context_vectors = self._context_vectors(contexts)
        predicted = context_vectors @ self._mixing
        output_vectors = self.weights.take(candidates, axis=0)
        scores = (
            np.einsum("bcd,bd->bc", output_vectors, predicted)
            + self.log_priors[candidates]
        )
        errors = -sigmoid(scores - math.log(n_noise / n))
        errors[:, :2] += 1
        predicted_grad = np.einsum("bc,bcd->bd", errors, output_vectors)

        rows = np.vstack([candidates.T, contexts.T + len(self.log_priors)]).ravel()
        grad_terms = np.empty((len(rows) // len(targets), len(targets)))
        output_terms, context_terms = np.split(grad_terms, [candidates.shape[1]])
        context_grad = (self._mixing @ predicted_grad.T).reshape(
            -1, dimensions, len(targets)
        )
        errors = np.ascontiguousarray(errors.T)
        predicted = np.ascontiguousarray(predicted.T)
        grad_by_dim = np.empty(self.weights.shape[::-1], np.float32)
        for dim, dim_grad in enumerate(grad_by_dim):
            output_terms[:] = errors * predicted[dim]
            context_terms[:] = context_grad[:, dim]
            dim_grad[:] = np.bincount(rows, grad_terms.ravel(), len(dim_grad))
        grad_by_dim[:, -len(self._mixing) :] = predicted_grad.T @ context_vectors
        return grad_by_dim.T

    @property
    def _mixing(self) -> np.ndarray:
        return self.weights[len(self.log_priors) + self.fan_out**2 :]

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        vectors = self.weights[len(self.log_priors) :].take(contexts, axis=0)
        return vectors.reshape(len(contexts), -1)

    def _log_softmax(
        self, predicted: np.ndarray, first_row: int, targets: np.ndarray | int
    ) -> np.ndarray:
        output_rows = slice(first_row, first_row + self.fan_out)
        logits = self.weights[output_rows] @ predicted.T
        log_priors = self.log_priors[output_rows]
        if max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT:
            logits -= logits.max(axis=0)
        target_logits = logits[targets, np.arange(len(predicted))] + log_priors[targets]
        return target_logits - np.log(np.exp(log_priors) @ np.exp(logits, out=logits))
