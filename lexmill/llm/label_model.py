"""A generative model of noisy labelling functions (LFs) that needs no ground-truth labels.

Given a document's latent label, each LF fires with a probability that may depend on one other LF,
so that correlated LFs are not double-counted. Expectation maximization (EM) alternates between
estimating these probabilities and the labels; known labels stay fixed.

The dependencies are edges of the maximum spanning tree over conditional mutual information (Chow
and Liu, 1968). Too many edges would explain away the agreement that reveals the label, so the
Bayesian information criterion (BIC) decides how many of the strongest are kept.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lexmill.llm.arrays import sigmoid

_STRUCTURE_SEARCH_ROUNDS = 2
_MAX_STEPS = 300
_CONVERGENCE_TOLERANCE = 1e-5
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class VoteCounts:
    """Distinct boolean vote patterns (the rows of `votes`) and their document counts.

    `labelled[y]` counts documents with known label y, and `unlabelled` counts those without one.
    """

    votes: np.ndarray
    unlabelled: np.ndarray
    labelled: np.ndarray

    def by_label(self, posterior: np.ndarray) -> np.ndarray:
        """Return expected document counts by label and pattern, given P(label = 1 | pattern)."""
        return self.labelled + self.unlabelled * np.stack([1 - posterior, posterior])


@dataclass(frozen=True)
class LabelModel:
    """A model with label `priors`, where LF v depends on `parents[v]` (v itself if it has none).

    `rates[label, parent fired, v]` is the probability that v fires; no parent counts as not fired.
    """

    priors: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and vote pattern."""
        lf_indices = np.arange(len(self.parents))
        rates = self.rates[
            :, _parent_votes(votes, self.parents).astype(int), lf_indices
        ]
        return (
            np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
            + np.log(self.priors)[:, None]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_joint_0, log_joint_1 = self.log_joint(votes)
        return sigmoid(log_joint_1 - log_joint_0)

    def accuracies(self, counts: VoteCounts) -> np.ndarray:
        """Estimate, for each LF, the fraction of documents it fires on that have label 1."""
        fire_counts = (
            counts.by_label(self.posterior(counts.votes)) @ counts.votes + _PSEUDO_COUNT
        )
        return fire_counts[1] / fire_counts.sum(axis=0)

    def correlations(self, counts: VoteCounts) -> np.ndarray:
        """Return the correlation matrix of the LFs, conditioned on the label."""
        covariance = 0
        for doc_counts in counts.by_label(self.posterior(counts.votes)):
            residuals = counts.votes - doc_counts @ counts.votes / (
                doc_counts.sum() + _PSEUDO_COUNT
            )
            covariance += (residuals.T * doc_counts) @ residuals
        scale = np.sqrt(covariance.diagonal() + 1e-9)
        return covariance / np.outer(scale, scale)


def fit_label_model(counts: VoteCounts, polarities: np.ndarray) -> LabelModel:
    """Fit a label model, initializing EM from `polarities`, the label each LF should indicate."""
    initial_posterior = posterior = (
        counts.votes[:, polarities == 1].any(axis=1).astype(float)
    )
    lf_indices = np.arange(len(polarities))
    edge_penalty = np.log(counts.by_label(initial_posterior).sum() + 2)

    def bic_score(model: LabelModel) -> float:
        log_joint = model.log_joint(counts.votes)
        log_likelihood = counts.unlabelled @ np.logaddexp(*log_joint) + np.sum(
            counts.labelled * log_joint
        )
        return log_likelihood - edge_penalty * np.count_nonzero(
            model.parents != lf_indices
        )

    for _ in range(_STRUCTURE_SEARCH_ROUNDS):
        parents, gains = _fit_chow_liu_tree(counts.votes, counts.by_label(posterior))
        thresholds = [np.inf, *gains[gains > edge_penalty]]
        forests = (
            np.where(gains >= threshold, parents, lf_indices)
            for threshold in thresholds
        )
        best_model = max(
            (_m_step(counts, forest, initial_posterior) for forest in forests),
            key=bic_score,
        )
        posterior = best_model.posterior(counts.votes)
    return best_model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != np.arange(len(parents)))


def _m_step(
    counts: VoteCounts, parents: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    parent_fired = _parent_votes(counts.votes, parents)
    parent_states = np.stack([~parent_fired, parent_fired])
    for _ in range(_MAX_STEPS):
        doc_counts = counts.by_label(posterior)
        fire_counts = doc_counts @ (parent_states & counts.votes)
        trial_counts = doc_counts @ parent_states
        rates = (fire_counts + _PSEUDO_COUNT) / (trial_counts + 2 * _PSEUDO_COUNT)
        label_totals = doc_counts.sum(axis=1) + [1, _PSEUDO_COUNT]
        model = LabelModel(
            label_totals / label_totals.sum(), parents, rates.swapaxes(0, 1)
        )
        previous = posterior
        posterior = model.posterior(counts.votes)
        if np.abs(posterior - previous).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return model


def _fit_chow_liu_tree(
    votes: np.ndarray, doc_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each LF's parent in the maximum spanning tree and that edge's log-likelihood gain."""
    n = votes.shape[1]
    mutual_info = np.zeros((n, n))
    for a, b in combinations(range(n), 2):
        for weights in doc_counts:
            joint = (
                np.bincount(2 * votes[:, a] + votes[:, b], weights, 4).reshape(2, 2)
                + 1e-9
            )
            independent = np.outer(joint.sum(axis=1), joint.sum(axis=0)) / joint.sum()
            mutual_info[a, b] += (joint * np.log(joint / independent)).sum()
    mutual_info += mutual_info.T

    parents = np.arange(n)
    gains = np.zeros(n)
    unvisited = np.ones(n, bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > gains)
        parents[improved], gains[improved] = node, mutual_info[node, improved]
    return parents, gains
