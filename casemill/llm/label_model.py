"""A generative label model for noisy, correlated labelling functions (LFs).

Conditioned on the latent label, the LFs form a Chow-Liu tree: each depends on the LF it is most
correlated with, so redundant LFs are not double-counted. The tree, LF accuracies and class balance
are estimated by expectation maximisation from vote pattern counts. Ground-truth labels, when
available, anchor the two classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 200

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of LF votes.

    ``fire_rates[label, lf, parent_vote]`` is the probability that the LF votes toxic.
    """

    balance: np.ndarray
    parents: np.ndarray
    fire_rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit to rows of binary ``votes`` weighted by ``counts``, with labels of 0, 1 or NaN."""
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if 0 < weights[is_labelled].sum() < weights[~is_labelled].sum():
            # Downweight unlabelled rows so they never outweigh labelled ones in a large corpus.
            weights[~is_labelled] *= (
                weights[is_labelled].sum() / weights[~is_labelled].sum()
            )
        toxic_prob = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(ITERATIONS):
            toxic_prob = np.where(is_labelled, labels, toxic_prob)
            model = cls._maximise(
                votes, np.stack([1 - toxic_prob, toxic_prob]) * weights
            )
            toxic_prob = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        rates = self.fire_rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_clean, log_toxic = log_likelihood + np.log(self.balance)[:, None]
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))

    @classmethod
    def _maximise(cls, votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
        """Run the M-step, given ``expected_counts[label, row]`` documents per label and pattern."""
        parents = _maximum_spanning_tree(
            sum(_mutual_information(votes, weights) for weights in expected_counts)
        )
        parent_votes = _get_parent_votes(votes, parents)
        parent_counts = np.stack(
            [expected_counts @ (parent_votes == vote) for vote in (0, 1)], axis=2
        )
        positive_counts = np.stack(
            [expected_counts @ (votes * (parent_votes == vote)) for vote in (0, 1)],
            axis=2,
        )
        # Where a class has no data, an LF falls back to its pooled rate and is uninformative.
        pooled_rates = (positive_counts.sum(axis=0) + _SMOOTHING) / (
            parent_counts.sum(axis=0) + 2 * _SMOOTHING
        )
        class_totals = expected_counts.sum(axis=1) + _SMOOTHING
        rates = (positive_counts + _SMOOTHING * pooled_rates) / (
            parent_counts + _SMOOTHING
        )
        return cls(class_totals / class_totals.sum(), parents, rates)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])


def _mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between LFs, multiplied by the total weight."""
    indicators = (1.0 - votes, 1.0 * votes)
    total = weights.sum() + 4e-9
    mutual_info = 0.0
    for a in indicators:
        for b in indicators:
            joint = (a.T * weights) @ b + 1e-9
            marginal_product = np.outer(weights @ a + 2e-9, weights @ b + 2e-9) / total
            mutual_info = mutual_info + joint * np.log(joint / marginal_product)
    return mutual_info


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, or -1 for the root (node 0)."""
    parents = np.zeros(len(edge_weights), int)
    best_weights = edge_weights[0].copy()
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    parents[0] = -1
    return parents
