"""A generative label model that combines weak voters' votes into a label probability.

The true label is latent. Conditioned on it, each voter depends on at most one other, so voters
with correlated errors are not double-counted. Expectation-maximization estimates the voters'
accuracies, and each iteration selects the strongest dependencies: a maximum spanning tree of
conditional mutual information (Chow and Liu, 1968). An iteration needs only the expected counts of
vote pairs, which are additive over any partitioning of the corpus.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MOST_ROUNDS, _SETTLED_CHANGE = 500, 1e-4
_SMOOTHING = 0.08

# Maps rows of binary votes to the probability that each row's label is 1.
PosteriorFn = Callable[[np.ndarray], np.ndarray]


class LabelModel(NamedTuple):
    """Model parameters. ``joint[y, i, a, j, b]`` is P(vote i = a, vote j = b | label = y)."""

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def _marginals(self) -> np.ndarray:
        return np.einsum("yiaia->yia", self.joint)

    @property
    def accuracies(self) -> np.ndarray:
        """For each voter, the probability that the label is 1 when it votes 1."""
        positive_vote_probs = self.prior[:, None] * self._marginals[:, :, 1]
        return positive_vote_probs[1] / positive_vote_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The mutual information of each pair of voters, conditioned on the label, in nats."""
        independent = (
            self._marginals[:, :, :, None, None] * self._marginals[:, None, None]
        )
        return np.einsum(
            "y,yiajb->ij", self.prior, self.joint * np.log(self.joint / independent)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of binary votes."""
        marginals = self._marginals
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for voter, parent in enumerate(self.parents):
            likelihood = marginals[:, voter, votes[:, voter]]
            if parent != voter:
                joint_prob = self.joint[
                    :, voter, votes[:, voter], parent, votes[:, parent]
                ]
                likelihood = joint_prob / marginals[:, parent, votes[:, parent]]
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the tree. The first voter is the root and its own parent."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


def count_vote_pairs(
    votes: np.ndarray, probs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the expected row count for each label and pair of votes.

    Each row of ``votes`` occurs ``counts`` times and has label 1 with probability ``probs``.
    """
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(
        len(votes), 2 * votes.shape[1]
    )
    return np.stack(
        [(one_hot.T * (prob * counts)) @ one_hot for prob in (1 - probs, probs)]
    )


def _maximize_likelihood(counts: np.ndarray) -> LabelModel:
    """Estimate the model from the output of ``count_vote_pairs`` (the M-step).

    Counts are smoothed towards independent voters, each voting 1 at its overall rate. Smoothing
    towards even odds would make rare voters count as evidence for a label they never occur with.
    """
    n_voters = counts.shape[1] // 2
    label_counts = counts[:, 0, 0] + counts[:, 1, 1]
    rates = (np.einsum("yaa->a", counts) + 1) / (label_counts.sum() + 2)
    independent = np.outer(rates, rates)
    np.fill_diagonal(independent, rates)
    smoothed = counts + _SMOOTHING * independent
    totals = label_counts + _SMOOTHING
    joint = (smoothed / totals[:, None, None]).reshape(2, n_voters, 2, n_voters, 2)
    model = LabelModel(totals / totals.sum(), joint, np.arange(n_voters))
    return model._replace(parents=_maximum_spanning_tree(model.correlations))


def fit_label_model(
    count_corpus_pairs: Callable[[PosteriorFn], np.ndarray],
    guess: PosteriorFn,
    labeled_counts: np.ndarray | float = 0.0,
    guess_weight: float = 0.0,
) -> LabelModel:
    """Fit a label model to a corpus by expectation-maximization.

    ``count_corpus_pairs`` returns the corpus's ``count_vote_pairs`` under a given posterior.

    Two regularizers keep the latent label from drifting to another property of the texts.
    ``labeled_counts`` holds the pair counts of labeled examples, scaled to weigh at least as much
    as the corpus. The initial ``guess`` also contributes to every iteration, at ``guess_weight``
    times the weight of the corpus. With neither, the fit relies only on agreement between voters.
    """
    initial_counts = count_corpus_pairs(guess)
    prior_counts = (
        labeled_counts * max(1.0, initial_counts.sum() / max(np.sum(labeled_counts), 1))
        + initial_counts * guess_weight
    )
    model = _maximize_likelihood(initial_counts + prior_counts)
    for _ in range(_MOST_ROUNDS):
        previous = model
        model = _maximize_likelihood(count_corpus_pairs(model.posterior) + prior_counts)
        if np.allclose(previous.joint, model.joint, rtol=0, atol=_SETTLED_CHANGE):
            break
    return model
