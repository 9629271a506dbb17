"""Weak supervision: learn from the votes of noisy labelers without ground-truth labels.

Both training steps use only the count of each vote pattern, so their input size is independent of corpus size.
See Dawid and Skene (1979), and Ratner et al., "Data Programming" (2016).
"""

import numpy as np

from siltworks.llm.ordinal import sigmoid

ITERATIONS = 100
# A labeler's prior accuracy is weighted by a fixed pseudo-count plus a fraction of its vote count. Without the
# proportional term, the estimate for a labeler that rarely overlaps with others could drift on a large corpus.
PRIOR_VOTES, PRIOR_SHARE = 20, 1.0
# Keep accuracy above 0.5 so that a frequently outvoted labeler's vote against a span never counts in its favour.
MIN_ACCURACY = 0.55


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    `votes` has one row per pattern and one column per labeler, with values 1, -1 or 0 (abstain). Assumes
    independent labeler errors and a uniform class prior.
    """
    n_votes = counts @ (votes != 0)
    n_prior = PRIOR_VOTES + PRIOR_SHARE * n_votes
    accuracies = prior
    for _ in range(ITERATIONS):
        posterior = soft_labels(votes, accuracies)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracies = np.maximum(
            (n_correct + n_prior * prior) / (n_votes + n_prior), MIN_ACCURACY
        )
    return accuracies


def vote_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return the log-odds weight of each labeler's vote."""
    return np.log(accuracies / (1 - accuracies))


def soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    return sigmoid(votes @ vote_weights(accuracies))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels by Newton's method, with L2 regularisation towards `prior_weights`."""
    weights = prior_weights
    for _ in range(ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - labels)) + weights - prior_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior_weights))
        weights = weights - np.linalg.solve(hessian, gradient)
    return weights
