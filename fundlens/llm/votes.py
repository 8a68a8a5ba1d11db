"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on counts of distinct vote patterns, so the input size depends on the
labelers rather than the corpus.
"""

import numpy as np

from fundlens.llm.ordinal import sigmoid

# Priors: the fraction of candidates that are positive, a labeler's reliability, and the strength
# of the reliability prior as a pseudo-count of votes.
CLASS_PRIOR = 0.3
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

_MAX_ITERATIONS = 1000


def logit(prob):
    """Return the log-odds of a probability (the inverse of the logistic function)."""
    return np.log(prob / (1 - prob))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when voting and each pattern's positive-class probability.

    ``votes`` has a row per pattern and a column per labeler, holding 1, -1 or 0 (abstain).
    Expectation-maximisation alternates between the two estimates, with accuracy floored at 0.5.
    Single-vote patterns are excluded from the accuracy update, as they only reflect the prior.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    weights = counts * ((votes != 0).sum(axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(logit(CLASS_PRIOR) + votes @ logit(reliability))
        correct = (weights * posterior) @ (votes > 0) + (weights * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            weights @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(accuracy, 0.5, 0.999)
        if np.allclose(previous, reliability, rtol=0, atol=1e-9):
            break
    return reliability, posterior


def fit_soft_label_regression(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels, with a ridge penalty centred on ``prior``.

    Updates use a fixed Hessian bound (Böhning and Lindsay, 1988), so each one reduces the loss.
    """
    inv_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        gradient = (
            (counts * (sigmoid(features @ weights) - soft_labels)) @ features
            + weights
            - prior
        )
        update = inv_hessian_bound @ gradient
        weights = weights - update
        if np.abs(update).max() < 1e-7:
            break
    return weights
