"""Estimate the reliability of weak labelers from their agreement alone.

Implements the one-coin model of Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm", 1979, with a uniform prior over the two classes.
"""

import numpy as np

from filmloom.llm.linear import sigmoid

# Weight of the prior reliability, as a pseudo-count of votes.
PRIOR_VOTES = 20

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes and each row's positive-class probability.

    Each row of ``votes`` is a pattern of 1, -1 and 0 (abstain), and ``counts`` is the number of
    examples with that pattern. Estimates are clipped so that no labeler is worse than chance.
    """
    reliabilities = priors
    for _ in range(_MAX_ITERATIONS):
        p_positive = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        expected_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.maximum(estimates, 0.5)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, p_positive
