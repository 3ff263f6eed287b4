"""Multinomial logistic regression trained with FTRL-Proximal, plus probability calibration.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), with
one weight per feature and class. The L1 penalty keeps most weights at exactly zero.
"""

from dataclasses import dataclass

import numpy as np

from starledger.llm.char_ngrams import SparseRows


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a learning rate schedule (``alpha``, ``beta``) and elastic-net penalties (``l1``, ``l2``).

    The optimizer state has shape (2, features, classes) and holds the adjusted gradient sums and
    the sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss."""
        grad_sums, sq_sums = state
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> np.ndarray:
        """Train for one epoch over the examples in order and return the new state."""
        state = state.copy()
        for start, end, label in zip(examples.offsets, examples.offsets[1:], labels):
            features = examples.features[start:end]
            values = examples.values[start:end]
            grad_sums, sq_sums = active_state = state.take(features, axis=1)
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_sq_sums = sq_sums + gradient**2
            state[0, features] = (
                grad_sums
                + gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
            )
            state[1, features] = new_sq_sums
        return state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with a pseudocount of one error, so that a
    perfectly classified set does not drive the temperature to zero.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (n_examples + 2) / (n_classes - 1))
    targets[np.arange(n_examples), labels] = (n_examples + 1) / (n_examples + 2)
    low, high = 1e-2, 1e2
    # Bisect: the loss is convex in the inverse temperature, so its derivative changes sign only once.
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
