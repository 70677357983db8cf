"""Probability calibration for raw model scores."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 100
_RIDGE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Calibration(NamedTuple):
    """Platt scaling from scores to probabilities (Platt: Probabilistic outputs for SVMs, 1999)."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration curve on held-out scores.

        The slope is never negative: uninformative scores fall back to the smoothed positive rate.
        """
        num_positive = int(labels.sum())
        num_negative = len(labels) - num_positive
        baseline = cls(0.0, float(np.log((num_positive + 1) / (num_negative + 1))))
        if not num_positive or not num_negative or np.ptp(scores) == 0:
            return baseline
        # Label smoothing keeps the slope finite when the classes are separable.
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def compute_loss(params: np.ndarray) -> float:
            log_odds = design @ params
            return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

        params = np.array(baseline)
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(design @ params)
            hessian = (
                design.T * probabilities * (1 - probabilities)
            ) @ design + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
            while compute_loss(params + step) > compute_loss(params):
                step /= 2
            params += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*params.tolist()) if params[0] > 0 else baseline
