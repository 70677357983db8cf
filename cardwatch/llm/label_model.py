"""Weak supervision label model that combines noisy labellers without ground truth.

Each labeller votes bad, votes good or abstains, with probabilities that depend only on the true
class. Expectation-maximisation estimates those probabilities from labeller agreement (Dawid and
Skene: Maximum likelihood estimation of observer error-rates, 1979).
"""

from typing import NamedTuple

import numpy as np

from cardwatch.llm.calibration import sigmoid

BAD, GOOD, ABSTAIN = 0, 1, 2

# Pseudocounts per true class (rows) and vote (columns); assumes labellers are better than random.
_PRIOR_VOTES = np.array([[2.0, 0.5, 1.0], [0.5, 2.0, 1.0]])
_MAX_STEPS = 500


class LabelModel(NamedTuple):
    """Class priors (``shares``) and vote probabilities (``chances[labeller, class, vote]``)."""

    shares: np.ndarray
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's accuracy, excluding abstentions."""
        joint_probs = self.chances[:, :, [BAD, GOOD]] * self.shares[:, None]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.chances[:, GOOD] / self.chances[:, BAD])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.shares[GOOD] / self.shares[BAD]))

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM on distinct vote patterns and their counts."""
        one_hot_votes = np.eye(3)[votes]
        # Each labeller detects only one kind of defect, so initialize from BAD votes, not a majority.
        p_good = 0.5 ** (votes == BAD).sum(axis=1) ** 2
        for _ in range(_MAX_STEPS):
            class_counts = counts * np.stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("cr,rlv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            class_priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(
                class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < 1e-9:
                break
        return model
