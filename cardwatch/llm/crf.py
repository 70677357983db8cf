"""Forward-backward inference in linear-chain conditional random fields (Lafferty et al., 2001).

Sequences are concatenated into one batch. Arrays have shape ``(n_labels, n_positions)``, and
``starts`` is a boolean mask of the positions at which a sequence begins.
"""

from typing import NamedTuple

import numpy as np

_CHUNK_SIZE = 64
_TOLERANCE = 1e-10


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each position.

    Positions are split into chunks that are processed in parallel, each from an estimate of its
    incoming message. A chunk is recomputed if its estimate differs from the previous chunk's
    outgoing message. This converges to the exact messages, usually in two iterations, even for
    long sequences.
    """
    n_labels, n_positions = potentials.shape
    padding = (0, -n_positions % _CHUNK_SIZE)
    padded = np.pad(potentials, [(0, 0), padding], constant_values=1)
    chunks = padded.reshape(n_labels, -1, _CHUNK_SIZE).transpose(2, 0, 1).copy()
    is_start = np.pad(starts, padding, constant_values=True).reshape(-1, _CHUNK_SIZE).T
    messages = np.empty_like(chunks)
    incoming = np.ones(chunks.shape[1:])
    outgoing = incoming.copy()
    stale = np.arange(chunks.shape[2])
    while len(stale):
        # While most chunks are stale, recomputing all of them is cheaper than fancy indexing.
        active = stale if 2 * len(stale) < chunks.shape[2] else slice(None)
        message = incoming[:, active]
        for step in range(_CHUNK_SIZE):
            messages[step][:, active] = message = np.where(
                is_start[step, active], 1.0, message
            )
            belief = message * chunks[step][:, active]
            message = transitions.T @ (belief / belief.sum(axis=0))
        outgoing[:, active] = message
        previous = incoming
        incoming = np.roll(outgoing, 1, axis=1)
        has_changed = (np.abs(incoming - previous) > _TOLERANCE * incoming).any(axis=0)
        stale = np.flatnonzero(has_changed & ~is_start[0])
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]


class Posterior(NamedTuple):
    """Posterior distribution over labels, given emission and transition scores."""

    forward: np.ndarray
    potentials: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
    ) -> "Posterior":
        """Run forward-backward. ``transitions[a, b]`` scores label ``a`` followed by ``b``."""
        potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64)
        factors = np.exp(transitions - transitions.max())
        forward = _forward_messages(potentials, factors, starts)
        backward = _forward_messages(
            potentials[:, ::-1], factors.T, np.roll(starts, -1)[::-1]
        )[:, ::-1]
        return cls(forward, potentials, backward, factors, starts)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        beliefs = self.forward * self.potentials * self.backward
        return beliefs / beliefs.sum(axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_starts = np.flatnonzero(~self.starts)
        alpha = (self.forward * self.potentials)[:, non_starts - 1]
        weighted_beta = (self.potentials * self.backward)[:, non_starts]
        normalizers = (self.transitions.T @ alpha * weighted_beta).sum(axis=0)
        return self.transitions * (alpha / normalizers @ weighted_beta.T)
