"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

The similarity of two weight vectors x and y is the sum, over their shared shingles i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. If no shingle repeats, it reduces to the Jaccard index. It
equals the collision probability of each signature component (Ertl: ProbMinHash, 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    parent_row_indices,
    concat_ranges,
)
from cardwatch.llm.text import tokenize_whitespace

SHINGLE_WORDS = 5

_MAX_ARRIVALS_PER_BATCH = 256


class Shingles(NamedTuple):
    """Each text's distinct shingles as sorted 64-bit ``hashes``, weighted by their ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int = SHINGLE_WORDS) -> "Shingles":
        """Build lowercase shingles of ``width`` words. A shorter text yields a single shingle."""
        words = tokenize_whitespace(pc.utf8_lower(texts))
        starts = lengths_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.distinct.hashes(None)[
            0
        ][words.ids]
        rolling_hashes = padded
        for step in range(1, width):
            rolling_hashes = splitmix64(rolling_hashes[:-1]) + padded[step:]

        lengths = np.diff(starts) - width + 1
        hashes = splitmix64(rolling_hashes[concat_ranges(starts[:-1], lengths)])
        offsets = lengths_to_offsets(lengths)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each shingle belongs to."""
        return parent_row_indices(np.diff(self.bounds))

    def least(self) -> np.ndarray:
        """Return the minimum shingle hash of each text."""
        return self.hashes[self.bounds[:-1]]

    def shares(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        rows = self.rows
        return self.counts / np.bincount(rows, self.counts)[rows]

    def similarity(self, left_row: int, right_row: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at two row indices."""
        left, right = (
            slice(self.bounds[n], self.bounds[n + 1]) for n in (left_row, right_row)
        )
        left_hashes = self.hashes[left]
        right_hashes = self.hashes[right]
        positions = np.minimum(
            np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
        )
        is_shared = right_hashes[positions] == left_hashes
        x = self.counts[left][is_shared]
        y = self.counts[right][positions[is_shared]]
        # When sorted by x / y, the max is the y term up to each shingle and the x term after it.
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sums = self.counts[left].sum() - np.cumsum(x)
        y_prefix_sums = self.counts[right].sum() - y.sum() + np.cumsum(y)
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` 16-bit components for each text.

        Each shingle is a Poisson process with its weight as the rate and its hash as the seed.
        Each arrival is assigned to a random component, which keeps the earliest-arriving shingle.
        Sampling stops for a shingle once its arrival time passes every component's first arrival.
        """
        first_arrival = np.full((len(self.bounds) - 1, size), np.inf)
        selected_hashes = np.zeros(first_arrival.shape, np.uint64)
        rows = self.rows
        seeds = self.hashes
        rates = self.counts
        last_times, num_drawn = np.zeros(len(seeds)), 0
        while len(rows):
            batch_size = min(max(num_drawn // 2, 1), _MAX_ARRIVALS_PER_BATCH)
            bits = splitmix64(
                np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
                + seeds
            )
            interarrivals = -np.log(
                ((bits >> np.uint64(24)).astype(np.int64) + 0.5) / 2.0**40
            )
            times = last_times + np.cumsum(interarrivals, axis=0) / rates
            components = (bits & np.uint64(2**24 - 1)).astype(np.int64) * size >> 24
            flat_indices = rows * size + components
            np.minimum.at(
                first_arrival.reshape(-1), flat_indices.ravel(), times.ravel()
            )
            earliest = np.flatnonzero(first_arrival.reshape(-1)[flat_indices] == times)
            selected_hashes.reshape(-1)[flat_indices.ravel()[earliest]] = seeds[
                earliest % len(seeds)
            ]

            active = np.flatnonzero(times[-1] < first_arrival.max(axis=1)[rows])
            rows = rows[active]
            seeds = seeds[active]
            rates = rates[active]
            last_times = times[-1, active]
            num_drawn += batch_size
        # Rehash with the component index so that different shingles only collide by chance.
        return splitmix64(
            splitmix64(selected_hashes) + np.arange(size, dtype=np.uint64)
        ).astype("<u2")
