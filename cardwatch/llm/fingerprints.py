"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

All prefix hashes of a text are computed in one pass. Any span can then be hashed in constant time,
so spans can be compared without rescanning them, and a binary search finds the longest common
extension of any two positions. Hashes use three bases modulo a 31-bit prime. Accidental collisions
occur about once in 2 ** 93 pairs, but the hashes are not cryptographically secure.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from cardwatch.llm.batches import with_arrow_columns, sanitize_text
from cardwatch.llm.text import Characters

MODULUS = 2**31 - 1
# Primitive roots of the modulus.
BASES = (742_938_285, 950_706_376, 1_226_874_159)


def _modular_power(bases: Sequence[int], exponents: np.ndarray) -> np.ndarray:
    """Raise each base (rows) to each exponent (columns) mod ``MODULUS`` by repeated squaring."""
    result = np.ones((len(bases), len(exponents)), np.int64)
    square = np.array(bases)[:, None]
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        result = np.where(exponents >> bit & 1, result * square % MODULUS, result)
        square = square * square % MODULUS
    return result


class PowerCache:
    """Cache of the powers of the hash bases, reused across slices and grown on demand."""

    def __init__(self):
        self._table = np.ones((len(BASES), 1), np.uint32)

    def first(self, count: int) -> np.ndarray:
        """Return the powers for exponents in ``[0, count)``."""
        while (n_cached := self._table.shape[1]) < count:
            new_powers = (
                self._table[:, : count - n_cached]
                * _modular_power(BASES, np.array([n_cached]))
                % MODULUS
            )
            self._table = np.hstack([self._table, new_powers.astype(np.uint32)])
        return self._table[:, :count]


class PrefixHashes:
    """Prefix hash arrays for a batch of concatenated texts.

    Positions are code point offsets into the concatenation; ``starts`` holds each text's offset.
    All methods are vectorized over their array arguments.
    """

    def __init__(self, texts: pa.Array, power_cache: PowerCache | None = None):
        code_points, offsets = Characters.of(texts)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._powers = (power_cache or PowerCache()).first(len(code_points) + 1)
        self._sums = np.zeros(self._powers.shape, np.int64)
        coefficients = code_points.astype(np.int64) + 1
        for base_powers, prefix_sums in zip(self._powers, self._sums, strict=True):
            terms = coefficients * base_powers[:-1]
            # Mersenne reduction (2 ** 31 is 1 mod this prime) keeps the residue and avoids overflow.
            np.cumsum((terms & MODULUS) + (terms >> 31), out=prefix_sums[1:])

    def _shifted_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[:, starts + lengths] - self._sums[:, starts]) % MODULUS

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span, with one row per base."""
        inverses = [pow(base, -1, MODULUS) for base in BASES]
        return (
            self._shifted_hashes(starts, lengths)
            * _modular_power(inverses, starts)
            % MODULUS
        )

    def fingerprints(self) -> list[str]:
        """Encode each text's length and hashes as a 32-digit hex string."""
        fields = np.vstack([self.lengths, self.span_hashes(self.starts, self.lengths)])
        return [row.tobytes().hex() for row in fields.T.astype(">u4")]

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether the spans of ``lengths`` starting at ``left`` and ``right`` are equal."""
        left_hashes = self._shifted_hashes(left, lengths) * self._powers[:, right]
        right_hashes = self._shifted_hashes(right, lengths) * self._powers[:, left]
        return ((left_hashes - right_hashes) % MODULUS == 0).all(axis=0)

    def extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the longest match length from two positions (or before them), up to ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid * backwards
            is_equal = self.spans_equal(left - shift, right - shift, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def common_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the common prefix and non-overlapping suffix lengths for pairs of text indices."""
        min_lengths = np.minimum(self.lengths[left], self.lengths[right])
        prefix = self.extensions(self.starts[left], self.starts[right], min_lengths)
        ends = self.starts + self.lengths
        return prefix, self.extensions(
            ends[left], ends[right], min_lengths - prefix, backwards=True
        )


def with_fingerprints(df: DataFrame, compare_cols: Sequence[str] = ()) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with each column in ``compare_cols``.

    For a column ``x`` this adds ``x_fingerprint``; ``x_prefix`` and ``x_suffix``, the lengths in
    code points of the common prefix and of the common suffix of the remainder; and ``x_likeness``,
    their sum divided by the longer text's length. This similarity is 1 if and only if the texts
    are equal, including when both are empty.
    """
    power_cache = PowerCache()

    def compare_texts(*columns: pa.Array) -> dict:
        hashes = PrefixHashes(pa.concat_arrays(columns), power_cache)
        fingerprints = pa.array(hashes.fingerprints(), pa.string())
        text_idx, *compare_indices = np.arange(len(fingerprints)).reshape(
            len(columns), -1
        )
        result = {"fingerprint": fingerprints.take(text_idx)}
        for name, other_idx in zip(compare_cols, compare_indices, strict=True):
            prefix, suffix = hashes.common_ends(text_idx, other_idx)
            max_lengths = np.maximum(
                hashes.lengths[text_idx], hashes.lengths[other_idx]
            )
            result |= {
                f"{name}_fingerprint": fingerprints.take(other_idx),
                f"{name}_prefix": prefix,
                f"{name}_suffix": suffix,
                f"{name}_likeness": np.where(
                    max_lengths, (prefix + suffix) / np.maximum(max_lengths, 1), 1
                ),
            }
        return result

    output_fields = (
        "fingerprint` string",
        "prefix` long",
        "suffix` long",
        "likeness` double",
    )
    schema = [
        "fingerprint string",
        *(f"`{name}_{field}" for name in compare_cols for field in output_fields),
    ]
    return with_arrow_columns(
        df,
        compare_texts,
        ", ".join(schema),
        [sanitize_text(x) for x in ("text", *compare_cols)],
    )


def with_common_extension(
    df: DataFrame, left_col: str, left_pos: Column, right_col: str, right_pos: Column
) -> DataFrame:
    """Add the match lengths in code points ``before`` and ``after`` a position in two texts.

    This extends a seed match, such as a shared shingle, to the full shared passage. Two spans of n
    code points starting at these positions are equal if and only if ``after`` is at least n.
    Positions are zero-based; both results are null if either position is null or out of bounds.
    """
    power_cache = PowerCache()

    def extend_matches(
        left_texts: pa.Array, right_texts: pa.Array, positions: pa.ListArray
    ) -> dict:
        hashes = PrefixHashes(pa.concat_arrays([left_texts, right_texts]), power_cache)
        starts = hashes.starts.reshape(2, -1)
        lengths = hashes.lengths.reshape(2, -1)
        raw_offsets = positions.flatten().fill_null(-1).to_numpy().reshape(-1, 2).T
        offsets = np.clip(raw_offsets, 0, lengths)
        is_invalid = (offsets != raw_offsets).any(axis=0)
        before = hashes.extensions(
            *(starts + offsets), offsets.min(axis=0), backwards=True
        )
        after = hashes.extensions(*(starts + offsets), (lengths - offsets).min(axis=0))
        return {
            "before": pa.array(before, mask=is_invalid),
            "after": pa.array(after, mask=is_invalid),
        }

    positions = array(left_pos.cast("long"), right_pos.cast("long"))
    inputs = [sanitize_text(left_col), sanitize_text(right_col), positions]
    return with_arrow_columns(df, extend_matches, "before long, after long", inputs)
