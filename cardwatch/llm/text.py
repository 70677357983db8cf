"""Vectorized character and word operations on batches of texts, backed by flat arrays."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    splitmix64,
    parent_row_indices,
    concat_ranges,
)

WHITE_SPACE = " \t\n\v\f\r"


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Characters(NamedTuple):
    """The concatenated code points of a batch of strings and the offsets that delimit them."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Characters":
        """Decode strings into code points. The input must not contain nulls."""
        utf32 = str(raw_bytes(strings)[0].data, "utf-8").encode("utf-32-le")
        return cls(
            np.frombuffer(utf32, "<u4"),
            lengths_to_offsets(pc.utf8_length(strings).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of code points in each string."""
        return np.diff(self.bounds)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return each character's uint8 class, calling ``classify`` once per distinct character."""
        table = np.zeros(int(self.codes.max(initial=0)) + 1, np.uint8)
        table[:128] = 1
        table[self.codes[self.codes >= 128]] = 1
        code_points = np.flatnonzero(table)
        table[code_points] = [classify(chr(code)) for code in code_points.tolist()]
        return table[self.codes]

    def count(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the characters matching ``predicate`` in each string."""
        return np.diff(lengths_to_offsets(self.classes(predicate))[self.bounds])

    def hashes(self, *prefix_lengths: int | None) -> list[np.ndarray]:
        """Return a 64-bit hash per string for each prefix length (None hashes the full string)."""
        starts, lengths = self.bounds[:-1], self.lengths
        positions = concat_ranges(np.zeros_like(starts), lengths)
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(splitmix64(positions << 21 | self.codes), out=prefix_sums[1:])
        ends = [
            starts + (lengths if n is None else np.minimum(lengths, n))
            for n in prefix_lengths
        ]
        return [splitmix64(prefix_sums[end] - prefix_sums[starts]) for end in ends]


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``rows`` holds its text's row index, ``ids`` its index into ``distinct``, and
    ``starts`` its code point offset within its text. ``counts`` holds the number of words per text.
    """

    counts: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    distinct: Characters

    @classmethod
    def of(cls, texts: pa.Array, is_word_char: Callable[[str], bool]) -> "Words":
        """Tokenize texts into maximal runs of characters that satisfy ``is_word_char``."""
        characters = Characters.of(texts)
        in_word = np.pad(characters.classes(is_word_char).view(bool), 1)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[characters.bounds] = False
        starts = np.flatnonzero(in_word[1:] > continues_word)
        ends = np.flatnonzero(in_word[:-1] > continues_word)

        data, _ = raw_bytes(texts)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        split_offsets = np.append(
            byte_offsets[np.column_stack([starts, ends]).ravel()], len(data)
        )
        words = (
            binary_array(data, split_offsets)
            .take(np.arange(0, len(split_offsets) - 1, 2))
            .dictionary_encode()
        )

        counts = np.diff(np.searchsorted(starts, characters.bounds))
        rows = parent_row_indices(counts)
        distinct = Characters.of(words.dictionary.view(pa.large_string()))
        ids = words.indices.to_numpy().astype(np.int64)
        return cls(counts, rows, ids, starts - characters.bounds[rows], distinct)

    def frequencies(self) -> SparseRows:
        """Count the occurrences of each distinct word in each text."""
        return SparseRows.summing(len(self.counts), self.rows, self.ids)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def repeats(self, lag: int) -> np.ndarray:
        """Return whether each word equals the one ``lag`` positions earlier in the same text."""
        is_repeat = np.zeros(len(self.ids), bool)
        curr, prev = slice(lag, None), slice(None, -lag)
        is_repeat[curr] = (self.ids[curr] == self.ids[prev]) & (
            self.rows[curr] == self.rows[prev]
        )
        return is_repeat


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving punctuation and case."""
    return Words.of(texts, lambda character: character not in WHITE_SPACE)


def tokenize_letters(texts: pa.Array) -> Words:
    """Lowercase texts and extract runs of letters and combining marks."""
    return Words.of(
        pc.utf8_lower(texts),
        lambda character: unicodedata.category(character)[0] in "LM",
    )
