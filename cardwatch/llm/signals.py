"""Exact counts per text, from which the quality rules and labellers derive their signals."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide

from cardwatch.llm.arrays import SparseRows
from cardwatch.llm.batches import with_arrow_columns
from cardwatch.llm.text import WHITE_SPACE, Words, tokenize_whitespace

SYMBOLS = "#*$%&|<>"
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_echoed_words",
    "n_distinct_words",
    "n_top_word",
)

_WINDOW_WORDS = 3


def _in_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in its text."""
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(words.rows[:-last_offset] == words.rows[last_offset:])
    ngram_ids = words.rows[starts]
    radix = len(words.distinct.bounds)
    for offset in range(_WINDOW_WORDS):
        ngram_ids = pd.factorize(ngram_ids * radix + words.ids[starts + offset])[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.ids), bool)
    covered[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return covered


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim(lines.flatten(), WHITE_SPACE), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(rows, minlength=len(texts))
    n_distinct = SparseRows.summing(len(texts), rows, line_ids).lengths
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the columns that :func:`with_text_counts` adds."""
    words = tokenize_whitespace(texts)
    distinct_words = words.distinct
    frequencies = words.frequencies()
    letter_counts = distinct_words.count(str.isalpha)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, frequencies.rows, frequencies.values)
    per_distinct_word = {
        "word_chars": distinct_words.lengths,
        "n_symbols": distinct_words.count(lambda character: character in SYMBOLS),
        "n_letters": letter_counts,
        "n_capitals": distinct_words.count(str.isupper),
        "n_plain_words": (letter_counts > 0)
        & (distinct_words.lengths - letter_counts <= 1),
    }
    return {
        "n_words": words.counts,
        "n_repeat_words": words.totals(_in_repeated_windows(words)),
        "n_echoed_words": words.totals(words.repeats(1) | words.repeats(2)),
        "n_distinct_words": frequencies.lengths,
        "n_top_word": top_word_counts,
        **{
            name: words.totals(values[words.ids])
            for name, values in per_distinct_word.items()
        },
        **_line_counts(texts),
    }


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the counts below, all 0 for a null or empty text. Words are split on ASCII whitespace.

    ====================  ====================================================================
    ``n_words``           words
    ``word_chars``        code points in words
    ``n_symbols``         characters in ``#*$%&|<>``
    ``n_lines``           non-blank lines
    ``n_dup_lines``       non-blank lines that duplicate an earlier line
    ``n_repeat_words``    words in any trigram that occurs more than once
    ``n_letters``         letters, of which ``n_capitals`` are uppercase
    ``n_plain_words``     words made of letters and at most one other character
    ``n_echoed_words``    words that repeat either of the previous two
    ``n_distinct_words``  distinct words
    ``n_top_word``        occurrences of the most frequent word
    ====================  ====================================================================
    """
    return with_arrow_columns(
        documents, text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return try_divide(numerator, denominator)
