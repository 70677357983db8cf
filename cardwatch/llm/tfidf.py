"""TF-IDF vectors over words and their stems.

A stem is a fixed-length word prefix, which relates inflected and compound forms in any language
(McNamee, Nicholas and Mayfield: Addressing morphological variation in alphabetic languages, 2009).
Terms are identified by their 64-bit hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import SparseRows, find_sorted_indices
from cardwatch.llm.batches import sanitize_text, split_text_batches
from cardwatch.llm.text import tokenize_letters

STEM_LENGTHS = (4, 6)


def term_entries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes and three arrays with one entry per (text, word, term).

    The arrays hold the text's row, the term's index in the hashes, and the word's count in the text.
    """
    words = tokenize_letters(texts)
    distinct_words = words.distinct
    frequencies = words.frequencies()
    min_lengths = np.array([0, *STEM_LENGTHS])[:, None]
    hashes = (
        np.stack(distinct_words.hashes(None, *STEM_LENGTHS)).view(np.int64)
        ^ min_lengths
    )
    terms, inverse = np.unique(hashes, return_inverse=True)
    term_types, entries = np.nonzero(
        distinct_words.lengths[frequencies.columns] >= min_lengths
    )
    term_indices = inverse.reshape(hashes.shape)[
        term_types, frequencies.columns[entries]
    ]
    return terms, frequencies.rows[entries], term_indices, frequencies.values[entries]


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    terms, rows, term_indices, counts = term_entries(texts)
    columns = find_sorted_indices(vocabulary, terms)[term_indices]
    in_vocab = columns >= 0
    return SparseRows.summing(
        len(texts), rows[in_vocab], columns[in_vocab], counts[in_vocab]
    )


class TfIdf(NamedTuple):
    """A sorted ``vocabulary`` and the inverse document frequency of each term."""

    vocabulary: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, vocabulary: np.ndarray) -> "TfIdf":
        """Compute IDF weights over all documents. Each task emits at most one count per term."""

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra slot after the last term holds the document count.
            counts = np.zeros(len(vocabulary) + 1, np.int64)
            for batch in split_text_batches(batches):
                np.add.at(counts, _term_counts(batch["text"], vocabulary).columns, 1)
                counts[-1] += len(batch)
            nonzero_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"place": nonzero_indices, "texts": counts[nonzero_indices]}
            )

        texts = documents.select(sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(
            count_doc_frequencies, "place long, texts long"
        )
        merged_counts = (
            partial_counts.groupBy("place").agg(F.sum("texts").alias("texts")).toArrow()
        )
        totals = np.zeros(len(vocabulary) + 1)
        totals[merged_counts["place"].to_numpy()] = merged_counts["texts"].to_numpy()
        return cls(vocabulary, 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Encode each text as a unit vector of ``(1 + log count) * idf`` over the vocabulary."""
        counts = _term_counts(texts, self.vocabulary)
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        return counts._replace(values=weights).normalized()
