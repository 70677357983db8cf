"""Word-level language identification with a linear-chain conditional random field.

Each word is scored on its affixes, character n-grams and lexicon entry. Learned transitions
propagate that evidence to ambiguous neighbours, which segments code-switched text into spans.
Training needs only document-level labels: runs of words from documents in different languages
are concatenated into synthetic code-switched sequences.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from cardwatch.llm.arrays import (
    lengths_to_offsets,
    list_array,
    splitmix64,
    parent_row_indices,
    find_sorted_indices,
    concat_ranges,
    struct_array,
)
from cardwatch.llm.batches import SLICE_BYTES, with_arrow_columns, unused_name
from cardwatch.llm.crf import Posterior
from cardwatch.llm.sampling import sample_texts
from cardwatch.llm.text import Characters, Words, tokenize_letters

UNDETERMINED = "und"
MAX_LANGUAGES = 250

_BUCKETS = 1 << 17
_AFFIX_LENGTHS = (1, 2, 3)
_NGRAM_LENGTHS = (1, 2, 3)
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS, _MEAN_RUNS = 12, 4
_BATCH_WORDS = 4_096
_MIN_UPDATES = 60
_STEP_SIZE = 0.15
_TRANSITION_STEP_SIZE = 0.5


class Lexicon(NamedTuple):
    """Sorted word ``hashes``, each with a code for the set of languages in which it is common."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, words: Words, labels: np.ndarray, n_languages: int) -> "Lexicon":
        """Build a lexicon from words with one language label each."""
        frequent_ids = np.flatnonzero(np.bincount(words.ids) >= _LEXICON_MIN_COUNT)
        entry_indices = find_sorted_indices(frequent_ids, words.ids)
        counts = np.zeros((len(frequent_ids) + 1, n_languages))
        np.add.at(counts, (entry_indices, labels), 1)
        frequencies = counts[:-1] / np.maximum(counts.sum(axis=0), 1)
        is_common = frequencies >= 0.2 * frequencies.max(axis=1, keepdims=True)
        hashes = words.distinct.hashes(None)[0][frequent_ids]
        order = np.argsort(hashes)
        return cls(
            hashes[order],
            (is_common * splitmix64(np.arange(n_languages))).sum(axis=1)[order],
        )


class WordFeatures(NamedTuple):
    """Hashed feature ``buckets`` for a batch of words, with per-word offsets in ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Characters, lexicon: Lexicon) -> "WordFeatures":
        """Extract n-gram, prefix, suffix, whole-word and lexicon features for each word."""
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        lengths = words.lengths
        remaining = np.repeat(ends, lengths) - np.arange(len(words.codes))
        # Pack up to three code points into one integer, zero-padded past the end of the word.
        ngrams = {0: np.zeros(len(words.codes), np.uint64)}
        for n in range(1, max(_NGRAM_LENGTHS + _AFFIX_LENGTHS) + 1):
            ngrams[n] = ngrams[n - 1] << 21 | np.roll(words.codes, 1 - n) * (
                remaining >= n
            )
        (word_hashes,) = words.hashes(None)
        char_features = [ngrams[n] for n in _NGRAM_LENGTHS]
        word_features = [
            *(ngrams[n][starts] for n in _AFFIX_LENGTHS),
            *(ngrams[n][np.maximum(ends - n, starts)] for n in _AFFIX_LENGTHS),
            word_hashes,
            np.append(lexicon.codes, np.uint64(0))[
                find_sorted_indices(lexicon.hashes, word_hashes)
            ],
        ]

        offsets = lengths_to_offsets(len(word_features) + len(char_features) * lengths)
        ngram_indices = len(char_features) * np.arange(len(words.codes))
        ngram_indices += len(word_features) * (parent_row_indices(lengths) + 1)
        indexed_features = [
            (offsets[:-1] + n, values) for n, values in enumerate(word_features)
        ]
        indexed_features += [
            (ngram_indices + n, values) for n, values in enumerate(char_features)
        ]
        buckets = np.empty(offsets[-1], np.int64)
        for salt, (indices, values) in zip(
            splitmix64(np.arange(len(indexed_features))), indexed_features, strict=True
        ):
            buckets[indices] = splitmix64(values ^ salt) & np.uint64(_BUCKETS - 1)
        return cls(buckets, offsets)

    def take(self, word_ids: np.ndarray) -> "WordFeatures":
        """Select the features of the words at the given indices."""
        lengths = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return WordFeatures(
            self.buckets[concat_ranges(self.bounds[word_ids], lengths)],
            lengths_to_offsets(lengths),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each language (rows) and word (columns)."""
        return np.stack(
            [
                np.add.reduceat(lang_weights[self.buckets], self.bounds[:-1])
                for lang_weights in weights
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights, transition scores and training alphabet for the sorted ``languages``."""

    languages: tuple[str, ...]
    alphabet: frozenset[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> dict:
        """Compute the columns that :func:`identify_language` adds."""
        words = tokenize_letters(texts)
        n_texts = len(texts)
        scores = WordFeatures.of(words.distinct, self.lexicon).scores(self.weights)
        starts = np.diff(words.rows, prepend=-1) != 0
        marginals = Posterior.of(
            scores[:, words.ids], self.transitions, starts
        ).marginals()

        weighted = (
            marginals * words.distinct.count(self.alphabet.__contains__)[words.ids]
        )
        letter_counts = np.maximum(words.totals(words.distinct.lengths[words.ids]), 1)
        lang_fractions = (
            np.stack(
                [
                    np.bincount(words.rows, word_weights, n_texts)
                    for word_weights in weighted
                ]
            )
            / letter_counts
        )
        has_letter = words.totals(words.distinct.count(str.isalpha)[words.ids]) > 0
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        is_span_start = starts | (np.diff(labels, prepend=-1) != 0)
        is_span_end = np.roll(is_span_start, -1)
        spans = struct_array(
            lang=lang_codes.take(labels[is_span_start]),
            start=words.starts[is_span_start],
            end=words.starts[is_span_end]
            + words.distinct.lengths[words.ids[is_span_end]],
        )
        return {
            "lang_pred": lang_codes.take(
                np.where(has_letter, lang_fractions.argmax(axis=0), len(lang_codes) - 1)
            ),
            "score": has_letter * np.minimum(lang_fractions.max(axis=0), 1),
            "lang_spans": list_array(
                spans, np.bincount(words.rows[is_span_start], minlength=n_texts)
            ),
        }


def _shuffle_word_runs(
    row_ids: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of words, returning the word positions and a mask of sequence starts."""
    is_run_start = (np.diff(row_ids, prepend=-1) != 0) | (
        rng.random(len(row_ids)) < 1 / _MEAN_RUN_WORDS
    )
    run_starts = np.flatnonzero(is_run_start)
    order = rng.permutation(len(run_starts))
    lengths = np.diff(run_starts, append=len(row_ids))[order]
    starts = np.zeros(len(row_ids), bool)
    starts[lengths_to_offsets(lengths)[:-1]] = rng.random(len(order)) < 1 / _MEAN_RUNS
    starts[::_BATCH_WORDS] = True
    return concat_ranges(run_starts[order], lengths), starts


def train(texts: pa.Array, langs: pa.Array) -> LanguageModel:
    """Maximise the conditional likelihood of code-switched sequences with AdaGrad."""
    languages = tuple(sorted(set(langs.to_pylist()))) or (UNDETERMINED,)
    words = tokenize_letters(texts)
    labels = pc.index_in(langs, pa.array(languages)).to_numpy()[words.rows]
    lexicon = Lexicon.of(words, labels, len(languages))
    features = WordFeatures.of(words.distinct, lexicon)

    weights = np.zeros((len(languages), _BUCKETS), np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)

    def apply_adagrad(
        params: np.ndarray,
        accumulator: np.ndarray,
        gradient: np.ndarray,
        step_size: float,
    ) -> None:
        accumulator += gradient**2
        params += step_size * gradient / np.sqrt(accumulator)

    rng, n_updates = np.random.default_rng(0), 0
    while len(labels) and n_updates < _MIN_UPDATES:
        positions, starts = _shuffle_word_runs(words.rows, rng)
        for start, end in pairwise(
            [*range(0, len(positions), _BATCH_WORDS), len(positions)]
        ):
            batch = features.take(words.ids[positions[start:end]])
            targets = np.eye(len(languages))[:, labels[positions[start:end]]]
            posterior = Posterior.of(
                batch.scores(weights), transitions, starts[start:end]
            )
            for lang_idx, errors in enumerate(targets - posterior.marginals()):
                feature_errors = np.repeat(errors, np.diff(batch.bounds))
                gradient = np.bincount(batch.buckets, feature_errors, _BUCKETS)
                apply_adagrad(
                    weights[lang_idx],
                    weight_accumulator[lang_idx],
                    gradient,
                    _STEP_SIZE,
                )
            non_starts = np.flatnonzero(~posterior.starts)
            gradient = (
                targets[:, non_starts - 1] @ targets[:, non_starts].T
                - posterior.transition_counts()
            )
            apply_adagrad(
                transitions, transition_accumulator, gradient, _TRANSITION_STEP_SIZE
            )
            n_updates += 1
    alphabet = frozenset(map(chr, np.unique(words.distinct.codes).tolist()))
    return LanguageModel(languages, alphabet, lexicon, weights, transitions)


def fit(
    labelled: DataFrame, max_examples: int = 4_000, max_bytes: int = 3 << 20
) -> LanguageModel:
    """Fit a model on the rows where both ``text`` and ``lang`` are non-null.

    Samples at most ``max_examples`` distinct texts totalling ``max_bytes``, roughly balanced across
    languages. A model trained on no examples predicts ``und`` for every text.
    """
    non_null = labelled.select("text", col("lang").cast("string")).dropna()
    lang_counts = non_null.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = create_map(*(lit(value) for row in lang_counts for value in row))
    sample = sample_texts(
        non_null,
        max_examples,
        max_bytes,
        count_by_lang[col("lang")] if lang_counts else None,
    )
    table = (
        sample.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("text", "ascending")])
    )
    return train(table["text"].combine_chunks(), table["lang"].combine_chunks())


def _slice_bytes(model: LanguageModel) -> int:
    """Return the slice size, scaled down as inference memory grows with the number of languages."""
    return SLICE_BYTES * 4 // max(len(model.languages), 4)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``lang_spans``, using only the text.

    The score is the expected fraction of letters in words of the predicted language, so it is low
    for mixed-language text; letters unseen in training count toward no language. Ties are broken
    alphabetically. A text with no letters is ``und`` with score 0. Each span has the ``lang`` of a
    run of words and its ``start`` and exclusive ``end`` in code points.
    """
    spans_type = "array<struct<lang: string, start: int, end: int>>"
    schema = f"lang_pred string, score double, lang_spans {spans_type}"
    return with_arrow_columns(
        documents, model.label, schema, slice_bytes=_slice_bytes(model)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows that score at least ``min_score``, filling a null ``lang`` with the prediction.

    The default keeps bilingual texts and drops those with no letters, an unknown script or no
    dominant language. An untrained model only drops texts with no letters.
    """
    if not model.alphabet:
        return documents.where(col("text").rlike(r"\p{L}"))
    pred_col = unused_name(documents, "lang")
    score_col = unused_name(documents, "score")

    def predict(texts: pa.Array) -> dict:
        predictions = model.label(texts)
        return {pred_col: predictions["lang_pred"], score_col: predictions["score"]}

    schema = f"{pred_col} string, {score_col} double"
    return (
        with_arrow_columns(documents, predict, schema, slice_bytes=_slice_bytes(model))
        .where((col(score_col) >= min_score) & (col(pred_col) != UNDETERMINED))
        .withColumn("lang", coalesce("lang", pred_col))
        .drop(pred_col, score_col)
    )
