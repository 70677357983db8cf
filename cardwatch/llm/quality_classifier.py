"""A quality classifier that needs no hand-made labels.

Overlapping heuristics vote on every document. A label model learns from the votes of the whole
corpus how far to trust each of them, and its posterior labels train a linear scorer on hashed
words and word shapes. The scorer needs only the text and grades it on a continuous scale.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when

from cardwatch.llm.arrays import SparseRows, splitmix64
from cardwatch.llm.batches import with_arrow_columns, split_text_batches
from cardwatch.llm.calibration import sigmoid
from cardwatch.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from cardwatch.llm.sampling import sample_texts
from cardwatch.llm.signals import with_text_counts
from cardwatch.llm.text import tokenize_whitespace


class LabellingFunction(NamedTuple):
    """SQL predicates on text counts that vote bad (checked first) or good, or else abstain."""

    name: str
    bad: str
    good: str


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", "n_symbols > 0.1 * n_words + 1", "n_symbols < 0.02 * n_words"
    ),
    LabellingFunction(
        "letters", "n_letters < 0.8 * word_chars - 10", "n_letters > 0.92 * word_chars"
    ),
    LabellingFunction(
        "capitals", "n_capitals > 0.3 * n_letters + 5", "n_capitals < 0.15 * n_letters"
    ),
    LabellingFunction(
        "plain_words",
        "n_plain_words < 0.7 * n_words - 1",
        "n_plain_words > 0.85 * n_words",
    ),
    LabellingFunction(
        "echoes",
        "n_echoed_words > 0.25 * n_words + 1",
        "n_echoed_words < 0.12 * n_words",
    ),
    LabellingFunction(
        "top_word", "n_top_word > 0.25 * n_words + 2", "n_top_word < 0.15 * n_words + 2"
    ),
    LabellingFunction(
        "repeats", "n_repeat_words > 0.6 * n_words", "n_repeat_words < 0.3 * n_words"
    ),
    # Vocabulary size grows roughly as a power of text length (Heaps' law).
    LabellingFunction(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.72) - 1",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    LabellingFunction(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words - 5 AND 10 * n_words + 10",
        "word_chars BETWEEN 3 * n_words AND 7.5 * n_words",
    ),
)

# With n labelling functions, the aggregated vote counts have at most 3 ** n rows.
MAX_LABELLING_FUNCTIONS = 12

_BUCKETS = 1 << 18
# Added to the word count when normalizing frequencies, since short texts are weak evidence.
_DAMPING_WORDS = 10
_STEPS = 80
_STEP_SIZE = 8.0
_MOMENTUM = 0.9
_PENALTY = 1e-5


def _character_kind(character: str) -> int:
    predicates = (
        str.isupper,
        str.isalpha,
        str.isdigit,
        lambda c: c in ".!?",
        lambda c: c in ",;:",
    )
    return next(
        (i for i, predicate in enumerate(predicates) if predicate(character)),
        len(predicates),
    )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return square roots of the relative frequencies of hashed words, shapes and shape bigrams.

    A shape encodes the character classes of a word's first and last two characters, and whether
    the word repeats either of the previous two.
    """
    words = tokenize_whitespace(texts)
    char_classes = words.distinct.classes(_character_kind).astype(np.int64)
    first = words.distinct.bounds[:-1]
    last = words.distinct.bounds[1:] - 1
    base_shapes = (
        char_classes[first] << 6
        | char_classes[np.maximum(last - 1, first)] << 3
        | char_classes[last]
    )
    shapes = base_shapes[words.ids] << 2 | words.repeats(1) << 1 | words.repeats(2)
    prev_shapes = np.where(
        np.diff(words.rows, prepend=-1) == 0, np.roll(shapes, 1) + 2, 1
    )
    (word_hashes,) = words.distinct.hashes(None)
    hashes = np.concatenate(
        [
            word_hashes[words.ids],
            splitmix64(shapes),
            splitmix64(prev_shapes << 11 | shapes),
        ]
    )
    buckets = (hashes & np.uint64(_BUCKETS - 1)).astype(np.int64)
    counts = SparseRows.summing(len(texts), np.tile(words.rows, 3), buckets)
    totals = 3 * (words.counts + _DAMPING_WORDS)
    return counts._replace(values=np.sqrt(counts.values / totals[counts.rows]))


class QualityModel(NamedTuple):
    """Linear quality model, with the estimated accuracy of each labelling function."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good quality, or 0 if it has no words."""
        features = hashed_features(texts)
        return np.where(
            features.lengths > 0, sigmoid(features.dot(self.weights) + self.bias), 0.0
        )


def with_votes(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Add the text counts and ``votes``, an array with one vote per labelling function."""
    votes = [
        when(expr(lf.bad), BAD).when(expr(lf.good), GOOD).otherwise(ABSTAIN)
        for lf in labelling_functions
    ]
    return with_text_counts(documents).withColumn("votes", array(*votes))


def _vote_matrix(
    table: pa.Table, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.array(table["votes"].to_pylist(), np.int64).reshape(
        -1, len(labelling_functions)
    )


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of the soft ``label`` on ``text`` using Nesterov momentum.

    The bias is fixed at the prior log-odds, so a text with no evidence scores the base rate.
    """
    batches = [
        (hashed_features(batch["text"]), batch["label"].to_numpy())
        for batch in split_text_batches(examples.combine_chunks().to_batches())
    ]
    n_positive = sum(labels.sum() for _, labels in batches)
    bias = float(np.log((n_positive + 1) / (len(examples) - n_positive + 1)))
    weights = np.zeros(_BUCKETS)
    velocity = np.zeros(_BUCKETS)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        gradient = _PENALTY * lookahead
        for features, labels in batches:
            errors = (sigmoid(features.dot(lookahead) + bias) - labels) / len(examples)
            np.add.at(
                gradient, features.columns, features.values * errors[features.rows]
            )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return weights, bias


def fit(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 4_000,
    max_bytes: int = 8 << 20,
) -> QualityModel:
    """Train a quality model on unlabelled documents.

    The label model is fitted to the count of each vote pattern over all documents with words. It
    then labels up to ``max_examples`` distinct texts, totalling at most ``max_bytes``, to train the
    linear model. If the corpus has no words, the model scores 0.5 for any text that has words.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")

    def vote_on_nonempty(texts: DataFrame) -> DataFrame:
        return with_votes(texts, labelling_functions).where("n_words > 0")

    texts = documents.select("text")
    vote_counts = (
        vote_on_nonempty(texts).groupBy("votes").count().orderBy("votes").toArrow()
    )
    label_model = LabelModel.fit(
        _vote_matrix(vote_counts, labelling_functions), vote_counts["count"].to_numpy()
    )

    sample = (
        vote_on_nonempty(sample_texts(texts, max_examples, max_bytes))
        .select("text", "votes")
        .distinct()
    )
    examples = sample.toArrow().sort_by("text")
    labels = label_model.posterior(_vote_matrix(examples, labelling_functions))
    weights, bias = _fit_scorer(examples.append_column("label", pa.array(labels)))
    names = [lf.name for lf in labelling_functions]
    return QualityModel(
        weights, bias, dict(zip(names, label_model.accuracies, strict=True))
    )


def score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``kept`` (``score >= threshold``).

    A text without words scores 0.
    """
    scored = with_arrow_columns(
        documents, lambda texts: {"score": model.scores(texts)}, "score double"
    )
    return scored.withColumn("kept", col("score") >= threshold)
