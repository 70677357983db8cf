"""Toxicity scoring by k-nearest neighbours, with the labelled neighbours returned as evidence.

A few words can make a long text toxic, so full-text neighbours would match on topic rather than
tone. Each example is therefore reduced to selected features: terms that a likelihood-ratio test
associates with either label (Yang and Pedersen: A comparative study on feature selection, 1997).
A document's full TF-IDF vector is compared with these examples by exact cosine similarity. The
nearest ones vote with weight ``1 - cosine distance``, and a calibration curve fitted by
cross-validation converts the result to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, pmod, struct, xxhash64

from cardwatch.llm.arrays import (
    SparseRows,
    list_array,
    find_sorted_indices,
    struct_array,
)
from cardwatch.llm.batches import with_arrow_columns, split_text_batches
from cardwatch.llm.block_max import BlockMaxIndex, Neighbours
from cardwatch.llm.calibration import Calibration
from cardwatch.llm.probminhash import Shingles
from cardwatch.llm.sampling import sample_labelled
from cardwatch.llm.tfidf import TfIdf, term_entries
from cardwatch.sources.scratch import materialize

_FOLDS = 5
# A selected feature must be at least this many times as frequent in one class as in the other,
# and its G-test statistic must be significant at p = 0.001.
_MIN_RATE_RATIO, _MIN_STATISTIC = 8.0, 10.83
# Weight of the non-toxic prior in the neighbour vote.
_PRESUMPTION = 1.0


@dataclass(frozen=True)
class ToxicityConfig:
    """The number of voting ``neighbours`` and size limits for the model held by every task.

    Training uses up to ``max_examples`` distinct labelled texts totalling at most ``max_bytes``.
    The vocabulary is their ``max_terms`` most frequent terms; at most ``max_cues`` are indexed.
    """

    neighbours: int = 10
    max_examples: int = 20_000
    max_bytes: int = 96 << 20
    max_terms: int = 200_000
    max_cues: int = 4_000


def select_features(counts: np.ndarray, max_features: int) -> np.ndarray:
    """Return the sorted row indices of the most discriminative terms in ``counts[term, label]``."""
    totals = counts.sum(axis=0)
    if not totals.all():
        return np.zeros(0, np.int64)
    class_proportions = totals / totals.sum()
    expected = counts.sum(axis=1, keepdims=True) * class_proportions
    log_ratios = np.log(
        np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    )
    g_statistic = 2 * (counts * log_ratios).sum(axis=1)
    non_toxic_rate, toxic_rate = (counts / class_proportions + 1).T
    meets_rate_ratio = np.abs(np.log(toxic_rate / non_toxic_rate)) >= np.log(
        _MIN_RATE_RATIO
    )
    candidates = np.flatnonzero(meets_rate_ratio & (g_statistic >= _MIN_STATISTIC))
    return np.sort(
        candidates[np.argsort(-g_statistic[candidates], kind="stable")[:max_features]]
    )


class KnnClassifier:
    """A k-nearest-neighbours classifier that indexes labelled examples on selected features."""

    def __init__(
        self,
        vectors: SparseRows,
        toxic: np.ndarray,
        features: np.ndarray,
        n_neighbours: int,
    ):
        self.cues = features
        self.toxic = toxic
        self._neighbours = n_neighbours
        self._index = BlockMaxIndex(self._on_cues(vectors).normalized(), len(features))

    def _on_cues(self, vectors: SparseRows) -> SparseRows:
        reindexed = vectors._replace(
            columns=find_sorted_indices(self.cues, vectors.columns)
        )
        return reindexed.where(reindexed.columns >= 0)

    def vote(self, vectors: SparseRows) -> tuple[np.ndarray, Neighbours]:
        """Return each unit vector's weighted fraction of toxic votes and its nearest neighbours."""
        nearest = self._index.search(self._on_cues(vectors), self._neighbours)
        weights = nearest.similarities
        toxic_weight = (weights * np.append(self.toxic, False)[nearest.rows]).sum(
            axis=1
        )
        return toxic_weight / (weights.sum(axis=1) + _PRESUMPTION), nearest


class ToxicityModel(NamedTuple):
    """The fitted vectorizer, classifier, example ids and calibration used to score texts."""

    tfidf: TfIdf
    jury: KnnClassifier
    example_ids: pa.Array
    calibration: Calibration

    def assess(self, texts: pa.Array) -> dict:
        """Compute the columns that :func:`score` adds."""
        votes, nearest = self.jury.vote(self.tfidf.vectors(texts))
        found = nearest.rows >= 0
        evidence = struct_array(
            example_id=self.example_ids.take(nearest.rows[found]),
            toxic=self.jury.toxic[nearest.rows[found]],
            cosine=nearest.similarities[found],
        )
        return {
            "score": self.calibration(votes),
            "evidence": list_array(evidence, found.sum(1)),
        }


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Return a bounded training sample with ``doc_id``, ``text``, ``toxic`` and ``fold``.

    Examples are deduplicated per label on their minimum shingle hash, which near-duplicates usually
    share. Otherwise, rare words in a heavily duplicated text would be selected as features.
    """

    def compute_dedup_key(texts: pa.Array) -> dict:
        return {"family": Shingles.of(texts).least().view(np.int64)}

    sample = sample_labelled(
        documents, labels, "toxic", config.max_examples, config.max_bytes
    )
    return (
        with_arrow_columns(sample, compute_dedup_key, "family long")
        .groupBy("family", "toxic")
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "toxic", pmod("family", _FOLDS).alias("fold"))
    )


def _count_terms_by_fold(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and ``counts[fold, term, label]`` of the words with each term.

    A word is counted once per text, so repetition in a single text cannot get a term selected.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            terms, rows, term_indices, _ = term_entries(batch["text"])
            batch_counts = SparseRows.summing(
                len(terms), term_indices, batch["cell"].to_numpy()[rows]
            )
            columns = {
                "term": terms[batch_counts.rows],
                "cell": batch_counts.columns,
                "words": batch_counts.values,
            }
            yield pa.record_batch(columns)

    cells = [str(cell) for cell in range(2 * _FOLDS)]
    cell_sums = [
        F.sum(expr(f"if(cell = {cell}, words, 0)")).alias(cell) for cell in cells
    ]
    top_terms = (
        examples.selectExpr("text", "2 * fold + int(toxic) AS cell")
        .mapInArrow(count_terms, "term long, cell long, words long")
        .groupBy("term")
        .agg(F.sum("words").alias("total"), *cell_sums)
        .where("total > 1")
        .orderBy(desc("total"), "term")
        .limit(max_terms)
    )
    table = top_terms.toArrow().sort_by("term")
    counts = np.stack([table[cell].to_numpy() for cell in cells])
    return table["term"].to_numpy(), counts.reshape(_FOLDS, 2, len(table)).transpose(
        0, 2, 1
    )


def _build_feature_vectors(
    examples: DataFrame, tfidf: TfIdf, features: np.ndarray
) -> tuple[pa.Table, SparseRows]:
    """Collect the examples without their texts, and their unit vectors filtered to ``features``."""

    def vectorize(texts: pa.Array) -> dict:
        vectors = tfidf.vectors(texts)
        selected = vectors.where(np.isin(vectors.columns, features))
        pairs = struct_array(term=selected.columns, weight=selected.values)
        return {"entries": list_array(pairs, selected.lengths)}

    vectorized = with_arrow_columns(
        examples, vectorize, "entries array<struct<term: long, weight: double>>"
    )
    sort_keys = [(name, "ascending") for name in ("doc_id", "toxic", "text_hash")]
    table = vectorized.withColumn("text_hash", xxhash64("text")).drop("text").toArrow()
    table = table.sort_by(sort_keys)
    entries = table["entries"].combine_chunks()
    terms, weights = (field.to_numpy() for field in entries.flatten().flatten())
    return table, SparseRows(
        len(table), pc.list_parent_indices(entries).to_numpy(), terms, weights
    )


def fit(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    Document frequencies are computed over all documents. Labels with a null id or value are
    ignored, and a text with both labels is an example of each class. If no features are selected,
    every text scores the fraction of toxic examples, or 0.5 if there are no examples.
    """
    examples = materialize(_sample_examples(documents, labels, config))
    vocabulary, counts_by_fold = _count_terms_by_fold(examples, config.max_terms)
    tfidf = TfIdf.fit(documents, vocabulary)
    total_counts = counts_by_fold.sum(axis=0)
    features = select_features(total_counts, config.max_cues)
    cv_features = [
        select_features(total_counts - fold_counts, config.max_cues)
        for fold_counts in counts_by_fold
    ]

    table, vectors = _build_feature_vectors(
        examples, tfidf, np.concatenate([features, *cv_features])
    )
    toxic = table["toxic"].to_numpy().astype(bool)
    folds = table["fold"].to_numpy()
    votes = np.zeros(len(table))
    for fold, fold_features in enumerate(cv_features):
        val_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        fold_classifier = KnnClassifier(
            vectors.take(train_idx), toxic[train_idx], fold_features, config.neighbours
        )
        votes[val_idx], _ = fold_classifier.vote(vectors.take(val_idx))

    classifier = KnnClassifier(vectors, toxic, features, config.neighbours)
    ids = table["doc_id"].combine_chunks()
    return ToxicityModel(tfidf, classifier, ids, Calibration.fit(votes, toxic))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its ``evidence``.

    The evidence lists the voting examples, nearest first, with ties broken by lowest id. A text that
    shares no selected feature with any example (e.g. empty text) gets no evidence and the lowest score.
    """
    evidence_type = "array<struct<example_id: long, toxic: boolean, cosine: double>>"
    return with_arrow_columns(
        documents, model.assess, f"score double, evidence {evidence_type}"
    )
