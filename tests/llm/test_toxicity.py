"""Tests for exact block-max index search and the toxicity scoring built on it. Insults are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import jobs, toxicity
from cardwatch.llm.arrays import SparseRows
from cardwatch.llm.block_max import BlockMaxIndex
from cardwatch.llm.tfidf import STEM_LENGTHS, TfIdf, term_entries
from cardwatch.session import create_small_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    generate_words,
)
from tests.support.frames import collect_row_counts

INSULTS = ["grumpix", "snorflet", "blargon", "vexmog"]
LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[np.nonzero(dense)])


def generate_toxic_text(rng: Random) -> str:
    return " ".join(rng.sample(generate_words(rng, 80) + rng.choices(INSULTS, k=3), 83))


@pytest.mark.parametrize("k", [1, 10])
@pytest.mark.parametrize("count", [0, 5, 3_000])
def test_search_matches_brute_force_with_ties_and_empty_vectors(count, k):
    rng = np.random.default_rng(count)
    # Multiples of 1/8 multiply and add without floating-point error, producing many exact ties.
    vectors, queries = (
        rng.integers(1, 9, (num_rows, 60)) / 8 * (rng.random((num_rows, 60)) < 0.04)
        for num_rows in (count, 300)
    )
    result = BlockMaxIndex(to_sparse_rows(vectors), 60).search(
        to_sparse_rows(queries), k
    )
    for dot_products, row_ids, similarities in zip(
        queries @ vectors.T, *result[:2], strict=True
    ):
        top_k = sorted(
            np.flatnonzero(dot_products), key=lambda row_id: -dot_products[row_id]
        )[:k]
        assert list(row_ids) == top_k + [-1] * (k - len(top_k))
        assert list(similarities) == [*dot_products[top_k], *[0] * (k - len(top_k))]


def test_search_skips_most_blocks():
    rng = np.random.default_rng(1)
    dense = rng.random((4_000, 200)) ** 4 * (rng.random((4_000, 200)) < 0.02)
    vectors = to_sparse_rows(dense).normalized()
    index = BlockMaxIndex(vectors, 200)
    assert (
        index.search(vectors.take(np.arange(100)), 5).blocks_visited
        < 0.2 * 100 * index.blocks
    )


def test_cosine_similarities_match_reference_tfidf(spark):
    rng = Random(2)
    texts = [" ".join(generate_words(rng, rng.randint(1, 40), "br")) for _ in range(20)]

    def extract_terms(word):
        return [word, *((n, word[:n]) for n in STEM_LENGTHS if len(word) >= n)]

    term_counters = [
        Counter(term for word in text.split() for term in extract_terms(word))
        for text in texts
    ]
    counts = np.array(
        [
            [counter[term] for term in set().union(*term_counters)]
            for counter in term_counters
        ]
    )
    idf = 1 + np.log((1 + 21) / (1 + (counts > 0).sum(axis=0)))
    weights = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)

    vocabulary, *_ = term_entries(pa.array(texts))
    vectors = TfIdf.fit(make_documents_df(spark, [*texts, None]), vocabulary).vectors(
        pa.array(texts)
    )
    dense = np.zeros((20, len(vocabulary)))
    dense[vectors.rows, vectors.columns] = vectors.values
    assert dense @ dense.T == pytest.approx(weights @ weights.T)


def test_scores_unseen_texts_and_returns_toxic_examples_as_evidence(spark):
    rng = Random(3)
    rows = [(n, generate_toxic_text(rng), 1) for n in range(60)]
    rows += [(n, generate_prose(rng, 80), 0) for n in range(60, 400)]
    rows += [(400, generate_toxic_text(rng), None), (None, None, 0), *rows[:1] * 50]
    test_df = make_documents_df(
        spark, [generate_toxic_text(rng), generate_prose(rng, 80), "", None]
    )
    train_df = create_small_df(spark, rows, LABELLED_SCHEMA)
    scored_df = toxicity.score(
        test_df, toxicity.fit(train_df.drop("toxic"), train_df.drop("text"))
    )
    toxic_score, non_toxic_score, empty_text_score, null_text_score = collect_by_doc_id(
        scored_df, "score"
    )
    assert (
        toxic_score > 0.9
        and 0.05 > non_toxic_score >= empty_text_score == null_text_score
    )
    evidence, *_, null_text_evidence = collect_by_doc_id(scored_df, "evidence")
    assert (
        len(
            {
                example.example_id
                for example in evidence
                if example.toxic and example.example_id < 60
            }
        )
        == 10
    )
    assert evidence == sorted(
        evidence, key=lambda example: (-example.cosine, example.example_id)
    )
    assert null_text_evidence == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = jobs.toxicity_scores(spark, sample_dir)
    held_out_rows = scored_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.02
    assert np.mean([(row.score - row.toxic) ** 2 for row in held_out_rows]) < 0.03

    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "toxic ^ int(held_out) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    repartitioned_df = jobs.read_documents(spark, sample_dir).repartition(3)
    repartitioned_df.write.parquet(str(tmp_path / "documents.parquet"))
    rescored_df = jobs.toxicity_scores(spark, str(tmp_path))
    assert collect_row_counts(rescored_df, "doc_id", "score") == collect_row_counts(
        scored_df, "doc_id", "score"
    )
