"""Adaptive quality rules and the classifier that learns from weak labels."""

from random import Random

import numpy as np
import pytest

from cardwatch.llm import jobs, quality_classifier, quality_rules, sketches
from cardwatch.llm.jobs_sql import BASE_QUALITY_COUNTS
from cardwatch.llm.label_model import ABSTAIN, LabelModel
from cardwatch.llm.signals import COUNTS, with_text_counts
from cardwatch.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    query_duckdb,
)
from tests.support.frames import collect_row_counts


def test_text_counts_match_hand_computed_values(spark):
    [row] = with_text_counts(
        make_documents_df(spark, ["a b a b a\n\n#1 Ünd, <b>\na b a b a"])
    ).collect()
    assert {name: row[name] for name in COUNTS} == {
        "n_words": 13,
        "word_chars": 19,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 10,
        "n_lines": 3,
        "n_letters": 14,
        "n_capitals": 1,
        "n_plain_words": 11,
        "n_echoed_words": 6,
        "n_distinct_words": 5,
        "n_top_word": 6,
    }


def test_base_counts_match_sql(spark, any_corpus_dir):
    rows = jobs.quality_verdicts(spark, any_corpus_dir).collect()
    assert sorted(row[:7] for row in rows) == query_duckdb(
        any_corpus_dir, BASE_QUALITY_COUNTS
    )
    assert all(
        row.kept == (not row.base_failed and not row.out_of_range) for row in rows
    )


def test_merged_sketches_match_single_sketch_and_estimate_quantiles_within_error_bound(
    spark,
):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(1).lognormal(0, 3, 2_700)]
    )
    rows = [("all", n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = create_small_df(spark, rows, "key string, shard int, value double")
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["key", "shard"], "value"), ["key"]
    )
    assert collect_row_counts(merged_df) == collect_row_counts(
        sketches.build_sketches(df, ["key"], "value")
    )
    probabilities = {"zero": 0.05, "low": 0.25, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged_df, ["key"], probabilities).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates["count"] == 3_000
    assert [estimates[name] for name in probabilities] == pytest.approx(
        expected, rel=sketches.RELATIVE_ERROR
    )


def test_outlier_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rng = Random(2)

    def generate_html_text():
        return generate_prose(rng).replace(". ", ". <p></p> ")

    rows = [(generate_prose(rng), "ka", "news") for _ in range(120)]
    rows += [(generate_html_text(), "ka", "forum") for _ in range(20)]
    rows += [(generate_html_text(), None, None) for _ in range(20)]
    group_keys = [
        ("ka", "news"),
        ("ka", "forum"),
        ("ka", "tiny"),
        (None, "tiny"),
        ("br", "forum"),
    ]
    rows += [(generate_prose(rng), "li", "news") for _ in range(40)]
    rows += [(generate_html_text(), *group_key) for group_key in group_keys]
    docs_df = create_small_df(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    result_df = quality_rules.judge(docs_df, quality_rules.IqrFences(min_peers=20))
    *baseline, news, forum, tiny, tiny_without_lang, rare_lang = collect_by_doc_id(
        result_df, "out_of_range"
    )
    assert not any(baseline)
    assert news == tiny == rare_lang == ["symbols"]
    assert forum == tiny_without_lang == []


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    true_labels = rng.random(30_000) < 0.8
    votes = (true_labels[:, None] == (rng.random((30_000, 5)) < accuracies)).astype(int)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.03
    )


def test_classifier_trained_without_labels_generalizes_to_unseen_texts(spark):
    rng = Random(4)

    def generate_corpus():
        return [generate_prose(rng) for _ in range(200)] + [
            generate_low_quality_text(rng, n) for n in range(40)
        ]

    model = quality_classifier.fit(make_documents_df(spark, generate_corpus()))
    scored_df = quality_classifier.score(
        make_documents_df(spark, [*generate_corpus(), "Koru ka.", " ", None]), model
    )
    assert collect_by_doc_id(scored_df, "kept") == [True] * 200 + [False] * 40 + [
        True,
        False,
        False,
    ]
    assert set(model.accuracies) == {
        labelling_fn.name for labelling_fn in quality_classifier.LABELLING_FUNCTIONS
    }


def test_rules_and_classifier_match_labels_on_realistic_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rule_results_df = jobs.quality_verdicts(spark, sample_dir).where("n_words >= 50")
    for predictions_df in (rule_results_df, jobs.quality_scores(spark, sample_dir)):
        labelled_rows = predictions_df.join(labels_df, "doc_id").collect()
        assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.98
