"""Tests for forward-backward inference (against brute force) and language ID on unseen text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from cardwatch.llm import jobs, language
from cardwatch.llm.crf import Posterior
from cardwatch.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    generate_words,
)
from tests.support.frames import collect_row_counts


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = Random(1)
    langs = ["ka"] * 300 + ["br"] * 30 + ["li"] * 4
    rows = [(generate_prose(rng, 60, lang), lang) for lang in langs] + [
        (None, "ka"),
        (generate_prose(rng), None),
    ]
    return language.fit(
        create_small_df(spark, rows, "text string, lang string"), max_examples=40
    )


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([1, 0, 0, 1, 1, 0, 0], bool)
    marginals = np.zeros((3, 7))
    counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        steps = [
            step for step, is_start in zip(pairwise(labels), starts[1:]) if not is_start
        ]
        weight = np.exp(
            scores[labels, range(7)].sum() + sum(transitions[s] for s in steps)
        )
        marginals[labels, range(7)] += weight
        for step in steps:
            counts[step] += weight
    posterior = Posterior.of(scores, transitions, starts)
    total = marginals[:, 0].sum()
    assert posterior.marginals() == pytest.approx(marginals / total)
    assert posterior.transition_counts() == pytest.approx(counts / total)


@pytest.mark.parametrize("stickiness", [1, 12])
def test_messages_propagate_across_chunks(stickiness):
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(3, 1_000)) * (rng.random(1_000) < 0.005)
    transitions = stickiness * np.eye(3) + rng.normal(size=(3, 3))

    def compute_messages(potentials, factors):
        messages = [np.ones(3)]
        for potential in potentials[:-1]:
            messages.append(
                (messages[-1] * potential / (messages[-1] @ potential)) @ factors
            )
        return np.array(messages)

    potentials = np.exp(scores.T)
    factors = np.exp(transitions)
    beliefs = (
        compute_messages(potentials, factors)
        * potentials
        * compute_messages(potentials[::-1], factors.T)[::-1]
    )
    actual = Posterior.of(scores, transitions, np.arange(1_000) == 0).marginals()
    assert actual == pytest.approx(beliefs.T / beliefs.sum(axis=1))


def test_identifies_common_and_rare_languages_in_unseen_text(spark, model):
    rng = Random(3)
    cases = [(lang, size) for lang in SYLLABLES for size in (5, 80)] + [("br", 200_000)]
    predictions = language.identify_language(
        make_documents_df(spark, [generate_prose(rng, n, lang) for lang, n in cases]),
        model,
    )
    assert collect_by_doc_id(predictions.drop("text"), "lang_pred") == [
        lang for lang, _ in cases
    ]
    assert min(collect_by_doc_id(predictions.drop("text"), "score")) > 0.9


def test_splits_code_switched_text_into_language_spans(spark, model):
    rng = Random(4)
    segments = [
        (lang, " ".join(generate_words(rng, n, lang)))
        for lang, n in [("ka", 8), ("li", 6), ("ka", 6)]
    ]
    text = "😀 " + " – ".join(segment for _, segment in segments).upper() + "!"
    [row] = language.identify_language(
        make_documents_df(spark, [text]), model
    ).collect()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in row.lang_spans
    ] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for _, segment in segments]
    assert row.lang_pred == "ka"
    assert row.score == pytest.approx(
        1 - letter_counts[1] / sum(letter_counts), abs=0.03
    )


def test_drops_texts_without_known_letters_and_fills_missing_labels(spark, model):
    rng = Random(5)
    texts = [None, "", "12 + 3", "́", "совсем другие буквы"]
    predictions = language.identify_language(make_documents_df(spark, texts), model)
    assert collect_by_doc_id(predictions, "lang_pred")[:4] == ["und"] * 4
    assert collect_by_doc_id(predictions, "score") == [0] * 5
    rows = [(text, "ka") for text in texts]
    rows += [(generate_prose(rng, 30, "br"), lang) for lang in (None, "x")]
    df = create_small_df(
        spark,
        [(doc_id, *row, "web") for doc_id, row in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )
    filtered = language.filter_by_language_score(df, model)
    assert filtered.columns == df.columns
    assert collect_row_counts(filtered, "doc_id", "lang") == {(5, "br"): 1, (6, "x"): 1}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = jobs.language_predictions(spark, sample_dir).where("held_out")
    held_out_rows = predictions.join(
        jobs.read_documents(spark, sample_dir), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.99


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    unlabelled = make_documents_df(spark, ["words", "123", None], lang=None)
    assert collect_by_doc_id(
        language.filter_by_language_score(unlabelled, language.fit(unlabelled)),
        "doc_id",
    ) == [0]
