"""Tests for every operator on nulls, edge-case texts, duplicates, column name conflicts and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from cardwatch.llm import (
    bpe,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    toxicity,
)
from cardwatch.llm.pii import planting, redaction
from cardwatch.session import create_small_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

# Output and intermediate column names, including case variants, plus a name that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "score",
        "SCORE_",
        "Kept",
        "n_words",
        "findings",
        "token_ids",
        "fingerprint",
        "copy_no",
    ),
    *(
        "id",
        "count",
        "digest",
        "rate",
        "size",
        "_rate",
        "_run",
        "_score",
        "_redacted",
        "a.b",
    ),
]
TOKENIZER = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})


def toxicity_of(rows):
    labels_df = rows.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS toxic")
    return toxicity.score(rows, toxicity.fit(rows, labels_df))


def fit_span_model(rows):
    return redaction.fit(planting.generate_synthetic_examples(rows, lines=200))


ANNOTATORS = {
    "toxicity": toxicity_of,
    "quality classifier": lambda rows: quality_classifier.score(
        rows, quality_classifier.fit(rows)
    ),
    "detection": lambda rows: redaction.detect_pii(rows, fit_span_model(rows)),
    "redaction": lambda rows: redaction.redact(rows, fit_span_model(rows)),
    "fingerprints": lambda rows: fingerprints.with_fingerprints(rows, ["source"]),
    "tokens": lambda rows: bpe.encode_and_decode(rows, TOKENIZER),
    "language": lambda rows: language.identify_language(rows, language.fit(rows)),
}
PER_ROW_OPERATORS = {
    "quality rules": quality_rules.judge,
    "duplicate classes": near_duplicates.duplicate_classes,
}
OTHER_OPERATORS = {
    "mixing": lambda rows: mixing.resample_documents(
        rows, mixing.compute_sampling_rates(rows, epochs=5)
    ),
    "deduplication": near_duplicates.drop_duplicates,
    "licences": lambda rows: licenses.scan_licenses(
        rows, licenses.build_standard_catalogue(rows.sparkSession)
    ),
}
OPERATORS = ANNOTATORS | PER_ROW_OPERATORS | OTHER_OPERATORS


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 200_000),
        "k" * 50_000,
        *[generate_prose(rng)] * 2,
    ]
    rows = [(n, text, "ka", "web") for n, text in enumerate(texts)]
    rows += [
        rows[-1],
        (None, generate_prose(rng), None, None),
        (None, None, None, None),
    ]
    df = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(odd_rows, name):
    result = OPERATORS[name](odd_rows).toArrow()
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    assert (
        len(result) > 0 if name in OTHER_OPERATORS else len(result) == odd_rows.count()
    )
    nullable_columns = {"doc_id", "text", "lang", "source", "class_id"}
    assert [
        c
        for c in result.column_names
        if result[c].null_count and c not in nullable_columns
    ] == []
    if name not in (*PER_ROW_OPERATORS, "licences"):
        for column in CONFLICTING_COLUMNS[8:]:
            assert set(result[column].to_pylist()) == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_small_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", ANNOTATORS | PER_ROW_OPERATORS)
def test_preserves_row_count_when_all_texts_are_null_or_empty(spark, name):
    docs_df = create_small_df(
        spark, [(0, None, "ka", "web"), (1, "", "ka", "web")], DOCUMENTS_SCHEMA
    )
    assert len(OPERATORS[name](docs_df).collect()) == 2
