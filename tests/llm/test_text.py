"""Tests for the array helpers shared by all operators, checked against plain Python."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from cardwatch.llm.batches import with_arrow_columns
from cardwatch.llm.calibration import Calibration, sigmoid
from cardwatch.llm.sampling import sample_texts
from cardwatch.llm.text import tokenize_whitespace
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_prose


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é𝔸\n\t\0 ", max_size=12), max_size=6))
def test_whitespace_tokenizer_matches_regex(texts):
    tokens = tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    code_points, offsets = tokens.distinct
    vocabulary = [
        "".join(map(chr, code_points[start:end])) for start, end in pairwise(offsets)
    ]
    matches = [
        (row, m)
        for row, text in enumerate(texts)
        for m in re.finditer("[^ \t-\r]+", text)
    ]
    assert len(set(vocabulary)) == len(vocabulary)
    assert [vocabulary[n] for n in tokens.ids] == [match[0] for _, match in matches]
    assert list(zip(tokens.rows, tokens.starts)) == [
        (row, match.start()) for row, match in matches
    ]


def test_arrow_udf_receives_bounded_slices_and_runs_once_when_filtered(spark, capsys):
    def get_slice_sizes(texts):
        return {"rows": [len(texts)] * len(texts)}

    docs_df = make_documents_df(spark, ["x" * 1_000] * 40).coalesce(1)
    annotated_df = with_arrow_columns(
        docs_df, get_slice_sizes, "rows int", slice_bytes=6_000
    ).where("rows > 0")
    assert set(collect_by_doc_id(annotated_df, "rows")) == {4}
    annotated_df.where("rows < 9").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        with_arrow_columns(invalid_df, lambda texts: {"seen": texts}, "seen string")
        .first()
        .seen
        == "a�b"
    )


def test_sampling_respects_row_and_size_limits_and_ignores_duplicates_and_partitioning(
    spark,
):
    rng = Random(1)
    texts = [generate_prose(rng, 20) for _ in range(60)]
    unique_df = make_documents_df(spark, texts)
    duplicated_df = make_documents_df(spark, texts + texts[:1] * 200)

    def collect_sample(df, *limits):
        return set(collect_by_doc_id(sample_texts(df, *limits), "text"))

    assert len(collect_sample(unique_df, 10, 10**6)) == 10
    assert collect_sample(duplicated_df.repartition(5), 10, 10**6) == collect_sample(
        unique_df, 10, 10**6
    )
    assert 2_600 < sum(map(len, collect_sample(unique_df, 60, 3_000))) <= 3_000


def test_calibration_recovers_logistic_curve_and_returns_base_rate_for_inverted_scores():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(2 * scores - 1)
    assert Calibration.fit(scores, labels) == pytest.approx((2, -1), abs=0.1)
    assert Calibration.fit(-scores, labels)(scores) == pytest.approx(
        labels.mean(), abs=0.001
    )
