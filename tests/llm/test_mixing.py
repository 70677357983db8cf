"""Tests for Poisson resampling: quantile correctness and the resulting source shares."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from cardwatch.llm.mixing import (
    poisson_quantile,
    compute_sampling_rates,
    resample_documents,
)
from cardwatch.session import create_small_df


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus with hot, null, unwanted and tiny sources, plus one with null text."""
    source_expr = """CASE WHEN id < 6000 THEN 'hot' WHEN id < 8000 THEN NULL
                     WHEN id < 8990 THEN 'unwanted' WHEN id < 9000 THEN 'tiny' ELSE 'void' END"""
    text_expr = "if(id < 9000, 'ten bytes.', NULL) AS text"
    return spark.range(9_010).selectExpr(
        "id AS doc_id", text_expr, f"{source_expr} AS source"
    )


def test_poisson_quantile_matches_reference_implementation(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    probabilities = [1e-9, 0.01, 0.36, 0.37, 0.5, 0.99, 1 - 1e-6]
    cases = [
        (u, mean)
        for u in probabilities
        for mean in (0.0, 0.001, 1.0, 7.5, 199.0, 200.0, 5_000.0)
    ]
    df = create_small_df(spark, cases, "chance double, mean double")
    rows = df.withColumn("k", poisson_quantile(col("chance"), col("mean"))).collect()
    assert [row.k for row in rows] == [
        mean and reference_quantile(u, mean) for u, mean, _ in rows
    ]


def test_resampled_sources_match_target_shares(corpus):
    weights = {"hot": 1, None: 2, "tiny": 1, "void": 5, "absent": 5}
    rates_df = compute_sampling_rates(corpus, weights, epochs=2)
    expected_rates = {"hot": 0.75, None: 4.5, "tiny": 450, "unwanted": 0, "void": 0}
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(
        expected_rates
    )
    sampled_rows = resample_documents(corpus, rates_df).collect()
    source_counts = Counter(row.source for row in sampled_rows)
    assert dict(source_counts) == pytest.approx(
        {"hot": 4_500, None: 9_000, "tiny": 4_500}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in sampled_rows)
    expected_keys = {
        (doc_id, n) for doc_id, total in copy_counts.items() for n in range(total)
    }
    assert {(row.doc_id, row.copy_no) for row in sampled_rows} == expected_keys
    unsampled_fraction = 1 - sum(doc_id < 6_000 for doc_id in copy_counts) / 6_000
    assert unsampled_fraction == pytest.approx(math.exp(-0.75), abs=0.02)


def test_temperature_flattens_source_distribution(corpus):
    shares = dict(
        compute_sampling_rates(corpus).select("source", "target_share").collect()
    )
    assert shares["hot"] / shares[None] == pytest.approx(math.sqrt(3))
    assert sum(shares.values()) == pytest.approx(1)


def test_output_order_is_random_and_depends_only_on_seed(corpus, configure, capsys):
    rates_df = compute_sampling_rates(corpus)
    baseline_rows = resample_documents(corpus, rates_df).collect()
    assert baseline_rows == sorted(baseline_rows, key=lambda row: row.shuffle_key)
    assert 0.35 < sum(row.source == "hot" for row in baseline_rows[:300]) / 300 < 0.65
    configure({"spark.sql.shuffle.partitions": "7"})
    assert (
        resample_documents(corpus.repartition(5), rates_df).collect() == baseline_rows
    )
    reseeded_df = resample_documents(corpus, rates_df, seed=1)
    assert reseeded_df.collect()[:10] != baseline_rows[:10]
    reseeded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError):
        compute_sampling_rates(corpus, {"hot": -1})
