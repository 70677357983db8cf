"""Tests for the physical plan properties that keep jobs fast on large inputs."""

import re

import pytest
from pyspark.sql.functions import col, expr

from cardwatch.operators import groups
from cardwatch.operators.joins import skewed_lookup
from cardwatch.plans import analytics
from cardwatch.plans.dataset import Dataset


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_joins_respect_session_broadcast_threshold(spark, sample_dir, configure, plan):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan(Dataset(spark, sample_dir).flagged)


def test_passport_skew_plan_joins_facts_once_and_slices_only_hot_days(
    spark, sample_dir, configure, plan, monkeypatch
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", groups.MAX_GROUP_ROWS: "80"}
    )
    original_materialize = groups.materialize
    plans = []
    materialized = []

    def materialize_spy(df, **kwargs):
        plans.append(plan(df))
        materialized.append(original_materialize(df, **kwargs))
        return materialized[-1]

    monkeypatch.setattr(groups, "materialize", materialize_spy)
    flagged = Dataset(spark, sample_dir).flagged
    plans.append(plan(flagged))
    [join_plan] = [text for text in plans if re.search(r"Join \[terminal#", text)]
    assert len(re.findall(r"Join \[card_num#\d+, _salt#", join_plan)) == 1
    assert sum(text.count("card_transactions.parquet") for text in plans) == 2
    [(hot_passport, sliced_count)] = (
        materialized[-1].groupBy("passport").count().collect()
    )
    assert 0 < sliced_count < flagged.where(col("passport") == hot_passport).count()


def test_rankings_apply_limit_before_shuffle(spark, sample_dir, plan):
    assert "TakeOrderedAndProject" in plan(
        analytics.client_fraud_ranking(spark, sample_dir)
    )
    by_city_plan = plan(analytics.terminal_fraud_ranking(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", by_city_plan)


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        }
    )
    df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined = skewed_lookup(df, df.groupBy("key").count(), "key")
    totals = joined.groupBy("key").sum("id", "count")
    assert len(totals.collect()) == 20_001
    assert "skew=true" in plan(totals)
