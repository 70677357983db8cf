"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from statistics import mean, median_low

import pytest
from pyspark.sql.functions import col, collect_list, count_if, when

from cardwatch.operators import bloom, graph, groups, trailing
from cardwatch.operators.groups import (
    MAX_GROUP_ROWS,
    lag_name,
    lower_median,
    split_large_groups,
    with_lags_in_slices,
)
from cardwatch.operators.similarity import find_similar_pairs
from cardwatch.operators.trailing import (
    DistinctCount,
    LastDifferentTime,
    Total,
    with_trailing_measures,
)
from cardwatch.session import create_small_df
from tests.support.brute_force import components, edit_distance, nearest
from tests.support.frames import at, collect_row_counts


def test_sampling_detects_large_groups_without_losing_rows(spark, configure):
    configure({MAX_GROUP_ROWS: "20000"})
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 50).cast("string")
    )
    small, large = split_large_groups(
        spark.range(150_000).withColumn("key", key), ["key"]
    )
    assert dict(large.groupBy("key").count().collect()) == {"hot": 50_000, None: 50_000}
    assert small.count() == 50_000


@pytest.mark.parametrize("row_count", [14, 200])
def test_lags_span_slices_shorter_than_lag_offset(spark, configure, row_count):
    configure({MAX_GROUP_ROWS: "1"})
    rng = random.Random(row_count)
    rows = [
        (rng.choice("aaab"), rng.choice([7, rng.randrange(50)]))
        for _ in range(row_count)
    ]
    df = create_small_df(spark, rows, "key string, n int")
    lagged = with_lags_in_slices(df, ["key"], ["n"], ["n"], 3)
    expected = Counter()
    for key in "ab":
        values = [None] * 3 + sorted(n for row_key, n in rows if row_key == key)
        expected.update((key, *values[i : i + 4]) for i in range(len(values) - 3))
    assert (
        collect_row_counts(
            lagged, "key", *[lag_name("n", offset) for offset in (3, 2, 1)], "n"
        )
        == expected
    )


def test_large_group_slices_stay_within_row_limit(spark, configure):
    configure({MAX_GROUP_ROWS: "100"})
    duplicates = spark.range(3_000).selectExpr("'hot' AS key", "7 AS n")
    sizes = (
        groups._assign_slices(duplicates, ["key"], ["n"])
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 100


def test_lower_median_is_exact(spark, either_scale):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(40), rng.randint(1, 3)) for _ in range(60)
    ]
    histogram = create_small_df(spark, rows, "key string, n int, weight bigint")
    values = {
        key: [n for k, n, weight in rows if k == key for _ in range(weight)]
        for key in "abc"
    }
    expected = Counter(
        (key, median_low(group), len(group)) for key, group in values.items()
    )
    assert (
        collect_row_counts(lower_median(histogram, ["key"], "n", "weight")) == expected
    )


@pytest.mark.parametrize(
    ("start", "span"),
    [(at("01 22:00"), timedelta(hours=1)), (datetime(1969, 12, 30), timedelta(days=1))],
    ids=["across midnight", "across the start of a period"],
)
def test_trailing_measures_match_brute_force(spark, either_scale, start, span):
    rng = random.Random(3)
    times = [start + n * span / 4 for n in range(20)]
    rows = [
        (rng.choice("aaaab"), rng.choice(times), rng.randint(1, 3)) for _ in range(70)
    ]
    measures = [Total("sum", "n", span), DistinctCount("kinds", "n", span)]
    measures.append(LastDifferentTime("other", "n", span))
    df = create_small_df(spark, rows, "key string, time timestamp_ntz, n int")

    def compute_expected_row(key, time, value):
        window = [(t, n) for k, t, n in rows if k == key and time - span < t <= time]
        last_different = max((t for t, n in window if n != value), default=None)
        return (
            key,
            time,
            value,
            sum(n for _, n in window),
            len({n for _, n in window}),
            last_different,
        )

    expected = Counter(compute_expected_row(*row) for row in rows)
    assert (
        collect_row_counts(with_trailing_measures(df, "key", "time", measures))
        == expected
    )


def test_one_day_window_replicates_one_in_eight_events(spark, monkeypatch):
    original_separate = trailing.separate_large_days
    shuffled_counts = []

    def separate_spy(*args):
        small, large = original_separate(*args)
        shuffled_counts.append(small.count())
        return small, large

    monkeypatch.setattr(trailing, "separate_large_days", separate_spy)
    rows = [("a", at("01 12:00") + timedelta(days=n), 1) for n in range(80)]
    df = create_small_df(spark, rows, "key string, time timestamp_ntz, n int")
    result = with_trailing_measures(
        df, "key", "time", [Total("sum", "n", timedelta(days=1))]
    )
    assert (result.count(), shuffled_counts) == (80, [90])


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return edges forming a long path, a cycle, a star, a random subgraph and a self-loop."""
    rng = random.Random(4)
    return [
        *pairwise(range(150)),
        *pairwise([*range(200, 212), 200]),
        *[(300, leaf) for leaf in range(301, 360)],
        *[tuple(rng.sample(range(400, 440), 2)) for _ in range(45)],
        (500, 500),
    ]


def test_connected_components(spark, edges):
    labelled = graph.connected_components(create_small_df(spark, edges, "a int, b int"))
    groups = labelled.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in groups) == components(edges)


def test_nearest_sources_handles_paths_of_any_length(spark, edges):
    sources = {0: "z", 46: "y", 301: "x", 400: "w", 417: "v", 999: "isolated"}
    result = graph.find_nearest_sources(
        create_small_df(spark, edges, "a int, b int"),
        create_small_df(spark, sources.items(), "node int, source string"),
    )
    expected = Counter((node, *best) for node, best in nearest(edges, sources).items())
    assert collect_row_counts(result) == expected


@pytest.mark.parametrize("shape", ["forked", "meshed"])
def test_nearest_sources_limits_materializations_on_branches_and_meshes(
    spark, shape, monkeypatch
):
    if shape == "forked":
        # Each path node has a two-node branch, and every third edge has an alternative two-hop path.
        edges = [*pairwise(range(400)), *[(n, n + 400) for n in range(800)]]
        edges += [(n + step, n + 1_200) for n in range(0, 399, 3) for step in (0, 1)]
    else:
        edges = [(n, n + 2) for n in range(24)] + [(n, n + 1) for n in range(0, 26, 2)]
    original_materialize = graph.materialize
    calls = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )
    result = graph.find_nearest_sources(
        create_small_df(spark, edges, "a int, b int"),
        create_small_df(spark, [(0, "z")], "node int, source string"),
    )
    assert collect_row_counts(result) == Counter(
        (n, *best) for n, best in nearest(edges, {0: "z"}).items()
    )
    assert len(calls) < 40


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_score_propagation_matches_synchronous_updates(spark, steps):
    pairs = [("a1", "b1"), ("a1", "b2"), ("a2", "b2"), ("a3", "b2"), ("a3", "b3")]
    arcs = pairs + [(b, a) for a, b in pairs]
    seeds = scores = {node: float(node == "a1") for node, _ in arcs}
    for _ in range(steps):
        scores = {
            node: 0.2 * seed + 0.8 * mean(scores[b] for a, b in arcs if a == node)
            for node, seed in seeds.items()
        }
    seeded = [(a, b, seeds[a]) for a, b in pairs]
    sides = graph.propagate_scores(
        create_small_df(spark, seeded, "a string, b string, seed double"), steps, 0.2
    )
    result = sides["a"].union(sides["b"]).select("node", "score")
    assert dict(result.collect()) == pytest.approx(scores)


@pytest.mark.parametrize("crowd", [0, 8, 10_000])
def test_similar_pairs_match_brute_force_at_any_skew_threshold(spark, crowd):
    rng = random.Random(5)
    texts = {
        (rng.choice([1, 1, 2]), "".join(rng.choices("aб𝔸", k=rng.randint(1, 9))))
        for _ in range(150)
    }
    expected = Counter(
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block and edit_distance(a, b) <= 2
    )
    df = create_small_df(spark, texts, "block int, text string")
    assert collect_row_counts(find_similar_pairs(df, 2, crowd)) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).withColumn("key", col("id").cast("string"))
    is_member = col("id") < 10_000
    num_blocks = bloom.required_blocks(10_000)
    bloom_filter = bloom.build_filter(keys.where(is_member), "key", num_blocks)
    matches = bloom.with_membership(
        keys, "key", bloom_filter, num_blocks, "passes"
    ).where("passes")
    true_positives, false_positives = matches.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == 10_000
    assert false_positives < 30
