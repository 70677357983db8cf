"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from cardwatch.llm import near_duplicates
from cardwatch.llm.near_duplicates import drop_duplicates, duplicate_classes
from cardwatch.llm.probminhash import Shingles
from cardwatch.llm.tiles import MatchConfig
from cardwatch.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
)
from tests.support.brute_force import components
from tests.support.frames import collect_row_counts


def shingles(text: str | None) -> Counter:
    tokens = (text or "").lower().encode().split()
    return Counter(tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)))


def similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def brute_force_duplicate_classes(texts: list[str | None]) -> list[int]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if similarity(x, y) >= 0.8 - 1e-9]
    class_ids = {
        node: component[0] for component in components(edges) for node in component
    }
    return [class_ids.get(n, n) for n in range(len(texts))]


def add_typos(rng: Random, words: list[str], num_edits: int) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"typo{rng.random()}" if n in positions else word
        for n, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate borderline, transitive and exact duplicates, shared passages and edge cases."""
    rng = Random(1)
    base = generate_words(rng, 150)
    chain = [generate_words(rng, 100)]
    passage = generate_words(rng, 80)
    for _ in range(25):
        chain.append(add_typos(rng, chain[-1], 2))
    word_lists = [add_typos(rng, base, rng.randint(1, 5)) for _ in range(60)] + chain
    word_lists += [passage + generate_words(rng, rng.randint(3, 60)) for _ in range(60)]
    word_lists += [generate_words(rng, 40)] * 20 + [
        generate_words(rng, 40) for _ in range(10)
    ]
    all_texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words\n",
        "two words more",
    ]
    return rng.sample(all_texts, len(all_texts))


def test_exact_and_estimated_similarity_match_reference():
    rng = Random(2)
    texts = [
        " ".join(rng.choices("ab", [rng.random(), 0.5], k=n))
        for n in (3, 6, 40, 90, 3_000)
    ]
    text_shingles = Shingles.of(pa.array(texts))
    signatures = text_shingles.signatures(4_000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(shingles(texts[a]), shingles(texts[b]))
        assert text_shingles.similarity(a, b) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
    assert (Shingles.of(pa.array(texts[2:3])).signatures(4_000) == signatures[2]).all()


@pytest.mark.parametrize("block_texts", [256, 6])
def test_duplicate_classes_match_brute_force_regardless_of_block_size(
    spark, texts, block_texts, configure, monkeypatch
):
    if block_texts == 6:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    expected = brute_force_duplicate_classes(texts)
    classes_df = duplicate_classes(
        make_documents_df(spark, texts), MatchConfig(block_texts=block_texts)
    )
    assert collect_row_counts(classes_df) == Counter(
        (n, class_id, expected.count(class_id), n == class_id)
        for n, class_id in enumerate(expected)
    )


def test_replication_and_tile_size_stay_bounded_under_skew(spark, monkeypatch):
    rng = Random(3)
    tile_sizes = Counter()
    original_filter = near_duplicates.promising_seats
    base = generate_words(rng, 200)
    passage = generate_words(rng, 100)
    word_lists = [add_typos(rng, base, 1) for _ in range(1_000)]
    word_lists += [passage + generate_words(rng, 30) for _ in range(1_000)]

    def filter_spy(assignments_df, config):
        tile_sizes.update(dict(assignments_df.groupBy("tile").count().collect()))
        return original_filter(assignments_df, config)

    monkeypatch.setattr(near_duplicates, "promising_seats", filter_spy)
    classes_df = duplicate_classes(
        make_documents_df(spark, map(" ".join, word_lists)), MatchConfig(block_texts=32)
    )
    assert collect_by_doc_id(classes_df, "class_id") == [0] * 1_000 + list(
        range(1_000, 2_000)
    )
    assert tile_sizes.total() < 2 * len(word_lists)
    assert max(tile_sizes.values(), default=0) < 4 * 32


def test_shuffles_corpus_once_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch
):
    rng = Random(5)
    input_counts = []
    original_filter = near_duplicates._filtered
    base = generate_words(rng, 200)
    word_lists = [add_typos(rng, base, 1) for _ in range(20)] + [
        generate_words(rng, 50) for _ in range(80)
    ]

    def filter_spy(df, *args):
        input_counts.append(df.count())
        return original_filter(df, *args)

    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(near_duplicates, "_filtered", filter_spy)
    classes_df = duplicate_classes(
        make_documents_df(spark, map(" ".join, word_lists)), MatchConfig(block_texts=6)
    )
    assert collect_by_doc_id(classes_df, "class_id") == [0] * 20 + list(range(20, 100))
    assert input_counts == [100, 20, 20]


def test_similarity_threshold_is_inclusive(spark):
    unique_words = [f"w{n}" for n in range(104)]
    for prefix_length, expected in [(84, [0, 0]), (83, [0, 1])]:
        pair_df = make_documents_df(
            spark, [" ".join(unique_words), " ".join(unique_words[:prefix_length])]
        )
        assert collect_by_doc_id(duplicate_classes(pair_df), "class_id") == expected


def test_drop_duplicates_keeps_one_row_per_class_and_preserves_columns(spark):
    long_text = " ".join(generate_words(Random(4), 200_000))
    rows = [
        (7, long_text, "a"),
        (5, f"{long_text} more", "b"),
        (5, f"{long_text} more", "b"),
        (9, "other", "c"),
    ]
    rows += [(None, "other", "d"), (3, None, "e"), (4, "", "f")]
    deduplicated_df = drop_duplicates(
        create_small_df(spark, rows, "doc_id long, text string, id string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id"]
    assert collect_row_counts(deduplicated_df, "doc_id", "id") == Counter(
        [(5, "b"), (9, "c"), (None, "d"), (3, "e")]
    )
