"""Tests that prefix hashing agrees with direct character comparison."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardwatch.llm.fingerprints import (
    BASES,
    MODULUS,
    PrefixHashes,
    with_common_extension,
    with_fingerprints,
)
from cardwatch.session import create_small_df
from tests.llm.corpus import collect_by_doc_id


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0\U0010ffff", max_size=9), min_size=1, max_size=4))
def test_hashes_and_common_extensions_match_brute_force(texts):
    hashes = PrefixHashes(pa.array(texts))
    joined = "".join(texts)
    assert hashes.span_hashes(hashes.starts, hashes.lengths).tolist() == [
        [
            sum((ord(c) + 1) * base**n for n, c in enumerate(text)) % MODULUS
            for text in texts
        ]
        for base in BASES
    ]
    first, second = np.indices((len(joined) + 1,) * 2).reshape(2, -1)
    pairs = list(zip(first, second, strict=True))
    forward = hashes.extensions(first, second, len(joined) - np.maximum(first, second))
    backward = hashes.extensions(
        first, second, np.minimum(first, second), backwards=True
    )
    assert list(forward) == [
        len(commonprefix([joined[a:], joined[b:]])) for a, b in pairs
    ]
    assert list(backward) == [
        len(commonprefix([joined[:a][::-1], joined[:b][::-1]])) for a, b in pairs
    ]


def test_fingerprints_do_not_collide_on_thue_morse_strings():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4_096))
    swapped = thue_morse.translate(str.maketrans("ab", "ba"))
    assert len(set(PrefixHashes(pa.array([thue_morse, swapped])).fingerprints())) == 2


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    long_text = "𝔸bc" * 700_000
    cases = [
        ("same", "same", 1.0),
        (None, "", 1.0),
        ("abcdefgh", "abcXXfgh", 0.75),
        ("aaaa", "aa", 0.5),
        ("\0", "", 0.0),
        (f"{long_text}x{long_text}", f"{long_text}y{long_text}", 4_200_000 / 4_200_001),
    ]
    rows = [(doc_id, text, other) for doc_id, (text, other, _) in enumerate(cases)]
    df = create_small_df(spark, rows, "doc_id long, text string, other string")
    compared = with_fingerprints(df, ["other"]).drop("text", "other")
    assert collect_by_doc_id(compared, "other_likeness") == [
        similarity for *_, similarity in cases
    ]
    for row in compared.collect():
        assert (row.fingerprint == row.other_fingerprint) == (row.other_likeness == 1)


def test_seed_match_extends_to_full_common_substring(spark):
    seeds = [(7, 9), (0, 0), (99, 0), (None, 0)]
    rows = [
        (doc_id, "1 the passage 2", "345 the passage 6", *seed)
        for doc_id, seed in enumerate(seeds)
    ]
    df = create_small_df(spark, rows, "doc_id long, a string, b string, i int, j int")
    extended = with_common_extension(df, "a", col("i"), "b", col("j"))
    assert collect_by_doc_id(extended, "before") == [6, 0, None, None]
    assert collect_by_doc_id(extended, "after") == [7, 0, None, None]
