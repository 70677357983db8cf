"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import bpe, jobs
from cardwatch.llm.jobs_sql import TEXT_DIGESTS
from cardwatch.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    query_duckdb,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_tokenizer_pair(name: str) -> tuple[bpe.Tokenizer, tiktoken.Encoding]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of rank files")
    path = Path(os.environ["TOKENIZER_DIR"], name)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer.from_file(str(path)), reference


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def tokenizers(request):
    return load_tokenizer_pair(request.param)


def assert_encodings_match(tokenizers, texts: list[str]) -> None:
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ae th'sl1 \n\x1c é"), max_size=8))
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizers, texts):
    assert_encodings_match(tokenizers, texts)


def test_pretokenization_matches_tiktoken_across_unicode(tokenizers):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    assert_encodings_match(
        tokenizers, ["".join(f"{character}'s " for character in characters)]
    )


def test_encoding_matches_tiktoken_across_piece_lengths(tokenizers):
    rng = Random(1)
    lengths = [*range(1, 40), 127, 128, 129, 1_023, 1_024, 1_025, 20_000]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "eth", " ")
    ]
    assert_encodings_match(tokenizers, [*texts, "<|endoftext|>"])


def test_merges_leftmost_lowest_rank_pair_first():
    tokenizer = bpe.Tokenizer(
        BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 300}
    )
    ids = tokenizer.encode(pa.array(["aaa", "abc", "aaab", "xyz", "xyzz"])).to_pylist()
    assert ids == [[257, 97], [97, 256], [257, 258], [300], [120, 121, 122, 122]]


def test_decode_round_trips_and_returns_null_for_unknown_ids(spark):
    tokenizer = bpe.Tokenizer(BYTE_RANKS | {b"li": 256, b"ne": 258})
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer
    )
    assert collect_by_doc_id(decoded, "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    token_id_lists = [[256, 258], None, [], [257], [97, 999], [-1], [None], [0xC3]]
    df = create_small_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    expected = [b"line", None, b"", None, None, None, None, b"\xc3"]
    assert collect_by_doc_id(bpe.decode(df, tokenizer), "decoded") == expected


def test_round_trip_job_digests_match_tiktoken(spark, any_corpus_dir):
    _, reference = load_tokenizer_pair(bpe.DEFAULT_RANK_FILE)
    actual = sorted(jobs.token_round_trip(spark, any_corpus_dir).collect())
    assert [(r.doc_id, r.decoded_sha256) for r in actual] == query_duckdb(
        any_corpus_dir, TEXT_DIGESTS
    )
    texts = query_duckdb(
        any_corpus_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    )
    for row, (_, text) in zip(actual, texts, strict=True):
        ids = reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
