"""End-to-end tests for the corpus pipeline, with each stage reading the previous stage's output."""

import hashlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cardwatch.llm import bpe
from cardwatch.session import create_small_df
from cardwatch.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose
from tests.support.frames import collect_row_counts


@pytest.fixture(autouse=True)
def byte_tokens(monkeypatch):
    """Patch in a tokenizer with one token per byte so that no BPE rank file is needed."""
    tokenizer = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
    monkeypatch.setattr(bpe.Tokenizer, "from_file", lambda: tokenizer)


def test_each_stage_produces_expected_output(spark):
    rng = Random(1)
    texts = [generate_prose(rng, 100, lang) for lang in ["ka", "br"] * 30]
    rows = [(n, text, ["ka", "br"][n % 2], "web") for n, text in enumerate(texts)]
    rows += [
        (60, "12345 !", "ka", "web"),
        (61, None, None, None),
        (62, texts[0], "ka", "web"),
        (63, f"{texts[1]} ach", "br", None),
        # The email address is synthetic test data.
        (64, f"{generate_prose(rng, 30_000)} ka@example.org", None, None),
        rows[5],
    ]
    extra_columns = {
        "n_chars": length("text").cast("long"),
        "score": lit("x"),
        "copy_no": lit("x"),
    }
    docs_df = create_small_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_columns)
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    assert count_ids("language_id") == Counter([*range(60), 62, 63, 64, 5])
    assert count_ids("near_dedup") == count_ids("pii") == Counter([*range(60), 64])
    redacted_by_id = {row.doc_id: row for row in results["pii"]}
    assert [redacted_by_id[n].text for n in range(60)] == texts
    assert redacted_by_id[64].text.endswith(" [EMAIL]")
    assert (redacted_by_id[64].lang, redacted_by_id[64].n_chars) == (
        "ka",
        len(redacted_by_id[64].text),
    )
    assert all(row == redacted_by_id[row.doc_id] for row in results["mixing"])
    assert max(count_ids("mixing").values()) > 1
    assert count_ids("bpe") == count_ids("mixing")
    for row in results["bpe"]:
        assert bytes(row.token_ids) == redacted_by_id[row.doc_id].text.encode()
        assert row.decoded_sha256 == hashlib.sha256(bytes(row.token_ids)).hexdigest()


def test_pipeline_handles_edge_case_documents(spark, odd_corpus_dir):
    encoded_rows = corpus_pipeline.run(spark, odd_corpus_dir).collect()
    assert encoded_rows and all(
        row.n_tokens == len(row.token_ids) > 0 for row in encoded_rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_df = create_small_df(spark, [], f"{DOCUMENTS_SCHEMA}, n_chars long")
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch, capsys):
    rows = [(n, "a text", "ka", "web" if n < 4 else None) for n in range(6)]
    create_small_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    paths = (str(tmp_path), str(tmp_path / "prepared"))
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, stage

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    failing_stage = make_filter_stage(
        "positive", "assert_true(doc_id < 4, 'stopped') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, *paths)
    assert [entry.name for entry in (tmp_path / "prepared").iterdir()] == ["even"]

    fixed_stages = [
        even_stage,
        make_filter_stage("positive", "doc_id > 0"),
        make_filter_stage("nothing", "false"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fixed_stages)
    corpus_pipeline.main(["--data", paths[0], "--output", paths[1]])
    assert started_stages == ["even", "positive", "positive", "nothing"]
    assert "web" in capsys.readouterr().out
    counts_df = corpus_pipeline.count_rows_per_stage(spark, *paths)
    assert collect_row_counts(counts_df) == Counter(
        [("web", 4, 2, 1, 0), (None, 2, 1, 1, 0)]
    )
