"""Fixtures that provide small test corpora."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_low_quality_text, generate_prose


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write edge-case, low-quality, very long and normal texts, some with no language or source."""
    rng = Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_low_quality_text(rng, n) for n in range(4)),
        generate_prose(rng, 20_000),
    ]
    texts += [generate_prose(rng) for _ in range(30)]
    table = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": [rng.choice(["ka", "ka", None]) for _ in texts],
        "source": [rng.choice(["web", "web", None]) for _ in texts],
        "n_chars": [text and len(text) or None for text in texts],
    }
    pq.write_table(pa.table(table), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def any_corpus_dir(request) -> str:
    """Run a test on both the edge-case and the realistic corpus."""
    return request.getfixturevalue(request.param)
