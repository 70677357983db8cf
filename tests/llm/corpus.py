"""Helpers for building small test corpora of synthetic text in invented languages."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "ko", "ru", "shi", "mo", "ne", "ta", "yu", "hi", "wa", "zo", "mi"],
    "br": [
        "brä",
        "scht",
        "ung",
        "pf",
        "ei",
        "chl",
        "ör",
        "st",
        "en",
        "gru",
        "tz",
        "ach",
    ],
    "li": ["li", "añ", "que", "ció", "dad", "os", "ll", "ez", "ví", "ja", "al", "ble"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34",
    "\0",
    "a b c\x1cd\x85e",
    "𝔸𝔹 😀‍😀 é İß 漢字",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]


def generate_words(rng: Random, num_words: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int = 120, lang: str = "ka") -> str:
    """Generate ``num_words`` words, with ten words per sentence and three sentences per line."""
    words = generate_words(rng, num_words, lang)
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def generate_low_quality_text(rng: Random, kind: int, num_words: int = 120) -> str:
    """Generate menu-like, symbol-heavy, all-caps or repetitive text, depending on ``kind``."""
    words = generate_words(rng, num_words)
    return [
        " | ".join(words),
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:6] for _ in range(num_words // 6)),
    ][kind % 4]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "ka"
) -> DataFrame:
    """Build a single-source documents DataFrame from ``texts``, with IDs starting at 0."""
    return create_small_df(
        spark,
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the documents in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sorted(connection.sql(sql).fetchall())
