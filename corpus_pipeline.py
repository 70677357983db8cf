"""From raw documents to a shuffled, tokenised training mixture.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that consumes the previous stage's
full output. Every stage except the last preserves its input columns. See the operators' docstrings
for how nulls, empty texts and duplicate rows are handled.

When run as a script, the pipeline checkpoints each stage and resumes after the last completed one::

    spark-submit corpus_pipeline.py --data /corpus --output /corpus/prepared
"""

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, length, lit, struct

from cardwatch.llm import bpe, language, mixing, near_duplicates
from cardwatch.llm.jobs import read_documents, token_digests
from cardwatch.llm.pii import planting, redaction
from cardwatch.session import build_session
from cardwatch.sources.folders import Folder
from cardwatch.sources.scratch import materialize, temporary_workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, and fill in null ``lang`` values.

    Texts that are null or have no letters are always dropped. With no labels, nothing else is.
    """
    return language.filter_by_language_score(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``."""
    redacted = redaction.redact(
        docs, redaction.fit(planting.generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    packed = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return mixing.resample_documents(
        packed, mixing.compute_sampling_rates(docs)
    ).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, plus digests of the IDs and the decoded text."""
    encoded = bpe.encode_and_decode(docs, bpe.Tokenizer.from_file())
    return encoded.select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never recomputes more than one stage.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Apply all stages like :func:`run`, saving each output under its stage name in ``output_dir``.

    A stage's folder is published only on completion, and completed stages are skipped. An
    interrupted job therefore loses at most one stage, but a new input needs a new ``output_dir``.
    Each stage's temporary files are removed when it ends.
    """
    output = Folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not output.exists(name):
            with temporary_workspace(
                spark
            ), output.temporary_subfolder() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    output.child(f"{staging_dir}/{name}")
                )
                output.rename(f"{staging_dir}/{name}", name)
        docs = spark.read.parquet(output.child(name))
    return docs


def count_rows_per_stage(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Count rows per ``source`` in the input ``documents`` and after each checkpointed stage."""
    output = Folder(spark, output_dir)
    tables = {"documents": read_documents(spark, sf_dir)} | {
        name: spark.read.parquet(output.child(name))
        for name, _ in STAGES
        if output.exists(name)
    }
    tagged_dfs = [
        df.select("source", lit(name).alias("stage")) for name, df in tables.items()
    ]
    counts = [count_if(col("stage") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("source").agg(*counts)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the remaining stages and show per-stage row counts for the largest sources."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the rows of each stage"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, args.data, args.output)
    counts = count_rows_per_stage(spark, args.data, args.output)
    counts.orderBy(desc("documents"), "source").show(truncate=False)


if __name__ == "__main__":
    main()
