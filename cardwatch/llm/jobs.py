"""Jobs ``(spark, data_dir) -> DataFrame`` that run the corpus operators with default settings.

``data_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Every job processes all documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from cardwatch.llm import (
    bpe,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    toxicity,
)
from cardwatch.llm.pii import planting, redaction
from cardwatch.llm.sampling import assign_fold

TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from Parquet."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and peer thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.judge(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "out_of_range"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probabilities, holding out a third of the labels for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 3) == 1
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score(documents, toxicity.fit(documents, train_labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, without using labelled data."""
    documents = read_documents(spark, data_dir)
    scored = quality_classifier.score(documents, quality_classifier.fit(documents))
    return scored.select("doc_id", "score", "kept")


def _format_findings(findings: Column) -> Column:
    formatted = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of those marked ``certain``."""
    documents = read_documents(spark, data_dir)
    detections = redaction.detect_pii(
        documents, redaction.fit(planting.generate_synthetic_examples(documents))
    )
    certain_findings = F.filter("findings", lambda finding: finding["certain"])
    count_cols = [
        expr(
            f"bigint(size(filter(findings, f -> f.certain AND f.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    return detections.select(
        "doc_id",
        *count_cols,
        sha2(_format_findings(certain_findings), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    documents = read_documents(spark, data_dir)
    return mixing.resample_documents(
        documents, mixing.compute_sampling_rates(documents)
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return near_duplicates.duplicate_classes(read_documents(spark, data_dir)).drop(
        "class_size"
    )


def token_digests() -> list[Column]:
    """Return the token count and the id and decoded text digests, to compare runs and tokenizers."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(rank_file)
    encoded = bpe.encode_and_decode(read_documents(spark, data_dir), tokenizer)
    return encoded.select("doc_id", *token_digests())


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return licenses.scan_licenses(
        read_documents(spark, data_dir), licenses.build_standard_catalogue(spark)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 4) == 2
    predictions = language.identify_language(
        documents, language.fit(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )
