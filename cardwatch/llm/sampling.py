"""Deterministic hash-based sampling: uniform draws, folds and bounded training samples."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    crc32,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from cardwatch.llm.batches import sanitize_text
from cardwatch.sources.scratch import materialize

# Draws are counted in log-scale buckets with this ratio, so any corpus fills only a few thousand.
_LEVEL_RATIO = 1.005
_MAX_SHARE = 1 / 16


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1, stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def assign_fold(key: str, n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the key as a string, so other tools can reproduce it."""
    return crc32(col(key).cast("string")) % n_folds


def _bottom_k_sample(
    df: DataFrame, draw: Column, size: Column, max_texts: int, max_bytes: int
) -> DataFrame:
    bucket = ceil(log(_LEVEL_RATIO, draw))
    eligible = df.where(size <= max_bytes * _MAX_SHARE)
    distinct_draws = eligible.select(
        bucket.alias("level"), draw, size.alias("size")
    ).distinct()
    histogram = distinct_draws.groupBy("level").agg(count("*"), F.sum("size")).collect()
    buckets, counts, sizes = np.array(sorted(histogram), np.int64).reshape(-1, 3).T
    selected_buckets = buckets[
        (counts.cumsum() <= max_texts) & (sizes.cumsum() <= max_bytes)
    ]
    return eligible.where(
        bucket <= int(selected_buckets[-1]) if len(selected_buckets) else lit(False)
    )


def sample_texts(
    df: DataFrame, max_texts: int, max_bytes: int, inverse_weight: Column | None = None
) -> DataFrame:
    """Sample the rows of up to ``max_texts`` distinct texts totalling at most ``max_bytes``.

    Whole texts are sampled by hash, so duplicates count once towards the limits; callers must
    deduplicate the result. Sampling probability is inversely proportional to ``inverse_weight``.
    Texts larger than 1/16 of ``max_bytes`` are excluded so that they cannot dominate the sample.
    """
    draw = (
        deterministic_uniform("text")
        if inverse_weight is None
        else deterministic_uniform("text") * inverse_weight
    )
    texts = df.withColumn("text", sanitize_text())
    return _bottom_k_sample(texts, draw, octet_length("text"), max_texts, max_bytes)


def sample_labelled(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_texts: int,
    max_bytes: int,
) -> DataFrame:
    """Sample texts with a boolean ``label_col``, keeping the lowest ``doc_id`` per text and label.

    Limits apply as in :func:`sample_texts`. Only hashes and sizes are joined to the labels, so no
    text is shuffled. The broadcast table that fetches the sample has at most two rows per text.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", deterministic_uniform("text")
    )
    valid_labels = labels.select("doc_id", col(label_col).cast("boolean")).dropna()
    text_metadata = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled = materialize(text_metadata.join(valid_labels, "doc_id"))
    sampled = _bottom_k_sample(labelled, col("draw"), col("size"), max_texts, max_bytes)
    sampled_keys = sampled.groupBy("draw", label_col).agg(
        F.min("doc_id").alias("doc_id")
    )
    return texts.join(broadcast(sampled_keys), ["doc_id", "draw"]).drop("draw")
