"""An exact edit-distance self-join that avoids all-pairs comparison within a block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cardwatch.operators.joins import skewed_lookup
from cardwatch.operators.sizes import task_count
from cardwatch.sources.scratch import materialize


def _segment_keys(max_edits: int) -> Column:
    """Build a text's index keys (``own``) and probe keys for texts of equal or shorter length.

    If a text is split into ``max_edits + 1`` segments, every similar text contains one of them
    unchanged at nearly the same position (Li, Deng, Wang and Feng: Pass-Join, 2011).
    """
    num_segments = max_edits + 1
    keys = []
    for length_diff in range(num_segments):
        length = F.length("text") - length_diff
        for segment_idx in range(num_segments):
            start, end = (
                floor(length * n / num_segments) for n in (segment_idx, segment_idx + 1)
            )
            edits_after = max_edits - segment_idx
            min_shift = max(-segment_idx, length_diff - edits_after)
            for shift in range(
                min_shift, min(segment_idx, length_diff + edits_after) + 1
            ):
                segment = substring("text", start + shift + 1, end - start)
                key = xxhash64("block", length, lit(segment_idx), segment)
                is_index_key = lit(length_diff == shift == 0)
                keys.append(struct(key.alias("key"), is_index_key.alias("own")))
    return array(*keys)


def _deletion_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a key for each variant of a text with up to ``max_edits`` characters deleted.

    Similar texts always share a variant, and texts that share one are close in edit distance.
    """
    # Each text explodes into hundreds of rows, which adaptive query execution cannot anticipate.
    repartitioned = texts.repartition(task_count(texts), "text")
    variants = repartitioned.withColumns({"rest": col("text"), "at": lit(1)})
    for _ in range(max_edits):
        # Deleting one position past the end leaves the text unchanged.
        positions = sequence("at", F.length("rest") + 1)
        variants = variants.withColumn("at", explode(positions))
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return variants.select(
        "block", "text", xxhash64("block", "rest").alias("key")
    ).distinct()


def _verify_candidates(
    index_rows: DataFrame, probe_rows: DataFrame, max_edits: int
) -> DataFrame:
    other_texts = index_rows.select("key", "block", col("text").alias("other"))
    # Force a sort-merge join: Spark's size estimates ignore that each text has many keys, so it
    # could wrongly choose a broadcast.
    return (
        probe_rows.join(other_texts.hint("merge"), ["key", "block"])
        .where(col("text") != col("other"))
        .select(
            "block",
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            levenshtein("text", "other", max_edits).alias("edits"),
        )
        .where(col("edits") > 0)
    )


def find_similar_pairs(
    texts: DataFrame, max_edits: int, hot_key_threshold: int = 64
) -> DataFrame:
    """Return all pairs of distinct texts in the same block within edit distance ``max_edits``.

    ``texts`` has distinct rows of ``block`` and ``text``; the result has ``block``, ``text_a``,
    ``text_b`` and ``edits``. Candidates are texts that share a segment. If more than
    ``hot_key_threshold`` share one, as with a common patronymic, they are matched on deletion
    variants instead, which costs more per text but produces few false positives.
    """
    keyed = texts.select("block", "text", inline(_segment_keys(max_edits)))
    hot_keys = materialize(
        keyed.groupBy("key")
        .count()
        .where(col("count") > hot_key_threshold)
        .select("key")
    )
    rare_key_rows = skewed_lookup(keyed, hot_keys, "key", "left_anti")
    hot_key_texts = (
        skewed_lookup(keyed, hot_keys, "key", "left_semi")
        .select("block", "text")
        .distinct()
    )
    deletions = _deletion_keys(hot_key_texts, max_edits)
    segment_pairs = _verify_candidates(
        rare_key_rows.where("own"), rare_key_rows, max_edits
    )
    return segment_pairs.union(
        _verify_candidates(deletions, deletions, max_edits)
    ).distinct()
