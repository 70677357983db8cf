"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee: DDSketch,
2019). It estimates any quantile within 1% relative error, using at most 116 rows per order of
magnitude. Merging sums the counts, so it is lossless and order-independent: merging the sketches
of shards, days or sources gives exactly the sketch of their union.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to 1e-9 share the lowest bucket and are reported as 0.
_ZERO_BUCKET = math.ceil(math.log(1e-9, _GROWTH))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` per group, as ``bucket`` and ``count``.

    Null values are ignored; null keys are grouped like any other key.
    """
    bucket = greatest(ceil(log(_GROWTH, value_col)), lit(_ZERO_BUCKET))
    return df.where(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and a quantile column per name in ``probabilities``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_estimate = 2 * F.pow(lit(_GROWTH), "bucket") / (_GROWTH + 1)
    value = when(col("bucket") > _ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantiles = [
        F.min(when(col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
