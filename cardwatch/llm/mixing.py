"""Mix sources to target weights with Poisson resampling, using only DataFrame functions.

A source's sampling rate is the expected number of copies per document needed to reach its target
share. Each document's copy count is drawn from a Poisson distribution with that mean. The draw is
derived from a hash of the document id, so tasks need no coordination, a skewed source is never
collected into one partition, and task retries are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log,
    octet_length,
    pi,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from cardwatch.llm.batches import unused_name
from cardwatch.llm.sampling import deterministic_uniform
from cardwatch.session import create_small_df
from cardwatch.sources.scratch import materialize

# At or above this mean, the lowest counts have negligible probability and eventually underflow.
_LARGE_MEAN = 200
# Copies per chunk. Sources with a higher rate have their chunks repartitioned across tasks.
_RUN_LENGTH = 32


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    The sum covers ten standard deviations on either side of the mean; the remaining tail mass is
    negligible at double precision.
    """
    half_width = 10 * sqrt(mean)
    lower = when(mean >= _LARGE_MEAN, floor(mean - half_width)).otherwise(0)
    # Approximate log(mean ** lower / lower!) with Stirling's series.
    log_term = (
        lower * (log(mean / lower) + 1) - log(2 * pi() * lower) / 2 - 1 / (12.0 * lower)
    )
    pmf = exp(when(lower > 0, log_term).otherwise(0.0) - mean)

    def make_state(count: Column, pmf: Column, cdf: Column) -> Column:
        return struct(count.alias("count"), pmf.alias("mass"), cdf.alias("total"))

    def accumulate(acc: Column, count: Column) -> Column:
        pmf = acc["mass"] * mean / count
        next_state = make_state(count, pmf, acc["total"] + pmf)
        return when(acc["total"] >= probability, acc).otherwise(next_state)

    counts = sequence(lower + 1, ceil(mean + half_width) + 10)
    return aggregate(
        counts, make_state(lower, pmf, pmf), accumulate, lambda acc: acc["count"]
    )


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size`` (bytes of text), ``target_share`` and ``rate`` of each ``source``.

    The expected size of the mixture is ``epochs`` times the input size. Shares are proportional to
    ``weights``, and unlisted sources get a share of zero. Without weights, shares are proportional
    to ``size ** (1 / temperature)``, so temperatures above 1 flatten the distribution.
    A null source is treated like any other, and a source with no text gets a share of zero.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights not negative"
        )
    size = coalesce(F.sum(octet_length("text")), lit(0))
    sizes = documents.groupBy("source").agg(size.alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_small_df(
            documents.sparkSession, weights.items(), "name string, weight double"
        )
        weighted = sizes.join(weights_df, expr("source <=> name"), "left")
    weight = expr("if(size > 0, coalesce(weight, 0), 0)")
    sources = materialize(weighted.select("source", "size", weight.alias("weight")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(try_divide(share * epochs * (total_size or 0), "size"), lit(0.0))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Replicate each row at the ``rate`` of its ``source`` and shuffle the copies randomly.

    Adds ``copy_no``, a zero-based index per input row, and ``shuffle_key``, which orders the output
    across and within partitions. Sources without a rate are dropped. Rows with the same ``doc_id``
    get the same random draw; rows with a null ``doc_id`` are hashed by their text.
    """
    source_col, rate_col, count_col, start_col = (
        unused_name(documents, x) for x in ("name", "rate", "count", "run")
    )
    hash_cols = lit(seed), "doc_id", when(isnull("doc_id"), col("text"))

    def explode_chunks(source_rates: DataFrame) -> DataFrame:
        rate_lookup = source_rates.select(
            col("source").alias(source_col), col("rate").alias(rate_col)
        )
        with_rates = documents.join(
            rate_lookup, col("source").eqNullSafe(col(source_col))
        )
        with_counts = with_rates.withColumn(
            count_col,
            poisson_quantile(deterministic_uniform(*hash_cols), col(rate_col)),
        )
        chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_RUN_LENGTH))
        return with_counts.withColumn(
            start_col, explode(when(col(count_col) > 0, chunk_starts))
        )

    # A small, heavily weighted source spans few tasks, so repartition it to avoid write skew.
    is_high_rate = col("rate") > _RUN_LENGTH
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    high_rate_chunks = explode_chunks(rates.where(is_high_rate)).repartition(
        num_partitions, deterministic_uniform(*hash_cols, start_col)
    )
    copy_numbers = sequence(
        start_col, least(col(start_col) + _RUN_LENGTH, count_col) - 1
    )
    copies = (
        explode_chunks(rates.where(~is_high_rate))
        .union(high_rate_chunks)
        .withColumn("copy_no", explode(copy_numbers))
        .withColumn("shuffle_key", deterministic_uniform(*hash_cols, "copy_no"))
        .drop(source_col, rate_col, count_col, start_col)
    )
    # Uniform keys can be range-partitioned evenly without the sampling pass of a global sort.
    partitioned = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
