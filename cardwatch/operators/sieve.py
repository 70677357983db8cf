"""Pre-filter the few rows relevant to a join or aggregation to avoid shuffling the rest.

Rows are filtered by key hash. False positives are possible but false negatives are not, so the
exact join or aggregation that follows gives the same result as it would on the full input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from cardwatch.operators.bloom import (
    FILTER_COLUMNS,
    required_blocks,
    build_filter,
    with_membership,
)
from cardwatch.operators.groups import Sampler, aggregate_by_id
from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import (
    broadcast_limit,
    fits_broadcast,
    materialize_dimension,
)
from cardwatch.sources.scratch import materialize

_HASH, _PASSES = "_key_hash", "_passes"
_BYTES_PER_BLOCK = 8 * len(FILTER_COLUMNS)
# A Bloom filter loaded to this multiple of its capacity still rejects a third of non-matching keys.
_MAX_OVERLOAD_FACTOR = 8


def key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each row's ``keys``, as expected by :func:`split_by_key_hashes`."""
    return rows.select(xxhash64(*keys).alias(_HASH))


def split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` may match materialized :func:`key_hashes` and the rest.

    The rows are not shuffled. If the hashes are too large to broadcast, a Bloom filter capped at
    the session's broadcast threshold is used instead. Its false positive rate rises with its load;
    if it would be too overloaded to be useful, all rows are returned in the first result.
    """
    hashed = rows.withColumn(_HASH, xxhash64(*keys))
    if fits_broadcast(hashes):
        candidates = lookup(hashed, broadcast(hashes), _HASH, "left_semi")
        unmatched = lookup(hashed, broadcast(hashes), _HASH, "left_anti")
        return candidates.drop(_HASH), unmatched.drop(_HASH)
    target_blocks = required_blocks(hashes.count())
    num_blocks = min(
        target_blocks, broadcast_limit(rows.sparkSession) // _BYTES_PER_BLOCK
    )
    if target_blocks > num_blocks * _MAX_OVERLOAD_FACTOR:
        return rows, rows.where(lit(False))
    bloom = broadcast(materialize(build_filter(hashes, _HASH, num_blocks)))
    flagged = with_membership(hashed, _HASH, bloom, num_blocks, _PASSES).drop(_HASH)
    return flagged.where(_PASSES).drop(_PASSES), flagged.where(~col(_PASSES)).drop(
        _PASSES
    )


def sparse_lookup(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension that matches few rows, pre-filtering to avoid shuffling the rest."""
    dimension = materialize_dimension(dimension)
    # Keys of different types can compare equal but hash differently.
    if (
        fits_broadcast(dimension)
        or rows.schema[key].dataType != dimension.schema[key].dataType
    ):
        return lookup(rows, dimension, key)
    candidates, unmatched = split_by_key_hashes(
        rows, [key], key_hashes(dimension, [key])
    )
    return lookup(candidates, dimension, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str, sampler: Sampler | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates by ``key`` and rows whose key is known to be unique."""
    hashes = key_hashes(rows, [key])
    hash_sampler = sampler and (lambda fraction: key_hashes(sampler(fraction), [key]))
    counts = aggregate_by_id(
        hashes, _HASH, count("*").alias("rows"), sampler=hash_sampler
    )
    return split_by_key_hashes(
        rows, [key], materialize(counts.where(col("rows") > 1).select(_HASH))
    )


def common_key_hashes(rows: DataFrame, other_rows: DataFrame, key: str) -> DataFrame:
    """Return a materialized superset of the hashes of ``key`` values present in both inputs."""
    hashes = key_hashes(other_rows, [key])
    if fits_broadcast(hashes):
        return hashes
    return materialize(key_hashes(rows, [key]).join(hashes, _HASH, "left_semi"))
