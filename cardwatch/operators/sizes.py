"""Partitioning and broadcast decisions based on input file sizes, known before execution."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.scratch import materialize

_BYTES_PER_TASK = 8 * 1024 * 1024
# Rows take 10-20x as much space in task memory as they do in Parquet.
_MOST_BYTES_PER_TASK = 3 * _BYTES_PER_TASK
_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the inputs to ``rows``. Spark reports unknown sizes as huge."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(n).stats().sizeInBytes()) for n in range(inputs.size()))


def shuffle_partitions(spark: SparkSession) -> int:
    """``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int:
    """Return the task count for work on ``rows`` that adaptive query execution cannot split.

    It scales with input size from one task per core up to ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    target_tasks = min(input_bytes(rows) // _BYTES_PER_TASK, shuffle_partitions(spark))
    return max(target_tasks, spark.sparkContext.defaultParallelism)


def partition_count(rows: DataFrame, sorts: int = 1) -> int:
    """Return :func:`task_count`, raised if needed so that each partition fits in task memory.

    ``sorts`` is the number of sorts in the task, each of which holds a copy of the partition.
    """
    size_bytes = input_bytes(rows)
    min_partitions = (
        size_bytes * sorts // _MOST_BYTES_PER_TASK if size_bytes < _UNKNOWN_SIZE else 0
    )
    return max(task_count(rows), min_partitions)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(rows) <= broadcast_limit(rows.sparkSession)


def materialize_dimension(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension if its inputs are too large to broadcast.

    Spark would otherwise assume it is as large as its inputs and shuffle the fact table for the
    join. The materialized copy exposes its actual size, so Spark can broadcast it if it fits.
    """
    return dimension if fits_broadcast(dimension) else materialize(dimension)


def repartition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows so that a write partitioned by ``columns`` produces few files.

    Rebalancing spreads a large output partition across many tasks. It would coalesce a small input
    into a single task, so small inputs are hash-partitioned instead.
    """
    if input_bytes(rows) <= 2 * _BYTES_PER_TASK:
        return rows.repartition(task_count(rows), *columns)
    return rows.hint("rebalance", *columns)
