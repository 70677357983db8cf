"""Fact-to-dimension joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest


def _join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str,
    where: Column | None,
    key_expr: Callable[[str], Column],
) -> DataFrame:
    key_aliases = {
        key: f"_{key}_match" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        key_expr(key) == key_expr(alias) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to a dimension, appending its columns after the existing ones.

    No join strategy is forced, because every dimension grows with the data. Spark broadcasts it
    while it is below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides.

    ``where`` is an additional join condition on non-key columns.
    """
    return _join_dimension(rows, dimension, on, how, where, col)


def skewed_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a :func:`lookup` on a possibly skewed join key that an aggregation also groups by.

    Adaptive query execution splits a skewed partition across tasks, unless the join shares its
    shuffle with such an aggregation. Joining on an expression that the optimizer cannot trace back
    to the key gives the join its own shuffle. The trade-off is that filters on the key are not
    pushed down to the scan and existing partitioning is not reused.
    """
    return _join_dimension(
        rows, dimension, on, how, where, lambda key: greatest(key, key)
    )
