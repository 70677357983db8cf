"""Helpers for creating small test DataFrames and collecting their contents."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import create_small_df
from cardwatch.tables import Table


def at(day_and_time: str) -> datetime:
    """Parse ``dd HH:MM[:SS]`` as a timestamp in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day_and_time}")


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return create_small_df(
        spark, [list(map(row.get, table.columns)) for row in records], table.ddl
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]
