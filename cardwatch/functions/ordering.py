"""Sort keys for selecting one row per group with ``min`` or ``max`` instead of a window."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull


def nulls_last_sort_fields(column_names: Iterable[str]) -> list[Column]:
    """Build struct fields that sort by the given columns, ascending with nulls last.

    Column names are preserved, so the values can be read back from the aggregated struct.
    """
    fields = []
    for name in column_names:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return fields


def struct_field_paths(struct_column: str, field_names: Iterable[str]) -> list[str]:
    """Return dotted paths to the given fields of a struct column, for use in ``select``."""
    return [f"{struct_column}.{name}" for name in field_names]
