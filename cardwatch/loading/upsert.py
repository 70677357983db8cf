"""Key-based upserts into warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, when

from cardwatch.functions.ordering import struct_field_paths
from cardwatch.operators.calendar import distinct_days
from cardwatch.operators.sieve import key_hashes, common_key_hashes, split_by_key_hashes
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.sources.scratch import materialize
from cardwatch.sources.warehouse import (
    Change,
    Warehouse,
    append,
    overwrite,
    overwrite_days,
)
from cardwatch.tables import Table

KEPT = "kept"
# Batch label that identifies rows inserted or replaced by a merge, until their part is rewritten.
_MERGED = "merged"


def upsert(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame,
    key: str,
    replace_if: Column,
    matched_action: Column,
    along_with: list[Change],
) -> DataFrame:
    """Insert source rows with new keys and replace matched rows where ``replace_if`` is true.

    Source and target must each have one row per non-null ``key``. ``matched_action`` is the action
    label for matched keys. Both it and ``replace_if`` reference the target and source rows as the
    structs ``old`` and ``new``. The changes in ``along_with`` are applied in the same commit.

    For a table partitioned by day, only partitions with replaced rows are rewritten. Nothing is
    rewritten if no rows change. Target rows are prefiltered by key hash before each join, so rows
    absent from the source bypass it.

    Returns the merged table with each row's ``merge_action``.
    """
    row_struct = struct(*table.columns)
    incoming = materialize(source.select(key, row_struct.alias("new")))
    target = warehouse.read(table)
    old_parts = set(warehouse.parts(table))
    match_candidates, _ = split_by_key_hashes(
        target, [key], common_key_hashes(target, incoming, key)
    )
    existing = match_candidates.select(key, row_struct.alias("old"))
    is_new = isnull("old")
    compared = materialize(
        incoming.join(existing, key, "left").withColumns(
            {
                "merge_action": when(is_new, "inserted").otherwise(matched_action),
                "applies": is_new | replace_if,
            }
        )
    )
    upserts = compared.where("applies")
    updates = upserts.where(~is_new)

    def drop_replaced(df: DataFrame) -> DataFrame:
        replaced_keys = materialize_dimension(updates.select(key))
        candidates, unmatched = split_by_key_hashes(
            df, [key], key_hashes(replaced_keys, [key])
        )
        return unmatched.unionByName(candidates.join(replaced_keys, key, "left_anti"))

    changes = list(along_with)
    if not upserts.isEmpty():
        if table.day_column:
            days = distinct_days(updates, f"old.{table.day_column}")
            changes.append(
                overwrite_days(
                    table, drop_replaced(warehouse.read(table, days=days)), days
                )
            )
        else:
            changes.append(overwrite(table, drop_replaced(target)))
        changes.append(
            append(
                table,
                upserts.select(*struct_field_paths("new", table.columns)),
                _MERGED,
            )
        )
    warehouse.commit(*changes)

    parts = set(warehouse.parts(table))
    merged_parts = {part for part in parts - old_parts if part.batch == _MERGED}
    skipped_hashes = materialize_dimension(
        key_hashes(compared.where("applies IS NOT TRUE"), [key])
    )
    skipped_candidates, untouched = split_by_key_hashes(
        warehouse.read_parts(table, parts - merged_parts), [key], skipped_hashes
    )
    action_candidates = warehouse.read_parts(table, merged_parts).union(
        skipped_candidates
    )
    with_actions = action_candidates.join(
        compared.select(key, "merge_action"), key, "left"
    )
    return with_actions.unionByName(untouched, allowMissingColumns=True).fillna(
        KEPT, ["merge_action"]
    )
