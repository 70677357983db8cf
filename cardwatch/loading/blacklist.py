"""Load the passport blacklist: one row per passport with the date it was blocked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, when

from cardwatch.loading.upsert import KEPT, upsert
from cardwatch.loading.workbooks import BLACKLIST_FEED, STAGED_BLACKLIST
from cardwatch.sources.warehouse import Change, Warehouse, create, overwrite, truncate
from cardwatch.tables import BLOCKED_PASSPORTS


def get_earliest_entries(entries: DataFrame) -> DataFrame:
    """Return the earliest ``entry_dt`` per ``passport``, renaming the key to ``passport_num``."""
    by_passport = entries.groupBy(col("passport").alias("passport_num"))
    return by_passport.agg(F.min("entry_dt").alias("entry_dt"))


def plan_blacklist_merge(warehouse: Warehouse, entries: DataFrame) -> Change:
    """Return an idempotent change that merges the entries into the stored blacklist."""
    existing = warehouse.read(BLOCKED_PASSPORTS).withColumnRenamed(
        "passport_num", "passport"
    )
    return overwrite(
        BLOCKED_PASSPORTS,
        get_earliest_entries(entries.select(existing.columns).union(existing)),
    )


def load_staged_entries(warehouse: Warehouse) -> None:
    """Merge the staged entries into the blacklist and truncate the staging table."""
    if warehouse.parts(STAGED_BLACKLIST):
        staged = warehouse.read(STAGED_BLACKLIST)
        warehouse.commit(
            plan_blacklist_merge(warehouse, staged), truncate(STAGED_BLACKLIST)
        )
    else:
        warehouse.commit(create(BLOCKED_PASSPORTS))


def merge_blacklist_workbooks(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert workbook rows into the blacklist, keeping the earliest date for each passport.

    Returns the merged blacklist with the action taken: ``inserted``, ``backdated`` or ``kept``.
    """
    read_result = BLACKLIST_FEED.read(files)
    earliest_date = least("old.entry_dt", "new.entry_dt")
    is_backdated = ~earliest_date.eqNullSafe(col("old.entry_dt"))
    return upsert(
        warehouse,
        BLOCKED_PASSPORTS,
        get_earliest_entries(read_result.rows.where(isnotnull("passport"))),
        "passport_num",
        replace_if=is_backdated,
        matched_action=when(is_backdated, "backdated").otherwise(KEPT),
        along_with=[read_result.refusals],
    )
