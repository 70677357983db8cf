"""Distinguish terminal relocations from spelling changes in free-text addresses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    date_sub,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from cardwatch.functions.clock import OPEN_END_DATE
from cardwatch.functions.text import fold_case
from cardwatch.loading.terminals import drop_unchanged_snapshots

# Common Russian address terms, keyed by canonical abbreviation. The words for "house" and "town"
# are stop words and are removed.
_ABBREVIATIONS = {
    "ул": ("улица",),
    "пр": ("проспект", "просп", "пр-кт", "пр-т"),
    "пер": ("переулок",),
    "наб": ("набережная",),
    "пл": ("площадь",),
    "бул": ("бульвар", "б-р"),
    "ш": ("шоссе",),
    "к": ("корпус", "корп"),
    "стр": ("строение",),
    "": ("дом", "город"),
}
# Latin letters that look like Cyrillic ones in upper or lower case, and their Cyrillic equivalents.
_HOMOGLYPHS = ("abcehkmoptxy", "авсенкмортху")
# Below this length, a single edit indicates a different name rather than a typo.
_MIN_TYPO_LENGTH = 6


def _tokenize(text: Column) -> Column:
    """Split text into tokens, normalizing case, punctuation, spacing and abbreviations."""
    cleaned = translate(fold_case(text), *_HOMOGLYPHS)
    for abbrev, variants in _ABBREVIATIONS.items():
        cleaned = regexp_replace(
            cleaned, rf"(?<!\p{{L}})({'|'.join(variants)})(?!\p{{L}})", abbrev
        )
    cleaned = regexp_replace(
        cleaned, r"(?<![\p{L}0-9])(д(?=[. ]*[0-9])|г(?=[. ]+\p{L}{2}))", ""
    )
    # Attach letter suffixes to house numbers so that 12а, 12 а and 12-а match.
    cleaned = regexp_replace(cleaned, r"(?<=[0-9])[ -]+(?=[а-и](?!\p{L}))", "")
    return regexp_extract_all(cleaned, lit(r"[0-9]+(?:[а-и](?!\p{L}))?|\p{L}+"), 0)


def _parse_address(tokens_col: str) -> Column:
    """Group address tokens into numbers (in original order), short and long words (both sorted)."""

    def join_tokens(pattern: str, preserve_order: bool = False) -> Column:
        matches = F.filter(tokens_col, lambda token: token.rlike(pattern))
        return array_join(matches if preserve_order else array_sort(matches), " ")

    return struct(
        join_tokens("^[0-9]", preserve_order=True).alias("numbers"),
        join_tokens(r"^\p{L}{1,3}$").alias("kind"),
        join_tokens(r"^\p{L}{4}").alias("street"),
    )


def _is_fuzzy_match(old: Column, new: Column) -> Column:
    meets_min_length = least(length(old), length(new)) >= _MIN_TYPO_LENGTH
    return (old == new) | (meets_min_length & (levenshtein(old, new) <= 1))


def _classify_address_changes(snapshots: DataFrame) -> DataFrame:
    """Return each terminal's initial city and address and every later change, with a ``verdict``."""
    source_cols = {"new_city": "terminal_city", "new_address": "terminal_address"}
    normalized_cols = {
        f"{column}_letters": regexp_replace(fold_case(col(column)), r"[^\p{L}0-9]", "")
        for column in source_cols.values()
    }

    def resolve_daily_value(column: str) -> Column:
        """Return the day's value, or null if it is blank or rows conflict after normalization."""
        cleaned = nullif(f"{column}_letters", lit(""))
        return when(
            F.min(cleaned) == F.max(cleaned),
            F.max(when(cleaned.isNotNull(), col(column))),
        )

    window = Window.partitionBy("terminal_id").orderBy("change_dt")
    raw_location = struct(*source_cols)
    changes = (
        drop_unchanged_snapshots(snapshots.where(isnotnull("terminal_id")))
        .withColumns(normalized_cols)
        .groupBy("terminal_id", col("effective_from").alias("change_dt"))
        .agg(
            *[
                resolve_daily_value(column).alias(name)
                for name, column in source_cols.items()
            ]
        )
        .withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in source_cols}
        )
        .where(isnotnull("new_address"))
        .withColumn(
            "is_change", ~lag(raw_location).over(window).eqNullSafe(raw_location)
        )
        .where("is_change")
        .withColumn("words", _tokenize(col("new_address")))
        .withColumns(
            {
                "new_place": _parse_address("words"),
                "new_town": array_join(_tokenize(col("new_city")), " "),
            }
        )
    )
    lag_cols = {
        f"old_{name}": lag(f"new_{name}").over(window)
        for name in ("city", "address", "place", "town")
    }

    def get_old_and_new(name: str) -> tuple[Column, Column]:
        return col(f"old_{name}"), col(f"new_{name}")

    def has_changed(name: str) -> Column:
        return col(f"old_{name}") != col(f"new_{name}")

    change_type = (
        when(isnull("old_address"), "first_listed")
        .when(~_is_fuzzy_match(*get_old_and_new("town")), "other_city")
        .when(
            ~_is_fuzzy_match(*get_old_and_new("place.street"))
            | has_changed("place.kind"),
            "other_street",
        )
        .when(has_changed("place.numbers"), "other_house")
        .when(has_changed("town") | has_changed("place"), "typo")
        .otherwise("respelled")
    )
    classified = changes.withColumns(lag_cols).withColumn("verdict", change_type)
    return classified.withColumn("is_move", col("verdict").startswith("other_"))


def detect_address_changes(snapshots: DataFrame) -> DataFrame:
    """Return every change to a terminal's city or address, flagging relocations with ``is_move``.

    For relocations, ``verdict`` is ``other_city``, ``other_street`` or ``other_house``. Otherwise it
    is ``respelled`` (case, spacing, punctuation, word order, abbreviations, Latin homoglyphs) or
    ``typo`` (one edit in a long name, never in a number). Days with missing or conflicting values
    are forward-filled with the last known value.
    """
    address_cols = ["old_city", "old_address", "new_city", "new_address"]
    changes = _classify_address_changes(snapshots).where(isnotnull("old_address"))
    return changes.select(
        "terminal_id", "change_dt", *address_cols, "verdict", "is_move"
    )


def build_location_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of terminal locations, keeping each version's first spelling."""
    locations = _classify_address_changes(snapshots).where(
        isnull("old_address") | col("is_move")
    )
    next_move_date = lead("change_dt").over(
        Window.partitionBy("terminal_id").orderBy("change_dt")
    )
    return locations.select(
        "terminal_id",
        col("new_city").alias("terminal_city"),
        col("new_address").alias("terminal_address"),
        col("change_dt").alias("effective_from"),
        coalesce(date_sub(next_move_date, 1), lit(OPEN_END_DATE)).alias("effective_to"),
    )
