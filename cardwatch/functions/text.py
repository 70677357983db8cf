"""Normalization and parsing of client names, passport numbers, phone numbers and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

from cardwatch.functions.clock import parse_date


def full_name() -> Column:
    """Join a client's non-null name parts with spaces, without normalizing them."""
    return concat_ws(" ", "last_name", "first_name", "patronymic")


def normalize_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return trim(regexp_replace(text, " +", " "))


def fold_case(text: Column) -> Column:
    """Lowercase text and replace Cyrillic U+0451 with U+0435, following common Russian usage."""
    return translate(lower(text), "ё", "е")


def _format_digits(text: Column, pattern: str, replacement: str) -> Column:
    digits = regexp_replace(text, "[^0-9]", "")
    anchored_pattern = f"^{pattern}$"
    return when(
        digits.rlike(anchored_pattern),
        regexp_replace(digits, anchored_pattern, replacement),
    )


def format_passport(text: Column) -> Column:
    """Format a passport number as ``dddd dddddd``; null unless it has exactly ten digits."""
    return _format_digits(text, "(.{4})(.{6})", "$1 $2")


def format_phone(text: Column) -> Column:
    """Format as ``+7 ddd ddd-dd-dd``; null unless there are ten digits after an optional 7 or 8."""
    return _format_digits(text, "[78]?(.{3})(.{3})(.{2})(.{2})", "+7 $1 $2-$3-$4")


def file_date(name: Column) -> Column:
    """Parse the date in a ``<prefix>_ddMMyyyy.<extension>`` name; null if missing or invalid."""
    digits = regexp_extract(name, r"_([0-9]{8})\.[^._]*\z", 1)
    return parse_date(regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1"))


def file_sender(name: Column) -> Column:
    """Extract the file name's prefix before the last underscore; null if it has no underscore."""
    return when(name.contains("_"), regexp_replace(name, r"_[^_]*\z", ""))
