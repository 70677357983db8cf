"""Parse and validate lines from the processor's text files into typed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    when,
)

from cardwatch.functions.clock import parse_time
from cardwatch.functions.money import looks_like_amount, parse_amount
from cardwatch.operators.sizes import materialize_dimension
from cardwatch.tables import OPERATION_COLUMNS

TRANSACTIONS_PREFIX = "transactions"
MAX_TEXT_LENGTH = 32
LOADED = "loaded"
TOO_MANY_FIELDS = "too_many_fields"

_LENGTH_LIMITED_FIELDS = ("card_num", "oper_type", "oper_result", "terminal")


def in_transaction_file() -> Column:
    """Return whether a row's ``file_name`` belongs to the transaction feed."""
    return col("file_name").startswith(TRANSACTIONS_PREFIX)


def transaction_files(lines: DataFrame) -> DataFrame:
    """Return each distinct ``file_name`` in the transaction feed, including header-only files."""
    return materialize_dimension(
        lines.where(in_transaction_file()).select("file_name").distinct()
    )


def is_data_line() -> Column:
    """Return whether a line is neither its file's header nor empty."""
    return (col("line_no") != 1) & (col("line_text") != "")


def header_names() -> Column:
    """Return the column names in a file's header line, or null for any other line."""
    return when(
        col("line_no") == 1, split(regexp_replace("line_text", "^\ufeff", ""), ";")
    )


def header_warning() -> Column:
    """Return a warning code if the header is unexpected, for loaders that parse by position."""
    is_unexpected = header_names() != lit(list(OPERATION_COLUMNS))
    has_carriage_return = col("line_text").contains("\r")
    return when(is_unexpected & has_carriage_return, "cr_line_ends").when(
        is_unexpected, "unexpected_header"
    )


def split_lines(
    lines: DataFrame,
    positions: Column | None = None,
    field_count: Column | int = len(OPERATION_COLUMNS),
) -> DataFrame:
    """Split the feed's data lines into seven string fields and add a ``has_surplus`` flag.

    Fields are read in the default order, or at the indices in the ``positions`` array.
    ``has_surplus`` marks lines with more than ``field_count`` fields. The format has no quoting.
    Only empty and missing fields become null, and values are not trimmed.
    """
    data_lines = lines.where(in_transaction_file() & is_data_line())
    fields = {
        name: nullif(
            get("_fields", index if positions is None else positions[index]), lit("")
        )
        for index, name in enumerate(OPERATION_COLUMNS)
    }
    return (
        data_lines.withColumn("_fields", split("line_text", ";"))
        .withColumns({**fields, "has_surplus": size("_fields") > field_count})
        .drop("_fields")
    )


def cast_and_validate_fields(raw_fields: DataFrame) -> DataFrame:
    """Cast the output of :func:`split_lines` to its target types and add a ``verdict`` per line.

    The verdict is the first validation error, or ``loaded`` for a valid line. Null fields are
    valid. All seven fields of an invalid line are set to null.
    """
    typed_columns = {name: col(name) for name in OPERATION_COLUMNS} | {
        "transaction_id": substring("transaction_id", 1, MAX_TEXT_LENGTH),
        "transaction_date": col("_time"),
        "amount": col("_amount"),
    }
    validation_status = (
        when(col("has_surplus"), TOO_MANY_FIELDS)
        .when(isnotnull("transaction_date") & isnull("_time"), "bad_date")
        .when(~looks_like_amount(col("amount")), "bad_amount")
        .when(isnotnull("amount") & isnull("_amount"), "amount_overflow")
        .when(
            greatest(*map(length, _LENGTH_LIMITED_FIELDS)) > MAX_TEXT_LENGTH,
            "text_too_long",
        )
        .otherwise(LOADED)
    )
    parsed = struct(
        parse_time(col("transaction_date")).alias("_time"),
        parse_amount(col("amount")).alias("_amount"),
    )
    # Use a generator so the parsed values are computed once. With a projection, the optimizer would
    # duplicate the split and parse expressions in every downstream filter on the verdict.
    return (
        raw_fields.select("*", inline(array(parsed)))
        .withColumn("verdict", validation_status)
        .withColumns(
            {
                name: when(is_valid_line(), value)
                for name, value in typed_columns.items()
            }
        )
        .drop("_time", "_amount", "has_surplus")
    )


def is_valid_line() -> Column:
    """Return whether a line in the output of :func:`cast_and_validate_fields` passed validation."""
    return col("verdict") == LOADED


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split, cast and validate lines, preserving their other columns."""
    return cast_and_validate_fields(split_lines(lines))
