"""Column expressions for transaction amounts and results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def is_success() -> Column:
    """Check whether the transaction succeeded; null if ``oper_result`` is null."""
    return col("oper_result") == "SUCCESS"


def is_reject() -> Column:
    """Check whether the transaction was declined; null if ``oper_result`` is null."""
    return col("oper_result") == "REJECT"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def successful_amount() -> Column:
    """Return the amount if the transaction succeeded, otherwise null."""
    return when(is_success(), col("amount"))


def sum_successful_amount() -> Column:
    """Sum the amounts of successful transactions as ``success_amount``."""
    return total(successful_amount()).alias("success_amount")


def looks_like_amount(text: Column) -> Column:
    """Check whether text is a plain number, allowing a decimal comma or point and space padding."""
    return text.rlike(r"\A *-?[0-9]+([.,][0-9]+)? *\z")


def parse_amount(text: Column) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero; null on overflow."""
    return replace(text, lit(","), lit(".")).try_cast(AMOUNT_TYPE)
