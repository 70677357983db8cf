"""Fraud verdicts from investigation cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by


def get_latest_verdicts(cases: DataFrame) -> DataFrame:
    """Return ``is_fraud`` from the latest decided case for each ``transaction_id``."""
    decided_cases = cases.dropna(subset=["transaction_id", "is_fraud"])
    return decided_cases.groupBy("transaction_id").agg(
        max_by("is_fraud", "case_id").alias("is_fraud")
    )
