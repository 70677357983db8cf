"""A PySpark card fraud data warehouse: ingestion, rules, reporting, streaming and scoring."""

__version__ = "0.1.0"
