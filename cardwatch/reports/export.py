"""CSV export of the fraud report for reporting tools.

The export folder only ever holds one complete export, which the next one replaces via a rename::

    <root>/export=current/event_date=2024-03-01/part-*.csv

Staged and superseded exports are stored alongside it; see :mod:`cardwatch.sources.published`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.clock import to_calendar_date
from cardwatch.operators.sizes import repartition_for_write
from cardwatch.sources.published import PublishedFolder
from cardwatch.tables import FRAUD_REPORT

_CURRENT_EXPORT = "export=current"
# Nulls are written as empty fields and empty strings as "". Embedded quotes are doubled.
_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_report(events: DataFrame, root: str) -> str:
    """Replace the current export with ``events``, partitioned by day, and return its fixed path."""
    folder = PublishedFolder.at(events.sparkSession, root)
    with_date = events.select(
        *FRAUD_REPORT.columns, to_calendar_date("event_dt").alias("event_date")
    )
    writer = repartition_for_write(with_date, "event_date").write.partitionBy(
        "event_date"
    )
    folder.publish({_CURRENT_EXPORT: folder.draft(writer.options(**_CSV_OPTIONS).csv)})
    return f"{folder.uri}/{_CURRENT_EXPORT}"


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export, including the ``event_date`` partition column."""
    folder = PublishedFolder.at(spark, root)
    if _CURRENT_EXPORT not in folder.names():
        raise FileNotFoundError(f"{folder.uri} holds no export")
    # Spark always reads empty fields as null. An unused nullValue keeps "" from becoming null too.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=null_sentinel
    )
    df = reader.schema(f"{FRAUD_REPORT.ddl}, event_date date").csv(
        f"{folder.uri}/{_CURRENT_EXPORT}"
    )
    return df.select("event_date", *FRAUD_REPORT.columns)
