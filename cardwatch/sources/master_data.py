"""Read card, account and client master data exported by the core banking system."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.folders import Folder
from cardwatch.tables import Table


def read_master_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``<table>.parquet`` from ``path``, falling back to ``<table>.csv`` with a header row.

    A CSV file whose header or values do not match the declared schema raises an error when read.
    """
    folder = Folder(spark, path)
    reader = spark.read.schema(table.ddl)
    parquet_name = f"{table.name}.parquet"
    csv_name = f"{table.name}.csv"
    if folder.exists(parquet_name):
        return reader.parquet(folder.child(parquet_name))
    if folder.exists(csv_name):
        strict_reader = reader.options(
            header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
        return strict_reader.csv(folder.child(csv_name))
    raise FileNotFoundError(f"{folder.uri} has neither {parquet_name} nor {csv_name}")
