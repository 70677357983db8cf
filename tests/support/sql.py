"""Helpers for comparing job output with DuckDB reference queries."""

from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cardwatch.loading.workbooks import STAGED_BLACKLIST, STAGED_TERMINALS
from cardwatch.plans import (
    analytics_sql,
    loading_sql,
    quality_sql,
    reporting_sql,
    rules_sql,
    streams_sql,
)
from cardwatch.plans.catalog import JOBS
from tests.support import workbooks
from tests.support.odd_bank import INPUT_TABLES, to_arrow_table

# Each job's reference SQL is stored in a constant named after the job, in uppercase.
JOB_SQL = {
    name: getattr(module, name.upper())
    for module in (
        loading_sql,
        rules_sql,
        reporting_sql,
        analytics_sql,
        quality_sql,
        streams_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in INPUT_TABLES:
        conn.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    files = dict(
        conn.sql("SELECT file_name, file_bytes FROM workbook_files").fetchall()
    )
    for table, rows in [
        (STAGED_BLACKLIST, workbooks.expected_blacklist_rows(files)),
        (STAGED_TERMINALS, workbooks.expected_terminal_rows(files)),
    ]:
        conn.register(table.name, to_arrow_table(table, rows))
    return conn


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return its rows."""
    return _connect_duckdb(data_dir).sql(sql).fetchall()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and tiny float differences."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(_connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            expected_approx = pytest.approx(
                expected[name].to_numpy(), rel=1e-9, nan_ok=True
            )
            assert actual[name].to_numpy() == expected_approx, name
            assert actual[name].null_count == expected[name].null_count, name
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
