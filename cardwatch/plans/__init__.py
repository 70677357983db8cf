"""Named jobs over a directory of tables, each a function ``(spark, data_dir) -> DataFrame``.

A job that persists tables writes them idempotently to the warehouse at ``warehouse_dir``, or by
default to a new warehouse under the shared checkpoint directory. It returns the data read back
from that warehouse.

Each job module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL, written
for clarity rather than scale; the tests compare the two.
"""
