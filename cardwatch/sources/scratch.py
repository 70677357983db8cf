"""Scratch storage in the cluster's shared checkpoint directory."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.folders import Folder

# Stack of this process's scratch directory names; the last one is active.
_workspaces = [Folder.unused_name("cardwatch-")]
_checked_roots: set[str] = set()


def require_shared_storage(spark: SparkSession, root: str) -> None:
    """Reject a ``file:`` directory unless executor writes are visible to the driver, as on NFS."""
    folder = Folder(spark, root)
    if not folder.uri.startswith("file:"):
        return
    num_tasks = spark.sparkContext.defaultParallelism
    with folder.temporary_subfolder() as name:
        spark.range(num_tasks, numPartitions=num_tasks).write.csv(
            folder.child(f"{name}/trial")
        )
        visible_files = [
            file for file in folder.names(f"{name}/trial") if file.startswith("part-")
        ]
    if len(visible_files) < num_tasks:
        raise RuntimeError(
            f"{root} is local to each machine; spark.checkpoint.dir must be shared"
        )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if not sc.master.startswith("local") and checkpoint_dir not in _checked_roots:
            require_shared_storage(spark, checkpoint_dir)
            _checked_roots.add(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cardwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{_shared_root(spark)}/{_workspaces[-1]}/{Folder.unused_name(f'{prefix}-')}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it recursively on exit.

    DataFrames created in the block may read from that directory, so consume them before exiting.
    """
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as name:
        _workspaces.append(name)
        try:
            yield
        finally:
            _workspaces.remove(name)


def materialize(
    rows: DataFrame, divided_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, so they are computed only once.

    The copy survives executor loss and truncates the lineage. Parquet also enables downstream
    column pruning and gives the optimizer accurate size statistics. ``divided_by`` names a
    partition column, which enables partition pruning and becomes the last column. ``dense``
    selects zstd for higher compression, which is worthwhile at fact-table scale.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(
        path, partitionBy=divided_by, compression="zstd" if dense else None
    )
    return spark.read.schema(rows.schema).parquet(path)
