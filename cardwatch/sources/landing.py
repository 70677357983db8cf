"""The landing directory where upstream feeds deliver their files.

Producers should upload under a name that starts with ``_`` or ``.``, or ends in ``._COPYING_``, and
rename on completion. A large text file may also arrive as a directory of the same name containing
``part-*`` files. Parts are either ordered by name or specify their starting line, as in
``part-from-line-100001``; only the latter may arrive incrementally.

Names that are unsafe for the file system or Spark can be percent-encoded and suffixed ``.encoded``.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_url_decode,
    unix_millis,
    when,
)

from cardwatch.operators.joins import lookup
from cardwatch.operators.sizes import task_count
from cardwatch.sources.file_tasks import (
    CODECS,
    UPLOAD_SUFFIX,
    archive_files,
    list_files,
    probe_files,
)
from cardwatch.sources.folders import Folder
from cardwatch.sources.scratch import materialize

NUMBERED_PART_PREFIX = "part-from-line-"

_ENCODED_SUFFIX = ".encoded"
_RESERVED_SUFFIXES = [
    *(f".{extension}" for extension in CODECS),
    UPLOAD_SUFFIX,
    _ENCODED_SUFFIX,
]
_UNSAFE_NAME_PATTERN = (
    rf"\A[_.]|\A\z|[:/\x00]|(?i:{'|'.join(map(re.escape, _RESERVED_SUFFIXES))})\z"
)
# Paths that can fail a scan: compressed files if corrupt, and any path containing a colon.
_NEEDS_PROBING_PATTERN = rf":|\.(?i:{'|'.join(CODECS)})\z"
_SPLIT_KEYS = ["file_name", "piece", "split_start"]


def encode_entry_name(name_column: str) -> Column:
    """Return a file's storage name, percent-encoded if Spark or the file system would misread it."""
    escaped = reduce(
        lambda acc, char: replace(acc, lit(char), lit(f"%{ord(char):02X}")),
        "%:/\0",
        col(name_column),
    )
    is_unsafe = col(name_column).rlike(_UNSAFE_NAME_PATTERN)
    return when(is_unsafe, concat(escaped, lit(_ENCODED_SUFFIX))).otherwise(
        col(name_column)
    )


def _url_decode(text: Column) -> Column:
    # Preserve a literal '+', which url_decode would convert to a space.
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _decode_entry_name(entry: Column) -> Column:
    decoded = _url_decode(left(entry, length(entry) - len(_ENCODED_SUFFIX)))
    return coalesce(when(entry.endswith(_ENCODED_SUFFIX), decoded), entry).alias(
        "file_name"
    )


class Landing:
    """A landing directory and its archive, which defaults to the ``_archive`` subdirectory."""

    def __init__(self, spark: SparkSession, path: str, archive_path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.archive_folder = Folder(
            spark, archive_path or self.folder.child("_archive")
        )

    def waiting(self, prefixes: Sequence[str]) -> DataFrame:
        """List pending files via :func:`~cardwatch.sources.file_tasks.list_files`, adding ``file_name``."""
        if not self.folder.exists(""):
            raise FileNotFoundError(f"there is no landing folder {self.folder.uri}")
        files = list_files(self.spark, self.folder.uri, prefixes)
        return files.select(_decode_entry_name(col("entry")), "*")

    def probed(self, files: DataFrame) -> DataFrame:
        """Add the :func:`~cardwatch.sources.file_tasks.probe_files` columns to pending files."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        return probe_files(
            files.repartition(num_partitions, "entry", "piece"), self.folder.uri
        )

    def raw_lines(self, prefix: str, streaming: bool = False) -> DataFrame:
        """Read text files whose names start with ``prefix``, as input to :func:`number_lines`.

        Large files are split across tasks. Lines may end in LF or CRLF. A stream cannot probe a file
        before reading it, and an unreadable one would fail the query on every restart. Streaming thus
        leaves compressed files and names with a colon to the nightly run, which loads or reports them.
        """
        reader = self.spark.readStream if streaming else self.spark.read
        text_df = reader.schema("value string").text(
            self.folder.uri,
            lineSep="\n",
            pathGlobFilter=f"{{{prefix}*,part-*}}",
            recursiveFileLookup=True,
        )
        depth = len([segment for segment in self.folder.uri.split("/") if segment])
        path = regexp_replace("_metadata.file_path", rf"\A([^/]+/+){{{depth}}}", "")
        readable_df = (
            text_df.where(~_url_decode(path).rlike(_NEEDS_PROBING_PATTERN))
            if streaming
            else text_df
        )
        return readable_df.select(
            path.alias("path"),
            col("_metadata.file_size").alias("file_size"),
            unix_millis("_metadata.file_modification_time").alias("changed_at"),
            col("_metadata.file_block_start").alias("split_start"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        ).where(col("path").startswith(prefix))

    def contents(self, prefix: str, file_names: DataFrame) -> DataFrame:
        """Read ``file_bytes`` for each ``file_name`` given; all names must start with ``prefix``."""
        binary_df = self.spark.read.load(
            self.folder.uri, "binaryFile", pathGlobFilter=f"{prefix}*"
        )
        # Without coalescing, Spark launches a task per few dozen files, however small they are.
        files = binary_df.coalesce(task_count(binary_df)).select(
            _decode_entry_name(substring_index("path", "/", -1)),
            col("content").alias("file_bytes"),
        )
        # The scan skips zero-byte files, but they must still be reported.
        empty_files = file_names.join(files, "file_name", "left_anti").select(
            "file_name", lit(b"")
        )
        return files.join(file_names, "file_name", "left_semi").union(empty_files)

    def archive(self, files: DataFrame) -> None:
        """Archive each entry whose contents exactly match the given rows from :meth:`waiting`."""
        self.archive_folder.create()
        repartitioned = files.repartition(task_count(files), "entry")
        entries = repartitioned.groupBy("entry").agg(
            collect_list("stamp").alias("stamps")
        )
        archive_files(entries, self.folder.uri, self.archive_folder.uri)


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling the lines.

    Returns ``file_name``, ``line_no``, ``line_text``, ``piece`` and ``stamp``. A line number is the
    line's position in its split plus the line count of the file's preceding splits. Positions
    depend on how the scan was partitioned, so they are materialized before use. ``raw_lines``
    must therefore come from the scan with no shuffle in between.
    """
    lines = materialize(raw_lines.withColumn("position", monotonically_increasing_id()))
    path_segments = split(_url_decode(col("path")), "/", 2)
    splits = lines.groupBy("path", "split_start").agg(
        _decode_entry_name(path_segments[0]),
        coalesce(get(path_segments, 1), lit("")).alias("piece"),
        concat_ws("@", F.max("file_size"), F.max("changed_at")).alias("stamp"),
        F.max("position").alias("end"),
        count("*").alias("size"),
    )
    declared_start = regexp_extract(
        "piece", f"^{NUMBERED_PART_PREFIX}(-?[0-9]+)$", 1
    ).try_cast("long")
    split_window = Window.partitionBy("file_name", declared_start).orderBy(
        *_SPLIT_KEYS[1:]
    )
    last_line_no = coalesce(declared_start - 1, lit(0)) + F.sum("size").over(
        split_window
    )
    offsets = materialize(splits.withColumn("shift", last_line_no - col("end")))
    return lookup(lines, offsets, ["path", "split_start"]).selectExpr(
        "file_name", "position + shift AS line_no", "line_text", "piece", "stamp"
    )
