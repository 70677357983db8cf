"""List, write and move whole files in Spark tasks, for folders with very many files.

An ``entry`` is a single file or a subfolder holding the part files (``piece``) of one logical file.
A file's ``stamp`` is its size and modification time in milliseconds, which together distinguish
one delivery from another.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Suffix of a file that ``hdfs dfs -put`` is still writing.
UPLOAD_SUFFIX = "._COPYING_"
# Extensions that Spark decompresses, mapped to the Arrow codec name, or None if unsupported.
CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
CODECS |= dict.fromkeys(["deflate", "lz4", "snappy"])

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}
_LISTING_SCHEMA = "entry string, piece string, stamp string"
_PROBE_SCHEMA = "is_empty boolean, digest string, defect string"
_MAX_DIGEST_BYTES = 1 << 30


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def _exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def _get_file_stamps(filesystem: fs.FileSystem, entry: fs.FileInfo) -> dict[str, str]:
    """Return the stamp of each file in an entry, or an empty dict if any upload is in progress."""
    is_folder = entry.type == fs.FileType.Directory
    descendants = (
        filesystem.get_file_info(fs.FileSelector(entry.path, recursive=True))
        if is_folder
        else []
    )
    files = {
        file.path[len(entry.path) + 1 :]: file
        for file in [entry, *descendants]
        if file.is_file
    }
    if any(file.path.endswith(UPLOAD_SUFFIX) for file in [entry, *descendants]):
        return {}
    return {
        relative_path: f"{file.size}@{file.mtime_ns // 1_000_000}"
        for relative_path, file in files.items()
        if not re.search(r"(^|/)[_.]", relative_path)
    }


def _list_entries(
    folder_uri: str, prefixes: tuple[str, ...], _: list[dict]
) -> Iterator[dict]:
    filesystem, folder = _resolve_uri(folder_uri)
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        if entry.base_name.startswith(prefixes):
            for relative_path, stamp in _get_file_stamps(filesystem, entry).items():
                yield {"entry": entry.base_name, "piece": relative_path, "stamp": stamp}


def _read_chunks(
    filesystem: fs.FileSystem, path: str, codec: str | None
) -> Iterator[bytes]:
    with filesystem.open_input_stream(path, codec) as stream:
        yield from iter(partial(stream.read, 1 << 20), b"")


def _probe_file(filesystem: fs.FileSystem, folder: str, file: dict) -> dict:
    path = f"{file['entry']}/{file['piece']}".rstrip("/")
    extension = path.rpartition(".")[2].lower()
    size = int(file["stamp"].partition("@")[0])
    if ":" in path:
        return {"defect": "colon_in_name"}
    if size and extension in CODECS and CODECS[extension] is None:
        return {"defect": "unsupported_compression"}
    if file["stamp"] == file["known_stamp"] or (
        size > _MAX_DIGEST_BYTES and extension not in CODECS
    ):
        return {"is_empty": False}
    digest, bytes_read = hashlib.sha256(), 0
    try:
        for chunk in _read_chunks(
            filesystem, f"{folder}/{path}", CODECS.get(extension)
        ):
            digest.update(chunk)
            bytes_read += len(chunk)
    except OSError:
        return {"defect": "broken_compression" if extension in CODECS else "unreadable"}
    return {"is_empty": bytes_read == 0, "digest": digest.hexdigest()}


def _probe_batch(folder_uri: str, files: list[dict]) -> Iterator[dict]:
    filesystem, folder = _resolve_uri(folder_uri)
    return (file | _probe_file(filesystem, folder, file) for file in files)


def _write(folder_uri: str, files: list[dict]) -> None:
    filesystem, folder = _resolve_uri(folder_uri)
    for file in files:
        segments = file["path"].split("/")
        if {"", ".", ".."} & set(segments):
            raise ValueError(f"{file['path']!r} does not name a file inside the folder")
        if len(segments) > 1:
            filesystem.create_dir("/".join([folder, *segments[:-1]]))
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(file["content"])
        filesystem.move(temp_path, f"{folder}/{file['path']}")


def _archive(folder_uri: str, archive_uri: str, entries: list[dict]) -> None:
    filesystem, folder = _resolve_uri(folder_uri)
    _, archive = _resolve_uri(archive_uri)
    for name, expected_stamps in (
        (entry["entry"], entry["stamps"]) for entry in entries
    ):
        # An earlier task attempt may have moved the entry, or its producer may have modified it.
        current_stamps = _get_file_stamps(
            filesystem, filesystem.get_file_info(f"{folder}/{name}")
        )
        if sorted(current_stamps.values()) != sorted(expected_stamps):
            continue
        target, version = f"{archive}/{name}.backup", 1
        while _exists(filesystem, target):
            version += 1
            target = f"{archive}/{name}.{version}.backup"
        filesystem.move(f"{folder}/{name}", target)


def _map_on_executors(
    df: DataFrame,
    batch_fn: Callable[[list[dict]], Iterable[dict] | None],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            results = iter(batch_fn(batch.to_pylist()) or ())
            while chunk := list(islice(results, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _run_on_executors(df: DataFrame, batch_fn: Callable[[list[dict]], None]) -> None:
    _map_on_executors(df, batch_fn, df.schema).write.format("noop").mode(
        "append"
    ).save()


def list_files(
    spark: SparkSession, folder_uri: str, prefixes: Sequence[str]
) -> DataFrame:
    """List the ``entry``, ``piece`` and ``stamp`` of each fully uploaded file.

    Only entries whose name starts with one of ``prefixes`` are included.
    """
    list_fn = partial(_list_entries, folder_uri, tuple(prefixes))
    return _map_on_executors(
        spark.range(1, numPartitions=1), list_fn, StructType.fromDDL(_LISTING_SCHEMA)
    )


def probe_files(files: DataFrame, folder_uri: str) -> DataFrame:
    """Add ``is_empty`` and ``digest`` for each listed file, or a ``defect`` that would fail a scan.

    A file is not opened if its stamp matches ``known_stamp``, or if it is uncompressed and too
    large for one task.
    """
    schema = StructType([*files.schema, *StructType.fromDDL(_PROBE_SCHEMA)])
    return _map_on_executors(files, partial(_probe_batch, folder_uri), schema)


def write_files(files: DataFrame, folder_uri: str) -> None:
    """Write each row's binary ``content`` to its relative ``path``, atomically per file."""
    _run_on_executors(files.select("path", "content"), partial(_write, folder_uri))


def archive_files(entries: DataFrame, folder_uri: str, archive_uri: str) -> None:
    """Move each ``entry`` whose ``stamps`` are unchanged to ``<entry>.backup`` in the archive.

    Existing backups are never overwritten; a version number is added on a name collision.
    """
    _run_on_executors(
        entries.select("entry", "stamps"), partial(_archive, folder_uri, archive_uri)
    )
