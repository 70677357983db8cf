"""Folder operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration.

    Each instance owns the entries allocated through it and refuses to delete any others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._path_type = self._hadoop.fs.Path
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()
        self._own: set[str] = set()

    def _path(self, name: str):
        return self._path_type(self.child(name))

    def child(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return f"{self.uri.removesuffix('/')}/{name}"

    @staticmethod
    def unused_name(prefix: str) -> str:
        """Generate a unique name with the given prefix."""
        return f"{prefix}{uuid.uuid4().hex}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and mark it as owned, so the caller can remove it later."""
        name = self.unused_name(prefix)
        self._own.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this instance owns the entry or one of its parent folders."""
        segments = name.split("/")
        return any(
            "/".join(segments[: n + 1]) in self._own for n in range(len(segments))
        )

    def remove(self, name: str) -> None:
        """Recursively delete an entry owned by this instance."""
        if not self.is_own(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        self._fs.delete(self._path(name), True)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path(""))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its name, and delete it recursively on exit."""
        name = self.new_name("cardwatch-")
        self._fs.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self.remove(name)

    def exists(self, name: str) -> bool:
        """Return whether the entry exists in this folder."""
        return self._fs.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or one of its subfolders."""
        if not self.exists(subfolder):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(subfolder))
        )
        # Fetch all paths as one string, since a JVM call per entry is slow for large folders.
        listing = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(dst):
            raise FileExistsError(self.child(dst))
        dst_path = self._path(dst)
        self._fs.mkdirs(dst_path.getParent())
        if not self._fs.rename(self._path(src), dst_path):
            raise OSError(f"could not rename {self.child(src)} to {dst}")
        if self.is_own(src):
            self._own.discard(src)
            self._own.add(dst)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, so readers never see a partial write."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
