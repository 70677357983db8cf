"""Output directories that contain only live files, for external tools to read at a fixed path.

Spark stages its output in a work directory next to the published one. Publishing then uses
renames to move the superseded entries out and the staged output into place::

    <parent>/<name>/<entry>/...           live
    <parent>/_<name>/draft-<id>/...       staged
    <parent>/_<name>/retired-<id>/...     superseded

Renames are journaled first, so if a job fails mid-publish they are replayed the next time this
module opens the directory. Until then, and briefly between two renames, an entry may be missing,
but it is never partial or duplicated. Requires a file system with atomic renames, such as HDFS.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from cardwatch.sources.folders import Folder


class PublishedFolder:
    """The published directory ``name`` under ``parent``. Supports one writer process at a time."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self._name = name
        self._work = f"_{name}"
        self._note = f"{self._work}/renames.json"
        self.uri = parent.child(name)
        self._complete_renames()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PublishedFolder":
        """Open the published directory at ``path``."""
        parent, _, name = Folder(spark, path).uri.rpartition("/")
        return cls(Folder(spark, f"{parent}/"), name)

    def names(self, entry: str = "") -> list[str]:
        """Return the sorted names of the live entries, or of the children of ``entry``."""
        return self._parent.names(f"{self._name}/{entry}")

    def draft(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new staging directory and return its path relative to the parent."""
        staging_path = self._parent.new_name(f"{self._work}/draft-")
        write_fn(self._parent.child(staging_path))
        return staging_path

    def publish(self, entries: Mapping[str, str | None]) -> None:
        """Replace each entry with a staging directory or subdirectory; None unpublishes the entry."""
        retired_prefix = f"{self._work}/{self._parent.unused_name('retired-')}"
        renames = []
        for index, (entry, staging_path) in enumerate(entries.items()):
            live_path = f"{self._name}/{entry}"
            renames += (
                [(live_path, f"{retired_prefix}-{index}")]
                if self._parent.exists(live_path)
                else []
            )
            renames += [(staging_path, live_path)] if staging_path else []
        self._parent.publish_text(self._note, json.dumps(renames))
        self._complete_renames()

    def unused_paths(self) -> list[str]:
        """List superseded and unpublished paths for a retention job to expire."""
        return [self._parent.child(path) for path in self._unused()]

    def remove_own_leftovers(self) -> None:
        """Delete the unused files that were written through the parent ``Folder`` instance."""
        for path in filter(self._parent.is_own, self._unused()):
            self._parent.remove(path)

    def _unused(self) -> list[str]:
        paths = (f"{self._work}/{name}" for name in self._parent.names(self._work))
        return [path for path in paths if path != self._note]

    def _complete_renames(self) -> None:
        if not self._parent.exists(self._note):
            return
        for source, target in json.loads(self._parent.read_text(self._note)):
            if self._parent.exists(source) and not self._parent.exists(target):
                self._parent.rename(source, target)
        self._parent.rename(
            self._note, f"{self._work}/{self._parent.unused_name('renamed-')}"
        )
