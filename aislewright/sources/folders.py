"""File utilities for any Spark-accessible file system, and a commit log built on them."""

import json
import re
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._path_class(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI. Spark's catalog would resolve a relative path against its warehouse directory."""
        return self.file_system.makeQualified(self.location).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self.file_system.mkdirs(self.location)

    def has(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self.file_system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """List the base names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self.file_system.globStatus(self._at(pattern))
        ]

    def read(self, name: str) -> str:
        """Read a small text file."""
        stream = self.file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.file_system.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._at(new_name)
        if self.file_system.exists(target) or not self.file_system.rename(
            self._at(name), target
        ):
            raise FileExistsError(f"cannot rename {self / name} to {self / new_name}")

    def _at(self, name: str) -> Any:
        return self._path_class(self / name)


class CommitLog:
    """A log of versioned manifests that list the data folders of an output.

    Data is always written to a new folder and becomes visible atomically when the next manifest is committed, so
    readers never see partial or failed writes. An output supports one writer at a time; on a commit conflict, the
    stale writer fails instead of overwriting the other's changes.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.own_commits = 0

    def latest(self) -> dict[str, Any]:
        """Return the latest manifest. Its ``version`` is 0 if nothing has been committed."""
        # Versions are contiguous, so exponential search finds the latest in O(log n) existence checks.
        upper_bound = 1
        while self.folder.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        version = upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self.folder.has(_manifest_name(n))
        )
        manifest = (
            json.loads(self.folder.read(_manifest_name(version))) if version else {}
        )
        return {**manifest, "version": version}

    def new_data_folder(self) -> str:
        """Generate a unique folder name for the next write attempt."""
        return f"data/load={uuid4()}"

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted data folders that the latest manifest does not reference."""
        referenced = set(re.findall(r'"(data/[^"]*)"', json.dumps(self.latest())))
        unused = []
        referenced_parents = {name.rpartition("/")[0] for name in referenced}
        for load_folder in (f"data/{name}" for name in self.folder.names("data/*")):
            candidates = (
                [
                    f"{load_folder}/{name}"
                    for name in self.folder.names(f"{load_folder}/*=*")
                ]
                if load_folder in referenced_parents
                else [load_folder]
            )
            unused += [
                self.folder / candidate
                for candidate in candidates
                if candidate not in referenced
            ]
        return unused

    def commit(self, previous: dict[str, Any], **entries: Any) -> None:
        """Commit the next manifest version: ``previous`` updated with ``entries``."""
        version = previous["version"] + 1
        temp_name = f"_commits/{uuid4()}.draft"
        self.folder.write(
            temp_name, json.dumps({**previous, **entries, "version": version})
        )
        self.folder.rename(temp_name, _manifest_name(version))
        self.own_commits += 1


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"
