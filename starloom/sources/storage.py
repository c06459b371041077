"""File operations on the storage Spark is configured to use (HDFS, an object store or a shared mount)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


class Folder:
    """A folder accessed through the session's Hadoop file system. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            _get_relative_name(status, pattern) for status in self._match(pattern)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None. Relies on Hadoop sorting matches."""
        statuses = self._match(pattern)
        return _get_relative_name(statuses[-1], pattern) if statuses else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob pattern, excluding folders."""
        return {
            _get_relative_name(status, pattern): status.getLen()
            for status in self._match(pattern)
            if status.isFile()
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        destination = self._locate(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._locate(source), destination):
            raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _match(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._locate(pattern)) or []


class OwnedFolder(Folder):
    """A folder with a unique random name. Only owned folders can be deleted, and only by the creating process."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        _owned_paths.add(self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._locate(""), True)
        _owned_paths.discard(self.path)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete an :class:`OwnedFolder` created by this process, or one of its partitions. Other paths are ignored."""
    parent, _, name = path.rpartition("/")
    if path not in _owned_paths and not (parent in _owned_paths and "=" in name):
        return False
    folder = Folder(spark, path)
    _owned_paths.discard(path)
    return folder._fs.delete(folder._locate(""), True)


def _get_relative_name(status: JavaObject, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
