"""Pointer files that record the live table versions. Tables that must commit together share one sequence of files."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from starloom.sources.storage import Folder

# Serialize commits across a job's threads, because some file systems let a rename overwrite an existing file.
_commit_lock = threading.Lock()


class StaleBuildError(RuntimeError):
    """A build cannot be published because it was discarded or the table changed after it started."""


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. ``properties`` holds small metadata values committed atomically with it."""

    number: int = 0
    partitions_by_build: dict[str, list[str]] = field(default_factory=dict)
    partly_replaced: list[str] = field(default_factory=list)
    adopted_path: str | None = None
    batches_by_stream: dict[str, int] = field(default_factory=dict)
    properties: dict[str, int | str] = field(default_factory=dict)


class VersionPointers:
    """A commit log of numbered pointer files. ``live`` holds the table versions as of when the log was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/versions")
        _, self.live = self._latest()

    def history(self, table_name: str) -> Iterator[Version]:
        """Yield a table's versions, newest first."""
        last_yielded = None
        for file_name in reversed(self._folder.names("*.json")):
            if (
                version := self._read(file_name).get(table_name)
            ) and version != last_yielded:
                yield (last_yielded := version)

    def switch(self, versions: Mapping[str, Version]) -> None:
        """Commit the versions atomically. Fails if any of them does not directly follow its table's live version."""
        with _commit_lock:
            while True:
                commit_number, live_versions = self._latest()
                for table, version in versions.items():
                    if version.number != live_versions.get(table, Version()).number + 1:
                        raise StaleBuildError(f"Another job has changed {table}")
                content = {
                    table: asdict(version)
                    for table, version in {**live_versions, **versions}.items()
                }
                try:
                    return self._folder.create_text(
                        f"{commit_number + 1:08d}.json", json.dumps(content)
                    )
                except FileExistsError:
                    continue

    def _latest(self) -> tuple[int, dict[str, Version]]:
        file_name = self._folder.last_name("*.json")
        return (
            (int(file_name.removesuffix(".json")), self._read(file_name))
            if file_name
            else (0, {})
        )

    def _read(self, file_name: str) -> dict[str, Version]:
        return {
            table: Version(**version)
            for table, version in json.loads(self._folder.read_text(file_name)).items()
        }
